"""Drift between two tables, cross-validated settings, and the merge of text vectors."""
import datetime as dt

import numpy as np
import pytest

from attrition.operators.drift import column_drift
from attrition.plans import features
from attrition.plans.features import as_vectors, fit_features
from attrition.plans.text_vectors import merge_vectors, refresh_text_vectors_to
from attrition.sources.tables import read_member_tables, read_text_vectors


def _ks(a, b):
    points = np.unique(np.concatenate((a, b)))
    return max(abs(np.mean(a <= x) - np.mean(b <= x)) for x in points)


def test_drift_same_as_numpy(spark):
    rng = np.random.default_rng(5)
    a = np.column_stack((rng.integers(0, 5, 400), rng.normal(size=400), np.zeros(400)))
    b = np.column_stack((rng.integers(1, 7, 90), rng.normal(0.5, 2, 90), np.zeros(90)))
    names = ["small", "wide", "flat"]
    left, right = (spark.createDataFrame(x.tolist(), ", ".join(f"{n} double" for n in names)) for x in (a, b))
    rows = {r.column: r for r in column_drift(left, right, names).collect()}
    back = {r.column: r for r in column_drift(right, left, names).collect()}
    for i, name in enumerate(names):
        assert (rows[name].rows_before, rows[name].rows_after) == (400, 90)
        assert rows[name].ks == pytest.approx(_ks(a[:, i], b[:, i])) == pytest.approx(back[name].ks)
        assert rows[name].mean_after == pytest.approx(b[:, i].mean())
        assert rows[name].std_before == pytest.approx(a[:, i].std(ddof=1))


def test_drift_of_empty_and_single_rows(spark):
    one, none = spark.createDataFrame([(1.0,)], "x double"), spark.createDataFrame([], "x double")
    row = column_drift(one, none, ["x"]).first()
    assert tuple(row) == ("x", 1, 0, 1.0, None, None, None, None)
    assert tuple(column_drift(none, none, ["x"]).first()) == ("x", 0, 0, None, None, None, None, None)
    assert column_drift(one, one, ["x"]).first().ks == 0


def test_models_share_one_pass_and_keep_their_rows(spark, sf_small, monkeypatch):
    tables, vectors = read_member_tables(spark, sf_small), read_text_vectors(spark, sf_small)
    models = [fit_features(tables, vectors, 3), fit_features(tables, vectors, 5)]
    alone = [{r.member_id: r.features.toArray() for r in model.vectors(tables, vectors).collect()} for model in models]
    passes, parts = [], features.member_parts
    monkeypatch.setattr(features, "member_parts", lambda *args: passes.append(args) or parts(*args))
    for rows, expected in zip(features.sparse_rows_of(models, tables, vectors), alone):
        got = {r.member_id: r.features.toArray() for r in as_vectors(rows).collect()}
        assert got.keys() == expected.keys()
        for member, values in got.items():
            np.testing.assert_allclose(values, expected[member], rtol=1e-9, atol=1e-9)
    assert len(passes) == 1


def test_left_out_features_are_zero(spark, sf_small):
    tables, vectors = read_member_tables(spark, sf_small), read_text_vectors(spark, sf_small)
    model = fit_features(tables, vectors, 3)
    names = model.fixed_columns() + [r.kind for r in model.vocabulary.orderBy("place").collect()]
    starts = {"embeddings": "visit_emb_", "titles": "title_", "visit_gaps": "visits_gap_", "usage_gaps": "usage_gap_",
              "pages": "title", "claims": "icd_code"}
    rows, fixed = model.sparse_rows(tables, vectors), len(model.fixed_columns())
    full = {r.member_id: r.features.toArray() for r in as_vectors(rows).collect()}
    for group, places in model.group_places().items():
        out = np.array([name.startswith(starts[group]) and (i >= fixed) == (group in ("pages", "claims")) for i, name in enumerate(names)])
        assert out.any()
        for r in as_vectors(rows, places).collect():
            np.testing.assert_array_equal(r.features.toArray(), np.where(out, 0, full[r.member_id]))


def test_vector_merge(spark, tmp_path):
    day = [dt.datetime(2026, 6, d) for d in (1, 2, 3)]
    store = spark.createDataFrame([("a", [1.0, 1.0]), ("b", [2.0, 2.0])], "text string, vector array<float>")
    # Made-up encoder output with damaged vectors.
    output = spark.createDataFrame(
        [("a", [5.0, 1.0], day[0]), ("a", [3.0, 9.0], day[1]), ("a", [4.0, 0.0], day[1]), ("a", [9.0], day[2]),
         ("c", [1.0, 2.0], day[0]), ("d", None, day[0]), ("d", [float("nan"), 1.0], day[0]), ("d", [None, 1.0], day[0]),
         ("d", [1.0, 1.0], None), ("A", [7.0, 7.0], day[0])], "text string, vector array<float>, encoded_at timestamp")
    merged = merge_vectors(store, output, 2)
    assert {r.text: (r.origin, r.vector) for r in merged.collect()} == {
        "a": ("replaced", [4.0, 0.0]), "b": ("stored", [2.0, 2.0]), "c": ("new", [1.0, 2.0]), "A": ("new", [7.0, 7.0])}
    again = merge_vectors(merged.select("text", "vector"), output, 2)
    assert {r.text: r.vector for r in again.collect()} == {r.text: r.vector for r in merged.collect()}


def test_refreshed_store_is_readable(spark, sf_small, tmp_path):
    rows = refresh_text_vectors_to(spark, sf_small, str(tmp_path)).collect()
    store = read_text_vectors(spark, str(tmp_path)).collect()
    assert {r.text for r in store} == {r.text for r in rows if r.origin != "missing"}
    rejected = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rejected.count() > 0 and rejected.where("reason IS NULL").count() == 0
