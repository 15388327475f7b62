"""The wide feature table and what is fitted for it."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.plans import activity, churn
from attrition.plans.features import fit_features
from attrition.sources.tables import read_member_tables, read_text_vectors


def _with_more(spark, source, target, extra):
    """A copy of the table folder in which some tables have further rows."""
    target.mkdir()
    for name in ("app_usage", "web_visits", "claims", "churn_labels", "text_vectors"):
        for prefix in ("", "test_"):
            if prefix and name == "text_vectors":
                continue
            table = spark.read.parquet(f"{source}/{prefix}{name}.parquet")
            if prefix + name in extra:
                table = table.unionByName(extra[prefix + name], allowMissingColumns=True)
            table.write.parquet(f"{target}/{prefix}{name}.parquet")
    return str(target)


def test_members_without_known_codes_are_kept(spark, sf_small, tmp_path):
    odd = spark.createDataFrame([(7, None), (8, "no such code")], "member_id long, icd_code string")
    base = _with_more(spark, sf_small, tmp_path / "members", {"test_claims": odd})
    train, test, vectors = read_member_tables(spark, base), read_member_tables(spark, base, "test_"), read_text_vectors(spark, base)
    rows = fit_features(train, vectors).vectors(test, vectors).collect()
    members = {r.member_id for t in (test.app_usage, test.web_visits, test.claims, test.churn_labels) for r in t.select("member_id").collect()}
    assert sorted(r.member_id for r in rows) == sorted(members) and {7, 8} <= members
    assert all(not r.features.toArray().any() for r in rows if r.member_id in (7, 8))


def test_vocabulary_of_any_size(spark, sf_small, tmp_path):
    titles = spark.range(6000).select(F.lit(1).cast("long").alias("member_id"), F.lit("u").alias("url"),
                                      F.concat(F.lit("made-up title "), "id").alias("title"))
    base = _with_more(spark, sf_small, tmp_path / "titles", {"web_visits": titles})
    rows = churn.feature_vocabularies_to(spark, base, str(tmp_path / "model")).collect()
    assert sum(r.kind == "title" for r in rows) >= 6000
    assert len({r.column_name.lower() for r in rows}) == len(rows)
    tables, vectors = read_member_tables(spark, base), read_text_vectors(spark, base)
    fitted = fit_features(tables, vectors)
    assert fitted.size == len(rows) == fitted.vocabulary.agg(F.max("place")).first()[0] + 1
    features = {r.member_id: r.features for r in fitted.vectors(tables, vectors).collect()}
    first = len(fitted.fixed_columns())
    assert {f.size for f in features.values()} == {first + fitted.size}
    assert (features[1].indices >= first).sum() == 6000 and len(features[max(features)].indices) < first + 500


def test_vectors_agree_with_the_named_table(spark, sf_small):
    tables, vectors = read_member_tables(spark, sf_small), read_text_vectors(spark, sf_small)
    fitted = fit_features(tables, vectors)
    places = {r.column_name: r.place for r in fitted.vocabulary.collect()}
    fixed = fitted.fixed_columns()
    features = {r.member_id: r.features.toArray() for r in fitted.vectors(tables, vectors).collect()}
    titles = {(r.member_id, r.title): r.visits for r in activity.page_title_counts(spark, sf_small).collect()}
    named = fitted.transform(tables, vectors).collect()
    assert len(named) == len(features) and sum(len(r.title_counts) for r in named) == len(titles)
    for row in named:
        want = np.zeros(len(fixed) + fitted.size)
        want[:len(fixed)] = [row[name] for name in fixed]
        for name, n in (row.title_counts | row.icd_code_counts).items():
            want[len(fixed) + places[name]] = n
        np.testing.assert_allclose(features[row.member_id], want)


def test_model_jobs_keep_to_their_members(spark, sf_small, tmp_path):
    test = read_member_tables(spark, sf_small, "test_")
    members = {r.member_id for t in (test.app_usage, test.web_visits, test.claims, test.churn_labels) for r in t.select("member_id").collect()}
    listed = churn.outreach_list_to(spark, sf_small, str(tmp_path / "list")).collect()
    assert len(listed) == len(members) * 29 // 100 and {r.member_id for r in listed} <= members
    assert sorted(r["rank"] for r in listed) == list(range(1, len(listed) + 1))
    scored = churn.validation_run_to(spark, sf_small, str(tmp_path / "validation")).collect()
    labelled = read_member_tables(spark, sf_small).churn_labels.where("churn is not null").count()
    assert len({r.member_id for r in scored}) == len(scored) == labelled
    lines = spark.read.json(str(tmp_path / "validation/metrics")).collect()
    assert len(lines) == 10
    for side in ("train", "validation"):
        report = {r.label: r for r in lines if r.split == side}
        part = [r for r in scored if r.split == side]
        assert (report["0"].support, report["1"].support) == tuple(sum(r.churn == c for r in part) for c in (0, 1))
        pairs = [(a.score > b.score) + (a.score == b.score) / 2 for a in part if a.churn for b in part if not b.churn]
        assert report["accuracy"].auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
        hits = sum((r.score > 0.5) == bool(r.churn) for r in part)
        assert report["accuracy"].f1 == pytest.approx(hits / len(part))
