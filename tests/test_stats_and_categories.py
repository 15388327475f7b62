"""Two-arm statistics, the error function, vocabularies and category counts."""
import math

import pytest
from pyspark.sql import functions as F

from attrition.functions.columns import erfc_abs
from attrition.operators import categories as cat
from attrition.operators.stats import arm_counts, pearson, pooled_ztest


def _arms(spark, c0=30, n0=100, c1=15, n1=100):
    rows = ([(0, 1)] * c0 + [(0, 0)] * (n0 - c0) + [(1, 1)] * c1 + [(1, 0)] * (n1 - c1))
    return spark.createDataFrame(rows, "outreach int, churn int")


def test_ztest_known_answer(spark):
    df = _arms(spark)
    row = pooled_ztest(arm_counts(df)).first()
    assert row["z"] == pytest.approx(2.540003, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.011085, abs=1e-6)
    assert row["verdict"] == "lower"
    assert pearson(df, "churn", "outreach").first()["correlation"] == pytest.approx(-0.179605, abs=1e-6)


def test_one_arm_gives_nulls(spark):
    df = _arms(spark, n1=0, c1=0)
    row = pooled_ztest(arm_counts(df)).first()
    assert row["z"] is None and row["p_value"] is None and row["verdict"] == "no_difference"
    assert pearson(df, "churn", "outreach").first()["correlation"] is None


def test_erfc_against_math(spark):
    xs = [0.0, 0.1, 0.5, 1.0, 1.7, 2.5, 4.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(erfc_abs(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert abs(g - math.erfc(x)) < 2e-7


def test_vocabulary_and_counts(spark):
    claims = spark.createDataFrame([(1, "E11.9"), (1, "E11.9"), (2, "I10"), (3, None)],
                                   "member_id long, icd_code string")
    vocab = sorted((r["value"], r["column_name"]) for r in
                   cat.vocabulary(claims, "icd_code", "icd_code").collect())
    assert [v for v, _ in vocab] == ["E11.9", "I10"]
    more = claims.unionByName(spark.createDataFrame([(4, "Z71.3"), (1, "I10")], claims.schema))
    long = cat.category_counts(more, "member_id", "icd_code", "n").select(
        "member_id", F.lit("icd_code").alias("kind"), F.col("icd_code").alias("value"), "n")
    places = spark.createDataFrame([("icd_code", v, name, i) for i, (v, name) in enumerate(vocab)],
                                   "kind string, value string, column_name string, place int")
    got = {r.member_id: [tuple(e) for e in r.counts] for r in cat.known_counts(long, places).collect()}
    assert got == {1: [(0, 2), (1, 1)], 2: [(1, 1)]}
    names = [name for _, name in vocab]
    maps = cat.count_maps(long, places, ["icd_code"])
    assert {r.member_id: r.icd_code_counts for r in maps.collect()} == {1: {names[0]: 2, names[1]: 1}, 2: {names[1]: 1}}
    wide = cat.count_columns(maps, "icd_code_counts", names).collect()
    assert {tuple(r) for r in wide} == {(1, 2, 1), (2, 0, 1)}


def test_names_distinct_ignoring_case(spark):
    df = spark.createDataFrame([("E11.9",), ("E11_9",), ("e11.9",), (" E11.9 ",)], "icd_code string")
    names = [r["column_name"] for r in cat.vocabulary(df, "icd_code", "icd_code").collect()]
    assert len({n.lower() for n in names}) == 4
    assert all(n.replace("_", "").isalnum() and n.isascii() for n in names)


def test_distinct_values(spark):
    df = spark.createDataFrame([(1, "A"), (1, "A"), (1, "a"), (1, None), (2, None)],
                               "member_id long, title string")
    got = {r["member_id"]: (r["n"], r["d"]) for r in
           cat.distinct_values(df, "member_id", "title", "n", "d").collect()}
    assert got == {1: (3, 2), 2: (0, 0)}
