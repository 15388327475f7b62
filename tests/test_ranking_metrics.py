"""Ranks, running sums, AUC, the report and cost curves on a ten-member example."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.operators import targeting
from attrition.operators.ranking import global_rank, rank_and_running_sums, top_fraction

SCORES = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.5, 0.3, 0.2, 0.1]
CHURN = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]


@pytest.fixture()
def scored(spark):
    rows = [(i + 1, s, c) for i, (s, c) in enumerate(zip(SCORES, CHURN))]
    return spark.createDataFrame(rows[::-1], "member_id long, score double, churn int")


def _ranked(df):
    return global_rank(df, [F.col("score").desc(), F.col("member_id").asc()])


@pytest.mark.parametrize("parts", [1, 3, 10])
def test_rank_is_unique_and_repeatable(scored, parts):
    got = global_rank(scored.repartition(parts), [F.col("score").desc(), F.col("member_id").asc()],
                      partitions=parts).orderBy("rank").toPandas()
    assert got["rank"].tolist() == list(range(1, 11))
    assert got["member_id"].tolist() == list(range(1, 11))


def test_running_sums(scored):
    got = rank_and_running_sums(scored, [F.col("score").desc(), F.col("member_id").asc()],
                                running={"captured": F.col("churn").cast("long")},
                                partitions=4).orderBy("rank").toPandas()
    assert got["captured"].tolist() == list(np.cumsum(CHURN))


def test_top_fraction_and_lift(scored):
    ranked = _ranked(scored)
    assert top_fraction(ranked, 40).count() == 4
    row = targeting.precision_and_lift(ranked, 40).first()
    assert row["precision_at_k"] == pytest.approx(0.75)
    assert row["lift"] == pytest.approx(1.875)


def test_cost_curve_optimum(scored):
    costs = targeting.cost_curve(_ranked(scored))
    best = {r["ratio"]: r for r in targeting.optimal_share(costs).collect()}
    assert (best[0.1]["percent"], best[0.1]["n"], best[0.1]["cost"]) == (71, 7, pytest.approx(0.7))
    assert (best[0.4]["percent"], best[0.4]["cost"]) == (41, pytest.approx(2.6))
    assert best[0.25]["cost"] == pytest.approx(1.75)
    curve = costs.where(F.col("ratio") == 0.2).orderBy("percent").toPandas()
    assert curve["fn"].is_monotonic_decreasing
    perfect = {r["ratio"]: r for r in targeting.optimal_share(
        targeting.perfect_cost_curve(scored)).collect()}
    assert perfect[0.2]["cost"] == pytest.approx(0.8) and perfect[0.2]["percent"] == 41
    joined = costs.join(targeting.perfect_cost_curve(scored).withColumnRenamed("cost", "pc"),
                        ["ratio", "percent"])
    assert joined.where(F.col("pc") > F.col("cost") + 1e-12).count() == 0


def test_grid_counts_are_exact(spark):
    # 1500 members at 29 percent is 435, not the 434 of binary floating point.
    n = spark.range(1).select(F.lit(1500).alias("n")).select("n").scalar()
    grid = {r["percent"]: r["n"] for r in targeting.percent_grid(spark, n).collect()}
    assert grid[29] == 435 and len(grid) == 50 and 0 not in grid and 100 not in grid
