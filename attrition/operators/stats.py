"""Two-group statistics: Pearson correlation, within-group shares, pooled z-test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.columns import safe_div, two_sided_p


def pearson(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: rows, correlation (null, not an error, when a column is constant)."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("members"),
        F.covar_pop(x, y).alias("_cov"), F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
    ).select(F.col("members").cast("long"),
             safe_div(F.col("_cov"), F.col("_sx") * F.col("_sy")).alias("correlation"))


def shares_within(df: DataFrame, group: str, value: str, values=(0, 1)) -> DataFrame:
    """Rows and share of each ``value`` within each present ``group``; absent pairs get 0."""
    counts = df.groupBy(group).agg(
        *[F.count_if(F.col(value) == v).alias(f"_v{i}") for i, v in enumerate(values)],
        F.count(F.lit(1)).alias("_rows"))
    pairs = F.array(*[F.struct(F.lit(v).cast("int").alias(value),
                               F.col(f"_v{i}").alias("members"))
                      for i, v in enumerate(values)])
    return counts.select(F.col(group).cast("int").alias(group), "_rows",
                         F.inline(pairs)).select(
        group, value, F.col("members").cast("long"),
        safe_div(F.col("members"), F.col("_rows")).alias("share"))


def arm_counts(df: DataFrame, arm: str = "outreach", outcome: str = "churn") -> DataFrame:
    """One row: n0, n1 (arm sizes) and churn0, churn1 (outcome 1 per arm)."""
    return df.agg(
        F.count_if(F.col(arm) == 0).alias("n0"), F.count_if(F.col(arm) == 1).alias("n1"),
        F.count_if((F.col(arm) == 0) & (F.col(outcome) == 1)).alias("churn0"),
        F.count_if((F.col(arm) == 1) & (F.col(outcome) == 1)).alias("churn1"))


def pooled_ztest(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add rate0, rate1, z, p_value and verdict to a row of arm counts.

    z = (rate0 - rate1) / sqrt(p(1-p)(1/n0 + 1/n1)) with the pooled rate p; the
    verdict is 'lower' or 'higher' (arm 1 against arm 0) when p_value < alpha,
    else 'no_difference'. Degenerate inputs give nulls, never an error.
    """
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    r0, r1 = safe_div(F.col("churn0"), F.col("n0")), safe_div(F.col("churn1"), F.col("n1"))
    pooled = safe_div(F.col("churn0") + F.col("churn1"), F.col("n0") + F.col("n1"))
    ok = (F.col("n0") > 0) & (F.col("n1") > 0) & (pooled > 0) & (pooled < 1)
    se = F.sqrt(pooled * (1 - pooled) * (1 / n0 + 1 / n1))
    z = F.when(ok, (r0 - r1) / se)
    out = counts.select("*", r0.alias("rate0"), r1.alias("rate1"), z.alias("z"))
    out = out.withColumn("p_value", F.when(F.col("z").isNotNull(), two_sided_p(F.col("z"))))
    sig = F.col("p_value").isNotNull() & (F.col("p_value") < alpha)
    return out.withColumn(
        "verdict",
        F.when(sig & (F.col("rate1") < F.col("rate0")), "lower")
        .when(sig & (F.col("rate1") > F.col("rate0")), "higher")
        .otherwise("no_difference"))
