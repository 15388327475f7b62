"""How many members to contact: cost curves over a grid of contact shares.

Contacting the top ``n`` members costs ``n * ratio`` (ratio = contact cost over
churn cost) and misses ``fn`` churners ranked below ``n``; every contacted churner
counts as retained. The grid is the odd percentages 1..99.

The curve needs, for every grid point, the churners ranked within its ``n``. Each
churner is assigned the first grid point that reaches its rank (pure arithmetic
on the rank), so the ranked table is aggregated to at most 50 rows before the
running sum; no join with the grid and no per-point scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.columns import safe_div
from attrition.operators.ranking import fraction_count

COST_RATIOS = ("0.1", "0.2", "0.25", "0.3", "0.4")
GRID = tuple(range(1, 100, 2))


def percent_grid(spark, n_members: Column) -> DataFrame:
    """(percent, n) for the odd percents 1..99; ``n_members`` is a scalar column."""
    grid = spark.range(1, 100, 2).select(F.col("id").cast("int").alias("percent"))
    return grid.select("percent", fraction_count(n_members, F.col("percent")).alias("n"))


def _first_grid_point(rank: Column, n_members: Column) -> Column:
    """Smallest odd percent p with floor(N p / 100) >= rank; null when none <= 99."""
    num = F.lit(100) * rank.cast("long") + n_members.cast("long") - 1
    m = ((num - F.pmod(num, n_members.cast("long"))) / n_members.cast("long")).cast("int")
    odd = F.when(m % 2 == 1, m).otherwise(m + 1)
    p = F.greatest(odd, F.lit(1))
    return F.when(p <= 99, p)


def captured_by_grid(ranked: DataFrame, n_members: Column, rank_col: str = "rank",
                     label: str = "churn") -> DataFrame:
    """(percent, captured): churners with rank <= n at each grid point."""
    firsts = (ranked.where(F.col(label) == 1)
              .select(_first_grid_point(F.col(rank_col), n_members).alias("percent"))
              .where(F.col("percent").isNotNull())
              .groupBy("percent").agg(F.count(F.lit(1)).alias("_new")))
    spark = ranked.sparkSession
    grid = spark.range(1, 100, 2).select(F.col("id").cast("int").alias("percent"))
    # 50 rows: one ordered window is bounded.
    upto = Window.orderBy("percent").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.join(firsts, "percent", "left")
            .select("percent", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(upto)
                    .cast("long").alias("captured")))


def _with_ratios(curve: DataFrame, ratios: Sequence[str]) -> DataFrame:
    arr = F.array(*[F.lit(r).cast("decimal(10,4)") for r in ratios])
    out = curve.select("*", F.explode(arr).alias("_r"))
    cost = (F.col("n").cast("decimal(20,0)") * F.col("_r") + F.col("fn").cast("decimal(20,0)"))
    return out.select(F.col("_r").cast("double").alias("ratio"), "percent",
                      F.col("n").cast("long"), F.col("fn").cast("long"),
                      cost.cast("double").alias("cost"))


def mark_best(costs: DataFrame) -> DataFrame:
    """Flag the lowest-cost row per ratio, ties to the lowest percent (250 rows)."""
    w = Window.partitionBy("ratio").orderBy(F.col("cost").asc(), F.col("percent").asc())
    return costs.withColumn("best", F.row_number().over(w) == 1)


def cost_curve(ranked: DataFrame, rank_col: str = "rank", label: str = "churn",
               ratios: Sequence[str] = COST_RATIOS) -> DataFrame:
    """(ratio, percent, n, fn, cost) for the ranking in ``ranked``; decimal-exact costs."""
    totals = ranked.agg(F.count(F.lit(1)).alias("N"),
                        F.count_if(F.col(label) == 1).alias("P"))
    n_members, positives = totals.select("N").scalar(), totals.select("P").scalar()
    spark = ranked.sparkSession
    grid = percent_grid(spark, n_members)
    cap = captured_by_grid(ranked, n_members, rank_col, label)
    curve = grid.join(cap, "percent", "left").select(
        "percent", "n", (positives - F.coalesce(F.col("captured"), F.lit(0))).alias("fn"))
    return _with_ratios(curve, ratios)


def perfect_cost_curve(labels: DataFrame, label: str = "churn",
                       ratios: Sequence[str] = COST_RATIOS) -> DataFrame:
    """Cost curve of a ranking that puts every churner first: fn = max(P - n, 0)."""
    totals = labels.agg(F.count(F.lit(1)).alias("N"), F.count_if(F.col(label) == 1).alias("P"))
    n_members, positives = totals.select("N").scalar(), totals.select("P").scalar()
    grid = percent_grid(labels.sparkSession, n_members)
    curve = grid.select("percent", "n",
                        F.greatest(positives - F.col("n"), F.lit(0)).alias("fn"))
    return _with_ratios(curve, ratios)


def optimal_share(costs: DataFrame) -> DataFrame:
    """Per ratio: percent, n and cost of the cheapest grid point (ties: lowest percent)."""
    best = costs.groupBy("ratio").agg(F.min(F.struct("cost", "percent", "n")).alias("_b"))
    return best.select("ratio", F.col("_b.percent").alias("percent"),
                       F.col("_b.n").alias("n"), F.col("_b.cost").alias("cost"))


def precision_and_lift(ranked: DataFrame, percent: int = 29, rank_col: str = "rank",
                       label: str = "churn") -> DataFrame:
    """Churn rate in the top ``percent``, the population base rate, and their ratio."""
    n_members = ranked.agg(F.count(F.lit(1))).scalar()
    k = fraction_count(n_members, percent)
    row = ranked.agg(
        F.count(F.lit(1)).cast("long").alias("members"),
        F.count_if(F.col(label) == 1).alias("_p"),
        F.count_if((F.col(label) == 1) & (F.col(rank_col) <= k)).cast("long").alias("churners_at_k"))
    prec = F.when(F.col("k") > 0, F.col("churners_at_k") / F.col("k").cast("double"))
    base = F.when(F.col("members") > 0, F.col("_p") / F.col("members").cast("double"))
    out = row.select("members", fraction_count(F.col("members"), percent).alias("k"),
                     "churners_at_k", "_p")
    out = out.select("members", "k", "churners_at_k", prec.alias("precision_at_k"),
                     base.alias("base_rate"))
    return out.withColumn("lift", F.when(F.col("base_rate") > 0,
                                         F.col("precision_at_k") / F.col("base_rate")))


def contact_outcome(ranked: DataFrame, shares: DataFrame, rank_col: str = "rank", label: str = "churn") -> DataFrame:
    """What contacting the top of ``ranked`` would have reached, for each ``(ratio, percent)`` of ``shares``.

    Percents must be odd ones of the grid. Members without a label are contacted like all others, but
    count neither as reached nor in a rate. A zero divisor gives null.
    """
    marked = ranked.withColumn("_known", F.col(label).isNotNull().cast("int"))
    totals = marked.agg(F.count(F.lit(1)).alias("N"), F.count_if(F.col(label) == 1).alias("P"), F.sum("_known").alias("L"))
    n_members, churners, labelled = (totals.select(name).scalar() for name in "NPL")
    reached = captured_by_grid(marked, n_members, rank_col, label).withColumnRenamed("captured", "reached")
    known = captured_by_grid(marked, n_members, rank_col, "_known").withColumnRenamed("captured", "_known")
    rows = shares.select("ratio", "percent").join(reached, "percent").join(known, "percent").select(
        "ratio", "percent", fraction_count(n_members, F.col("percent")).alias("contacted"), "reached",
        (churners - F.col("reached")).alias("missed"), safe_div(F.col("reached"), F.col("_known")).alias("precision_at_k"),
        safe_div(churners, labelled).alias("base_rate"))
    cost = F.col("contacted").cast("decimal(20,0)") * F.col("ratio").cast("decimal(10,4)") + F.col("missed").cast("decimal(20,0)")
    return rows.withColumn("lift_at_k", safe_div(F.col("precision_at_k"), F.col("base_rate"))).withColumn("cost", cost.cast("double"))
