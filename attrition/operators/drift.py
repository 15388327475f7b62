"""How far the values of numeric columns have moved from one table to another.

All columns are compared in one pass. Their values become rows of (column, value), which are counted on
both sides and put in one global order; running counts then give the share of each side at or below
every value. The greatest difference of these shares is the two-sample Kolmogorov-Smirnov distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.columns import safe_div
from attrition.operators.ranking import rank_and_running_sums
from attrition.session import cut_lineage


def column_drift(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column: rows, mean and sample deviation on both sides, and ``ks``.

    Every row needs a value in every column. A row for each column comes back also when a side is
    empty; what can't be computed then is null.
    """
    sides = before.select(*columns, F.lit(0).alias("_side")).unionByName(
        after.select(*columns, F.lit(1).alias("_side")))
    values = F.array(*[F.struct(F.lit(i).alias("_column"), F.col(name).cast("double").alias("_value"))
                       for i, name in enumerate(columns)])
    rows = cut_lineage(sides).select("_side", F.inline(values))
    first, second = F.col("_side") == 0, F.col("_side") == 1

    summary = rows.groupBy("_column").agg(
        F.count_if(first).alias("rows_before"), F.count_if(second).alias("rows_after"),
        F.avg(F.when(first, F.col("_value"))).alias("mean_before"),
        F.avg(F.when(second, F.col("_value"))).alias("mean_after"),
        F.stddev_samp(F.when(first, F.col("_value"))).alias("std_before"),
        F.stddev_samp(F.when(second, F.col("_value"))).alias("std_after"))

    counts = rows.groupBy("_column", "_value").agg(F.count_if(first).alias("_n0"), F.count_if(second).alias("_n1"))
    running = rank_and_running_sums(counts, [F.col("_column").asc(), F.col("_value").asc()], None,
                                    {"_upto0": F.col("_n0"), "_upto1": F.col("_n1")})
    # The running counts go on from column to column, and each column adds all rows of its side.
    shares = [safe_div(F.col(upto) - F.col("_column") * F.col(n), F.col(n))
              for upto, n in (("_upto0", "rows_before"), ("_upto1", "rows_after"))]
    distance = running.join(F.broadcast(summary.select("_column", "rows_before", "rows_after")), "_column").groupBy(
        "_column").agg(F.max(F.abs(shares[0] - shares[1])).alias("ks"))

    names = before.sparkSession.createDataFrame(list(enumerate(columns)), "_column int, column string")
    out = names.join(summary, "_column", "left").join(distance, "_column", "left")
    return out.select("column", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("rows_before", "rows_after")],
                      "mean_before", "mean_after", "std_before", "std_after", "ks")
