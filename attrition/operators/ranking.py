"""Global ranks and running sums without a single-partition window, in one shuffle.

``Window.orderBy`` with no partition key moves every row into one task. Instead
rows are range-partitioned on the sort key (Spark samples the boundaries, so
partitions stay balanced even when many rows tie on the leading column) and
sorted where they lie. A row's place in its slice, and the sums up to it, then follow
from reading the slice once. Per-slice totals - one row per slice, so their size is
bounded by the partition count - are broadcast as offsets. The sliced table is
checkpointed first so every later read sees the same slices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.session import cut_lineage


def range_slices(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                 running: dict[str, Column] | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, each slice read as it lies.

    Adds the slice number ``_slice``, the 1-based ``_place`` in it, and the sum of each expression of
    ``running`` up to the row. Without an explicit count, adaptive execution may merge neighbouring
    ranges into fewer partitions; merged ranges stay contiguous and ordered.
    """
    running = running or {}
    names = list(running)
    parted = (df.repartitionByRange(int(partitions), *order) if partitions
              else df.repartitionByRange(*order))
    # The lower 33 bits of the increasing id count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) + 1
    placed = parted.sortWithinPartitions(*order).withColumns({"_slice": F.spark_partition_id(), "_place": place})
    if running:
        placed = placed.withColumns({name: F.coalesce(expr, F.lit(0)) for name, expr in running.items()})
        placed = placed.withColumns({name: F.col(name).cast("double" if isinstance(
            placed.schema[name].dataType, T.FractionalType) else "long") for name in names})

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            carried = dict.fromkeys(names, 0)
            for batch in batches:
                for name in names:
                    sums = pc.cumulative_sum(batch.column(name), start=carried[name])
                    batch = batch.set_column(batch.schema.get_field_index(name), name, sums)
                    carried[name] = sums[-1].as_py() if len(sums) else carried[name]
                yield batch

        placed = placed.mapInArrow(summed, placed.schema)
    return cut_lineage(placed)


def rank_and_running_sums(df: DataFrame, order: Sequence[Column], rank_col: str | None = "rank",
                          running: dict[str, Column] | None = None,
                          partitions: int | None = None) -> DataFrame:
    """Add a unique 1-based ``rank_col`` in ``order`` and inclusive running sums.

    ``order`` must be a total order (end with a unique key) for repeatable ranks.
    ``running`` maps output names to numeric expressions summed in rank order.
    """
    names = {"_place": "_place"} | {name: f"_slice_{i}" for i, name in enumerate(running or {})}
    sliced = range_slices(df, order, partitions, {names[name]: expr for name, expr in (running or {}).items()})
    # The last row of a slice has the totals of the slice.
    totals = sliced.groupBy("_slice").agg(F.max_by(F.struct(*names.values()), "_place").alias("_total"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *[
        F.coalesce(F.sum(f"_total.{name}").over(before), F.lit(0)).alias(f"_off{name}") for name in names.values()])
    out = sliced.join(F.broadcast(offsets), "_slice")
    results = {name: F.col(f"_off{inner}") + F.col(inner) for name, inner in names.items() if name != "_place"}
    if rank_col:
        results[rank_col] = (F.col("_off_place") + F.col("_place")).cast("long")
    keep = [c for c in df.columns if c not in results]
    return out.select(*keep, *[expr.alias(name) for name, expr in results.items()])


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Unique 1-based rank of every row in the total order ``order``."""
    return rank_and_running_sums(df, order, rank_col, None, partitions)


def fraction_count(n: Column, percent: int | Column) -> Column:
    """floor(n * percent / 100) in integer arithmetic (no binary rounding)."""
    p = F.lit(percent) if isinstance(percent, int) else percent
    x = n.cast("long") * p.cast("long")
    return ((x - F.pmod(x, F.lit(100))) / F.lit(100)).cast("long")


def top_fraction(ranked: DataFrame, percent: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank is at most floor(N * percent / 100), N the row count.

    The cut-off is a scalar subquery, so no count travels through the driver.
    """
    k = ranked.agg(fraction_count(F.count(F.lit(1)), percent).alias("_k")).scalar()
    return ranked.where(F.col(rank_col) <= k)
