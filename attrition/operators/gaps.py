"""Time gaps between a member's consecutive events, and their summary statistics.

One member can own a large share of all events (an automated account), so no step
here puts all events of such a busy member into one task:

1. Identical instants are pre-aggregated to ``(member, ts, count)`` with map-side
   combining. Repeats of an instant are gaps of 0 and need no ordering.
2. The gap to the previous distinct instant comes from ``lag`` over a window
   partitioned by member *and* a time bucket, so a busy member is spread over many
   windows; each bucket holds at most bucket-width / clock-resolution instants.
3. The first instant of each bucket takes its gap from the last instant of the
   member's previous non-empty bucket, found by a window over the small table of
   bucket summaries (one row per member and bucket).
4. Statistics need buckets only for members with many events. Any other member has one window, so
   its gaps lie together when they are aggregated.
5. Per-member statistics use mergeable built-in aggregates (count, mean, central
   moments, min, max, and ``percentile`` with a frequency for the exact median),
   so partial aggregation happens before the shuffle by member. The zero gaps of
   repeated instants are folded into the moments analytically. ``percentile`` holds a
   member's distinct gaps. They add up to at most the time between the member's first and
   last event, so there are at most sqrt(2 * time / clock tick) of them, however many events
   there are: 126,000 for three months of a millisecond clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.columns import (bias_corrected_kurt, bias_corrected_skew,
                                         seconds_between)

STAT_NAMES = ("mean", "median", "min", "max", "skew", "kurt")
DEFAULT_BUCKET_SECONDS = 3600
BUSY_EVENTS = 100_000
_ZERO_CHUNK = 4096


def stat_columns(prefix: str) -> list[str]:
    return [f"{prefix}_gap_{s}" for s in STAT_NAMES]


def instants(events: DataFrame, key: str = "member_id", ts: str = "timestamp") -> DataFrame:
    """``(key, ts, _c)``: how many rows share each member and instant (null ts kept)."""
    return events.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_c"))


def _bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(int(bucket_seconds) * 1_000_000))


def _bucketed(inst: DataFrame, key: str, ts: str, bucket_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Add the in-bucket previous instant, and the per-bucket boundary table."""
    inst = inst.withColumn("_b", _bucket(ts, bucket_seconds))
    w = Window.partitionBy(key, "_b").orderBy(ts)
    inst = inst.withColumn("_prev", F.when(F.col(ts).isNotNull(), F.lag(ts).over(w)))
    # No filter on ts here: it would be pushed below the instant aggregation and
    # stop both branches from sharing one shuffle. The null bucket sorts first
    # and has a null ``_last``, so it never supplies a boundary.
    buckets = inst.groupBy(key, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    w2 = Window.partitionBy(key).orderBy(F.col("_b").asc_nulls_first())
    bounds = buckets.select(key, "_b", "_first", F.lag("_last").over(w2).alias("_prev_last"))
    return inst, bounds


def instant_gaps(inst: DataFrame, key: str = "member_id", ts: str = "timestamp",
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Gap rows and the bucketed instant table.

    The gap rows are ``(key, ts, gap)`` once per distinct non-null instant, plus
    ``(key, null, null)`` for undated instants; ``gap`` is null for the member's
    earliest instant. The first instant of each bucket comes from the bucket table
    and the others from the window, combined by a union rather than a join.
    """
    inst, bounds = _bucketed(inst, key, ts, bucket_seconds)
    inner = inst.where(F.col("_prev").isNotNull() | F.col(ts).isNull()).select(
        key, ts, seconds_between(F.col("_prev"), F.col(ts)).alias("gap"))
    firsts = bounds.where(F.col("_first").isNotNull()).select(
        key, F.col("_first").alias(ts),
        seconds_between(F.col("_prev_last"), F.col("_first")).alias("gap"))
    return inner.unionByName(firsts), inst


def busy_keys(events: DataFrame, key: str = "member_id", limit: int = BUSY_EVENTS) -> DataFrame:
    """``(key, _busy)`` for each key with more than ``limit`` rows; at most one for every ``limit`` rows."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit).select(
        key, F.lit(True).alias("_busy"))


def _stat_rows(inst: DataFrame, busy: DataFrame, key: str, ts: str, bucket_seconds: int) -> DataFrame:
    """Rows ``(key, g, w, is_gap)`` whose weighted multiset is the member's gaps.

    Every instant gives a row, so that every member has one; ``g`` is null where the window has no earlier
    instant. Members outside ``busy`` have one window each. Only the others need buckets and their edges.
    """
    def row(gap: Column, weight: Column, is_gap: bool) -> Column:
        return F.struct(gap.alias("g"), weight.cast("long").alias("w"), F.lit(is_gap).alias("is_gap"))

    bucket = F.when(F.col("_busy"), _bucket(ts, bucket_seconds)).otherwise(F.lit(0))
    placed = inst.join(F.broadcast(busy), key, "left").withColumn("_b", bucket)
    previous = F.lag(ts).over(Window.partitionBy(key, "_b").orderBy(ts))
    gap = row(seconds_between(previous, F.col(ts)), F.lit(1), True)
    repeats = F.when(F.col(ts).isNotNull(), F.col("_c") - 1).otherwise(F.lit(0))
    entries = F.when(repeats > 0, F.array(gap, row(F.lit(0.0), repeats, False))).otherwise(F.array(gap))
    inner = placed.select(key, entries.alias("e")).select(key, F.inline("e"))
    _, bounds = _bucketed(inst.join(F.broadcast(busy), key, "left_semi"), key, ts, bucket_seconds)
    edge = (bounds.where(F.col("_prev_last").isNotNull())
            .select(key, seconds_between(F.col("_prev_last"), F.col("_first")).alias("g"),
                    F.lit(1).cast("long").alias("w"), F.lit(True).alias("is_gap")))
    return inner.unionByName(edge)


def _summarise(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """Exact six statistics from weighted gap rows.

    Moments of the positive gaps come from Spark's stable central-moment
    aggregates; the ``z`` zero gaps are merged in with the pairwise-combination
    formulas for central moments.
    """
    g = F.when(F.col("is_gap"), F.col("g"))
    agg = rows.groupBy(key).agg(
        F.count(g).alias("na"), F.avg(g).alias("ma"), F.var_pop(g).alias("va"),
        F.skewness(g).alias("sa"), F.kurtosis(g).alias("ka"),
        F.min(g).alias("mina"), F.max(g).alias("maxa"),
        F.coalesce(F.sum(F.when(~F.col("is_gap"), F.col("w"))), F.lit(0)).alias("z"),
        F.percentile(F.col("g"), F.lit(0.5), F.col("w")).alias("med"),
    )
    na = F.col("na").cast("double")
    z = F.col("z").cast("double")
    n_long = F.col("na") + F.col("z")
    n = na + z
    va = F.coalesce(F.col("va"), F.lit(0.0))
    m2a = va * na
    has_var = va > 0
    m3a = F.when(has_var, F.coalesce(F.col("sa"), F.lit(0.0)) * na * F.pow(va, 1.5)).otherwise(0.0)
    m4a = F.when(has_var, (F.coalesce(F.col("ka"), F.lit(-3.0)) + 3.0) * na * va * va).otherwise(0.0)
    d = -F.coalesce(F.col("ma"), F.lit(0.0))
    m2 = m2a + d * d * na * z / n
    m3 = m3a + d * d * d * na * z * (na - z) / (n * n) - 3.0 * d * z * m2a / n
    m4 = (m4a + d * d * d * d * na * z * (na * na - na * z + z * z) / (n * n * n)
          + 6.0 * d * d * z * z * m2a / (n * n) - 4.0 * d * z * m3a / n)
    ok = (n_long > 0) & (m2 > 0)
    g1 = F.when(ok, F.sqrt(n) * m3 / F.pow(m2, 1.5))
    g2 = F.when(ok, n * m4 / (m2 * m2) - 3.0)
    some = n_long > 0
    out = agg.select(
        key,
        F.when(some, F.coalesce(na * F.col("ma"), F.lit(0.0)) / n).otherwise(0.0)
         .alias(f"{prefix}_gap_mean"),
        F.when(some, F.col("med")).otherwise(0.0).alias(f"{prefix}_gap_median"),
        F.when(F.col("z") > 0, F.lit(0.0)).when(F.col("na") > 0, F.col("mina"))
         .otherwise(0.0).alias(f"{prefix}_gap_min"),
        F.when(F.col("na") > 0, F.col("maxa")).otherwise(0.0).alias(f"{prefix}_gap_max"),
        F.coalesce(bias_corrected_skew(g1, n_long), F.lit(0.0)).alias(f"{prefix}_gap_skew"),
        F.coalesce(bias_corrected_kurt(g2, n_long), F.lit(0.0)).alias(f"{prefix}_gap_kurt"),
    )
    return out


def gap_statistics_from_instants(inst: DataFrame, key: str = "member_id",
                                 ts: str = "timestamp", prefix: str = "usage",
                                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                                 busy: DataFrame | None = None) -> DataFrame:
    """Six gap statistics per member from an instant-count table ``(key, ts, _c)``.

    ``busy`` names the members whose instants are spread over buckets, by default those of :func:`busy_keys`.
    """
    busy = busy_keys(inst, key) if busy is None else busy
    return _summarise(_stat_rows(inst, busy, key, ts, bucket_seconds), key, prefix)


def gap_statistics(events: DataFrame, key: str = "member_id", ts: str = "timestamp",
                   prefix: str = "usage",
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   busy_events: int = BUSY_EVENTS) -> DataFrame:
    """Mean, median, min, max, skewness and kurtosis of the gaps per member.

    One row per member present in ``events`` (also when every timestamp is null).
    Gaps are seconds between consecutive non-null timestamps in time order; equal
    timestamps give gaps of 0. Skewness and kurtosis are bias-corrected sample
    statistics, 0 below 3 and 4 gaps and for constant gaps. Fewer than two
    timestamps give six zeros. Only members with more than ``busy_events`` rows are spread over buckets.
    """
    inst = instants(events.select(key, ts), key, ts)
    return gap_statistics_from_instants(inst, key, ts, prefix, bucket_seconds, busy_keys(events, key, busy_events))


def _expand_zeros(df: DataFrame, key: str, ts: str, count_col: str) -> DataFrame:
    """``count_col - 1`` rows of gap 0 per dated instant, in bounded-size pieces."""
    # One predicate on the count of dated rows, so no separate ts filter is pushed
    # down into the shared instant shuffle.
    dated = F.when(F.col(ts).isNotNull(), F.col(count_col)).otherwise(F.lit(0))
    pieces = (df.withColumn("_dc", dated).where(F.col("_dc") > 1)
              .select(key, ts, "_dc",
                      F.explode(F.sequence(F.lit(0).cast("long"),
                                           F.floor((F.col("_dc") - 2) / _ZERO_CHUNK)))
                      .alias("_k")))
    size = F.least(F.lit(_ZERO_CHUNK).cast("long"),
                   F.col("_dc") - 1 - F.col("_k") * _ZERO_CHUNK).cast("int")
    return pieces.select(key, ts, F.explode(F.array_repeat(F.lit(0.0), size)).alias("gap"))


def event_gaps(events: DataFrame, key: str = "member_id", ts: str = "timestamp",
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per event with a timestamp: seconds since the member's previous event.

    The earliest event of a member has a null gap. Of several events at the same
    instant one takes the gap from the earlier time and the others get 0.
    """
    inst = instants(events.select(key, ts).where(F.col(ts).isNotNull()), key, ts)
    gaps_, inst = instant_gaps(inst, key, ts, bucket_seconds)
    first = gaps_.select(key, ts, F.col("gap").alias("gap_seconds"))
    zeros = _expand_zeros(inst, key, ts, "_c").withColumnRenamed("gap", "gap_seconds")
    return first.unionByName(zeros)


def approx_gap_median(events: DataFrame, key: str = "member_id", ts: str = "timestamp",
                      accuracy: int = 10_000,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      column: str = "usage_gap_median_approx") -> DataFrame:
    """Per-member median gap from a bounded-memory quantile sketch.

    The rank error is at most n / ``accuracy``; 0 when a member has no gap.
    """
    inst = instants(events.select(key, ts), key, ts)
    gaps_, inst = instant_gaps(inst, key, ts, bucket_seconds)
    rows = gaps_.select(key, "gap").unionByName(
        _expand_zeros(inst, key, ts, "_c").select(key, "gap"))
    return rows.groupBy(key).agg(
        F.coalesce(F.percentile_approx("gap", 0.5, accuracy), F.lit(0.0)).alias(column))
