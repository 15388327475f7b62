"""Per-member category counts and the fitted category vocabularies.

Counts are kept long (member, value, count): that form has no width limit and shuffles only
pre-aggregated pairs. The vocabulary is a table too, frozen when it is fitted, so training and
scoring members have the same features, and values seen only at scoring time get none. A member's
counts come together as a list of the entries that the member has, however long the vocabulary is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.columns import feature_name


def category_counts(df: DataFrame, key: str, value: str, count_col: str) -> DataFrame:
    """Rows per (key, non-null value); exact duplicates each count."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(key, value).agg(F.count(F.lit(1)).alias(count_col)))


def distinct_values(df: DataFrame, key: str, value: str, count_col: str,
                    distinct_col: str) -> DataFrame:
    """Per key: rows with a non-null value and number of distinct non-null values.

    Distinct values are counted from the (key, value) pre-aggregate, so a member with
    many rows contributes one row per distinct value to the shuffle by key.
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy(key).agg(
        F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("_rows"))), F.lit(0))
        .cast("long").alias(count_col),
        F.count(F.col(value)).cast("long").alias(distinct_col))


def approx_distinct_values(df: DataFrame, key: str, value: str, column: str,
                           log_buckets: int = 13) -> DataFrame:
    """Per key: estimate of distinct non-null values from a sketch that stays small for few values."""
    sketch = F.hll_sketch_agg(value, log_buckets)
    return df.groupBy(key).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias(column))


def vocabulary(df: DataFrame, value: str, kind: str) -> DataFrame:
    """Distinct non-null values with a safe, unique column name: (kind, value, column_name)."""
    values = df.where(F.col(value).isNotNull()).select(F.col(value).alias("value")).distinct()
    return values.select(F.lit(kind).alias("kind"), "value",
                         feature_name(F.lit(kind), F.col("value")).alias("column_name"))


def known_counts(counts: DataFrame, vocabulary: DataFrame, key: str = "member_id") -> DataFrame:
    """Per key, its counts of vocabulary entries as a list of (place, n), in the order of places.

    ``counts`` is ``(key, kind, value, n)``. Values outside the vocabulary are left out, and so are keys
    that have no other.
    """
    placed = counts.join(vocabulary.select("kind", "value", "place"), ["kind", "value"])
    return placed.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("place", "n"))).alias("counts"))


def count_maps(counts: DataFrame, vocabulary: DataFrame, kinds: list[str], key: str = "member_id") -> DataFrame:
    """Per key and for each of ``kinds``, a map ``<kind>_counts`` from column name to count."""
    named = counts.join(vocabulary.select("kind", "value", "column_name"), ["kind", "value"])
    entry = F.struct("column_name", "n")
    return named.groupBy(key).agg(*[
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == kind, entry))).alias(f"{kind}_counts") for kind in kinds])


def count_columns(rows: DataFrame, counts: str, names: list[str]) -> DataFrame:
    """``rows`` with the map ``counts`` replaced by a column for each of ``names``, 0 where it is absent."""
    keep = [c for c in rows.columns if c != counts]
    return rows.select(*keep, *[F.coalesce(F.element_at(counts, name), F.lit(0)).alias(name) for name in names])
