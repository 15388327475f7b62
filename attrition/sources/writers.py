"""Sinks: the ranked outreach file, metric text files, split and clean tables.

Every writer replaces its target (mode ``overwrite``), so a rerun never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKED_COLUMNS = ("member_id", "prioritization_score", "churn", "outreach", "signup_date", "rank")


def write_ranked_csv(ranked: DataFrame, path: str) -> str:
    """One headed CSV in rank order; the label column is named ``true`` in the file.

    The list is range-sorted in parallel and the sorted partitions are written by
    one task in order, giving a single part file in ``path``.
    """
    out = ranked.select(*[F.col(c).alias("true") if c == "churn" else F.col(c)
                          for c in RANKED_COLUMNS])
    (out.orderBy("rank").coalesce(1).write.mode("overwrite")
     .option("header", True).csv(path))
    return path


def write_text_lines(lines: DataFrame, path: str) -> str:
    """A one-column DataFrame of ordered lines written as one text file."""
    lines.coalesce(1).write.mode("overwrite").text(path)
    return path


def write_table(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path
