"""Per-member session gap statistics kept current while app session files arrive.

Late rows can carry any timestamp, so statistics cannot be updated from running
moments alone: a late event splits an existing gap. The job keeps the exact
state the statistics need, the per-member instant counts, by member bucket, and
recomputes the statistics only for members touched by a batch. A batch reads and
rewrites only its members' buckets. Progress lives in the stream checkpoint, and a
replayed batch id is skipped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from attrition.operators import gaps
from attrition.session import cut_lineage, work_dir
from attrition.sources.tables import APP_USAGE_SCHEMA, table_path
from attrition.streaming.store import BatchState, KeyedTable, bucket_of, only


class UsageGapState:
    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.instants = BatchState(spark, f"{root}/instants")
        self.results = KeyedTable(spark, f"{root}/stats", ["member_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key = f"batch-{batch_id}"
        if self.results.applied(key):
            return
        new = cut_lineage(gaps.instants(batch.select("member_id", "timestamp")))
        self.instants.write(new, str(batch_id))
        touched = new.select("member_id").distinct()
        buckets = [row[0] for row in touched.select(bucket_of(["member_id"])).distinct().collect()]
        if not buckets:
            return
        merged = self.instants.instants_of(touched, buckets)
        self.results.upsert(gaps.gap_statistics_from_instants(merged, prefix="usage"), key)

    def table(self) -> DataFrame | None:
        return self.results.read()


def run_usage_gap_stream(spark: SparkSession, source: str, state_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         file_glob: str | None = None) -> DataFrame:
    """Process every file available under the folder ``source``; return the result table.

    Uses an available-now trigger: all pending files are processed in one or more
    micro-batches, then the query stops. Running it again later picks up only new
    files. ``file_glob`` restricts which file names in the folder belong to the table.
    """
    reader = spark.readStream.schema(APP_USAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source)
    state = UsageGapState(spark, state_dir)
    query = (stream.writeStream.foreachBatch(lambda df, bid: state.apply(df, bid))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    out = state.table()
    if out is None:
        schema = "member_id long, " + ", ".join(f"{c} double" for c in gaps.stat_columns("usage"))
        return spark.createDataFrame([], schema)
    return out


def streaming_usage_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    """Stream the app session table into per-member gap statistics."""
    tag = hashlib.md5(base.encode()).hexdigest()[:10]
    root = work_dir(spark, f"streaming_usage_gap_stats-{tag}")
    return run_usage_gap_stream(spark, only(table_path(base, "app_usage")), f"{root}/state", f"{root}/checkpoint")
