"""Claims-per-member-and-code counts kept current while claim files arrive.

Spark's stateful streaming aggregation holds the running counts in its state
store (partitioned by member and code) and emits, per micro-batch, only the pairs
whose count changed (update mode). Those rows replace their keys in a bucketed
result table; a replayed batch id is skipped, so nothing is counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.session import work_dir
from attrition.sources.tables import CLAIMS_SCHEMA, table_path
from attrition.streaming.store import KeyedTable, only

KEYS = ["member_id", "icd_code"]


def run_claim_count_stream(spark: SparkSession, source: str, result_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           file_glob: str | None = None) -> DataFrame:
    """Process all available claim files under ``source``; return the count table."""
    reader = spark.readStream.schema(CLAIMS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    counts = (reader.parquet(source).where(F.col("icd_code").isNotNull())
              .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("claims")))
    table = KeyedTable(spark, result_dir, KEYS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        key = f"batch-{batch_id}"
        if table.applied(key):
            return
        changed = batch.select(*KEYS, F.col("claims").cast("long"))
        table.upsert(changed, key)

    query = (counts.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    out = table.read()
    return out if out is not None else spark.createDataFrame(
        [], "member_id long, icd_code string, claims long")


def streaming_claim_code_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stream the claims table into claims-per-member-and-code counts."""
    tag = hashlib.md5(base.encode()).hexdigest()[:10]
    root = work_dir(spark, f"streaming_claim_code_counts-{tag}")
    return run_claim_count_stream(spark, only(table_path(base, "claims")), f"{root}/counts", f"{root}/checkpoint")
