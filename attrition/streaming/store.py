"""Keyed tables on plain Parquet for incremental jobs, of which a commit rewrites only what it touches.

Rows live in buckets by a hash of their key. A commit writes new files for the buckets that its rows fall
into, in a folder ``v=<n>`` of its own, and then appends to a log which version each of these buckets now
has. All other buckets keep their files. A version without its log rows is ignored and later
overwritten, so a crash between the two steps loses nothing. The log also records the id of the batch
that a version applied, which makes replaying a batch harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from attrition.session import cut_lineage

BUCKETS = 64
LOG = "version long, batch_key string, bucket int"


def only(path: str) -> str:
    """A pattern that matches just this path; streams read from one whether it is a file or a folder."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def bucket_of(keys: list[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class KeyedTable:
    """A table with one row for each value of ``keys``."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/_log")
        except AnalysisException:
            return None

    def applied(self, batch_key: str) -> bool:
        log = self._log()
        return log is not None and not log.where(F.col("batch_key") == batch_key).isEmpty()

    def versions(self) -> dict[int, int]:
        """The version that each bucket has now; at most BUCKETS entries."""
        log = self._log()
        if log is None:
            return {}
        rows = log.where("bucket IS NOT NULL").groupBy("bucket").agg(F.max("version").alias("version")).collect()
        return {row.bucket: row.version for row in rows}

    def read(self, buckets: set[int] | None = None) -> DataFrame | None:
        """All rows, or those of some buckets, from these buckets' files alone; None if there are none."""
        paths = [f"{self.root}/v={version}/_bucket={bucket}" for bucket, version in self.versions().items()
                 if buckets is None or bucket in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def upsert(self, changed: DataFrame, batch_key: str) -> None:
        """Replace or add the rows of ``changed``, one for each key, as the effect of a batch."""
        changed = cut_lineage(changed.withColumn("_bucket", bucket_of(self.keys)))
        touched = {row[0] for row in changed.select("_bucket").distinct().collect()}
        log = self._log()
        version = 1 + ((log.agg(F.max("version")).first()[0] or 0) if log is not None else 0)
        rows, previous = changed, self.read(touched)
        if previous is not None:
            kept = previous.join(changed.select(*self.keys), self.keys, "left_anti")
            rows = changed.unionByName(kept.withColumn("_bucket", bucket_of(self.keys)))
        if touched:
            # One task writes a bucket, so that it stays one file.
            rows.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.root}/v={version}")
        entries = [(version, batch_key, bucket) for bucket in touched] or [(version, batch_key, None)]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")


class BatchState:
    """Append-only rows by member bucket, of which a merge reads only the buckets that it needs.

    A merge writes its own rows first; their columns are those that are read.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "member_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def write(self, rows: DataFrame, batch: str) -> None:
        """Keep the rows of a batch; writing it again replaces them."""
        bucketed = rows.withColumn("_bucket", bucket_of([self.key])).repartition("_bucket")
        self._schema = StructType([*bucketed.schema, StructField("_batch", StringType())])
        bucketed.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.root}/_batch={batch}")

    def of(self, members: DataFrame, buckets: list[int]) -> DataFrame:
        """The rows of ``members``, who all fall into ``buckets``, from every batch."""
        stored = self.spark.read.schema(self._schema).option("basePath", self.root).parquet(f"{self.root}/_batch=*")
        return stored.where(F.col("_bucket").isin(buckets)).drop("_bucket", "_batch").join(members, self.key, "left_semi")

    def instants_of(self, members: DataFrame, buckets: list[int]) -> DataFrame:
        """The rows of :meth:`of` as ``(key, timestamp, _c)``, with the counts ``_c`` of all batches added up.

        The lookup of members may bring all instants of one into a task. They are dealt out again by
        instant, or that task would also hold them for every later step.
        """
        rows = self.of(members, buckets).repartition(self.key, "timestamp")
        return rows.groupBy(self.key, "timestamp").agg(F.sum("_c").alias("_c"))


def fingerprint(tables: dict[str, DataFrame]) -> str:
    """A content key for a batch: row counts and order-free row hashes per table."""
    parts = []
    for name in sorted(tables):
        df = tables[name]
        row = df.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
        parts.append(f"{name}:{row['n']}:{row['h']}")
    return "|".join(parts)
