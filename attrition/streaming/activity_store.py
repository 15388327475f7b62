"""A stored per-member activity feature table, updated by merging batches.

Each batch of new rows (any subset of the four member tables) is reduced to the
per-member state the features need - instant counts for both event tables,
(member, title) row counts, claim rows and labels - and kept by member bucket.
Features are then recomputed only for members the batch touches; their buckets alone
are read and rewritten, so a small batch costs little however large the table is. Whoever sends a
batch gives it an id: a batch whose id was merged before changes nothing, and batches
with different ids count in full, even when their rows are equal.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import gaps
from attrition.plans.activity import activity_features_from_parts
from attrition.session import cut_lineage, work_dir
from attrition.sources.tables import MemberTables, read_member_tables
from attrition.streaming.store import BatchState, KeyedTable, bucket_of, fingerprint

STATE_TABLES = ("usage_instants", "visit_instants", "title_rows", "claim_rows", "labels")


class ActivityStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        root = root.rstrip("/")
        self.features = KeyedTable(spark, f"{root}/features", ["member_id"])
        self.state = {name: BatchState(spark, f"{root}/state/{name}") for name in STATE_TABLES}

    @staticmethod
    def batch_state(batch: MemberTables) -> dict[str, DataFrame]:
        return {
            "usage_instants": gaps.instants(batch.app_usage.select("member_id", "timestamp")),
            "visit_instants": gaps.instants(batch.web_visits.select("member_id", "timestamp")),
            "title_rows": batch.web_visits.groupBy("member_id", "title").agg(
                F.count(F.lit(1)).alias("_rows")),
            "claim_rows": batch.claims.groupBy("member_id").agg(F.count(F.lit(1)).alias("_rows")),
            "labels": batch.churn_labels.select("member_id", "churn"),
        }

    def merge(self, batch: MemberTables, batch_id: str) -> bool:
        """Merge one batch; returns False when a batch with this id was merged before."""
        if self.features.applied(batch_id):
            return False
        folder = hashlib.sha1(batch_id.encode()).hexdigest()
        for name, df in self.batch_state(batch).items():
            self.state[name].write(df, folder)
        touched = None
        for _, df in batch.items():
            ids = df.select("member_id")
            touched = ids if touched is None else touched.unionByName(ids)
        touched = cut_lineage(touched.distinct())
        buckets = [row[0] for row in touched.select(bucket_of(["member_id"])).distinct().collect()]
        if buckets:
            self.features.upsert(self._recompute(touched, buckets), batch_id)
        return True

    def _recompute(self, members: DataFrame, buckets: list[int]) -> DataFrame:
        def mine(name: str) -> DataFrame:
            return self.state[name].of(members, buckets)

        usage = self.state["usage_instants"].instants_of(members, buckets)
        visits = self.state["visit_instants"].instants_of(members, buckets)
        titles = mine("title_rows").groupBy("member_id", "title").agg(F.sum("_rows").alias("_rows"))
        counts = titles.groupBy("member_id").agg(
            F.coalesce(F.sum(F.when(F.col("title").isNotNull(), F.col("_rows"))), F.lit(0))
            .cast("long").alias("title_count"),
            F.count("title").cast("long").alias("title_nunique"))
        claims = mine("claim_rows").groupBy("member_id").agg(
            F.sum("_rows").cast("long").alias("claim_rows"))
        labels = mine("labels").groupBy("member_id").agg(F.max("churn").alias("churn"))
        return activity_features_from_parts(
            gaps.gap_statistics_from_instants(usage, prefix="usage"),
            gaps.gap_statistics_from_instants(visits, prefix="visits"),
            counts, claims, labels)

    def table(self) -> DataFrame | None:
        return self.features.read()


def upsert_member_activity(spark: SparkSession, base: str) -> DataFrame:
    """Merge the member tables in ``base`` as one batch into the stored feature table.

    The batch is named by a fingerprint of its rows, so running the job again changes nothing.
    """
    tag = hashlib.md5(base.encode()).hexdigest()[:10]
    store = ActivityStore(spark, work_dir(spark, f"upsert_member_activity-{tag}"))
    tables = read_member_tables(spark, base)
    store.merge(tables, fingerprint(dict(tables.items())))
    return store.table()
