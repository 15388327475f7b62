"""Streams and batch merges end equal to the batch jobs, and replays change nothing."""
import datetime as dt
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.operators import gaps
from attrition.plans.activity import (claim_code_counts, claim_code_counts_of, member_activity_features_of,
                                      usage_gap_stats)
from attrition.sources.ingest import ingest_member_tables_to
from attrition.sources.tables import MemberTables, read_member_tables
from attrition.streaming.activity_store import ActivityStore
from attrition.streaming.claims_stream import run_claim_count_stream, streaming_claim_code_counts
from attrition.streaming.store import BUCKETS, BatchState, KeyedTable, bucket_of
from attrition.streaming.usage_stream import run_usage_gap_stream, streaming_usage_gap_stats


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_usage_stream_with_late_files_and_restart(spark, sf_small, tmp_path):
    usage = spark.read.parquet(f"{sf_small}/app_usage.parquet")
    src = tmp_path / "src"
    pieces = usage.randomSplit([0.4, 0.3, 0.3], seed=5)
    # Later files hold rows with earlier timestamps too, as late data would.
    for i, part in enumerate(pieces[:2]):
        part.coalesce(1).write.parquet(str(src / f"p{i}"))
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    run_usage_gap_stream(spark, f"{src}/*", state, ckpt, max_files_per_trigger=1,
                         file_glob="*.parquet")
    pieces[2].coalesce(1).write.parquet(str(src / "p2"))
    got = run_usage_gap_stream(spark, f"{src}/*", state, ckpt, max_files_per_trigger=1,
                               file_glob="*.parquet")
    ref = gaps.gap_statistics(usage, prefix="usage")
    a, b = _sorted(got, ["member_id"]), _sorted(ref, ["member_id"])
    np.testing.assert_allclose(a.values, b.values, rtol=1e-9, atol=1e-9)


def test_claim_stream_counts(spark, sf_small, tmp_path):
    claims = spark.read.parquet(f"{sf_small}/claims.parquet")
    src = tmp_path / "src"
    for i, part in enumerate(claims.randomSplit([0.5, 0.5], seed=2)):
        part.coalesce(1).write.parquet(str(src / f"p{i}"))
    got = run_claim_count_stream(spark, f"{src}/*", str(tmp_path / "out"), str(tmp_path / "ck"),
                                 max_files_per_trigger=1, file_glob="*.parquet")
    keys = ["member_id", "icd_code"]
    assert _sorted(got, keys).equals(_sorted(claim_code_counts_of(claims), keys))


def test_upsert_batches_and_replay(spark, sf_small, tmp_path):
    tables = read_member_tables(spark, sf_small)
    ref = _sorted(member_activity_features_of(tables), ["member_id"])
    store = ActivityStore(spark, str(tmp_path / "store"))
    halves = [t.randomSplit([0.5, 0.5], seed=9) for _, t in tables.items()]
    first = MemberTables(*(h[0] for h in halves))
    second = MemberTables(*(h[1] for h in halves))
    assert store.merge(first, "monday")
    assert store.merge(second, "tuesday")
    assert not store.merge(first, "monday")
    got = _sorted(store.table(), ["member_id"])
    assert list(got.columns) == list(ref.columns) and len(got) == len(ref)
    np.testing.assert_allclose(got.drop(columns=["churn"]).values.astype(float),
                               ref.drop(columns=["churn"]).values.astype(float), rtol=1e-9, atol=1e-9)


def test_equal_batches_with_different_ids_both_count(spark, sf_small, tmp_path):
    tables = read_member_tables(spark, sf_small)
    day = tables.map(lambda name, t: t.limit(0) if name == "churn_labels" else t.limit(40))
    day = day.map(lambda _, t: spark.createDataFrame(t.collect(), t.schema))
    store = ActivityStore(spark, str(tmp_path / "store"))
    assert store.merge(day, "a") and store.merge(day, "b") and not store.merge(day, "a")
    twice = day.map(lambda _, t: t.unionByName(t))
    got, ref = (_sorted(t, ["member_id"]) for t in (store.table(), member_activity_features_of(twice)))
    np.testing.assert_allclose(got.drop(columns=["churn"]).values.astype(float),
                               ref.drop(columns=["churn"]).values.astype(float), rtol=1e-9, atol=1e-9)


def test_commits_rewrite_only_their_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["member_id"])
    assert table.read() is None
    table.upsert(spark.range(2000).selectExpr("id AS member_id", "0 AS n"), "all")
    before = table.versions()
    table.upsert(spark.createDataFrame([(7, 1), (5000, 1)], "member_id long, n int"), "two")
    after = table.versions()
    assert len(before) == BUCKETS and sum(after[b] != before[b] for b in before) <= 2
    rows = {r.member_id: r.n for r in table.read().collect()}
    assert len(rows) == table.read().count() == 2001 and {m for m, n in rows.items() if n} == {7, 5000}
    assert table.applied("two") and not table.applied("three")
    table.upsert(spark.createDataFrame([], "member_id long, n int"), "none")
    assert table.applied("none") and table.versions() == after


@pytest.mark.parametrize("files", [None, 3])
def test_stream_jobs_read_files_and_folders(spark, sf_small, tmp_path, files):
    base = tmp_path / "members"
    base.mkdir()
    for name in ("app_usage", "claims", "web_visits"):
        if files:
            spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(files).write.parquet(f"{base}/{name}.parquet")
        else:
            shutil.copy(f"{sf_small}/{name}.parquet", base)
    got, ref = (_sorted(f(spark, str(base)), ["member_id"]) for f in (streaming_usage_gap_stats, usage_gap_stats))
    assert len(got) == len(ref) > 0
    np.testing.assert_allclose(got.values, ref.values, rtol=1e-9, atol=1e-9)
    keys = ["member_id", "icd_code"]
    assert _sorted(streaming_claim_code_counts(spark, str(base)), keys).equals(_sorted(claim_code_counts(spark, str(base)), keys))


def test_ingest_quarantines_bad_rows(spark, tmp_path):
    src = tmp_path / "src"
    # Made-up member rows with a null id, an invalid flag and a repeated label id.
    spark.createDataFrame([(1, "session", dt.datetime(2026, 3, 2)), (None, "session", None)],
                          "member_id long, event_type string, timestamp timestamp"
                          ).write.parquet(str(src / "app_usage.parquet"))
    spark.createDataFrame([(1, "u", "T", None, None)],
                          "member_id long, url string, title string, description string, timestamp timestamp"
                          ).write.parquet(str(src / "web_visits.parquet"))
    spark.createDataFrame([(1, None, None)], "member_id long, icd_code string, diagnosis_date date"
                          ).write.parquet(str(src / "claims.parquet"))
    spark.createDataFrame([(1, None, 0, 1), (2, None, 2, 0), (3, None, 1, 0), (3, None, 0, 0)],
                          "member_id long, signup_date date, churn int, outreach int"
                          ).write.parquet(str(src / "churn_labels.parquet"))
    out = str(tmp_path / "out")
    summary = {r["table_name"]: r for r in ingest_member_tables_to(spark, str(src), out).collect()}
    assert (summary["app_usage"]["rows_kept"], summary["app_usage"]["rows_rejected"]) == (1, 1)
    assert (summary["churn_labels"]["rows_kept"], summary["churn_labels"]["rows_rejected"]) == (1, 3)
    again = {r["table_name"]: r for r in ingest_member_tables_to(spark, str(src), out).collect()}
    assert again == summary
    assert spark.read.parquet(f"{out}/quarantine").count() == 4


def test_instants_of_one_member_do_not_meet_in_one_task(spark, tmp_path):
    state = BatchState(spark, str(tmp_path / "state"))
    rows = spark.range(1000).select(F.lit(7).cast("long").alias("member_id"), F.timestamp_seconds("id").alias("timestamp"),
                                    F.lit(1).cast("long").alias("_c"))
    for batch in ("first", "second"):
        state.write(rows, batch)
    members = rows.select("member_id").distinct()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = state.instants_of(members, [members.select(bucket_of(["member_id"])).first()[0]])
        sizes = merged.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.sum("_c").alias("c")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r.n for r in sizes) == 1000 and sum(r.c for r in sizes) == 2000
    assert max(r.n for r in sizes) < 500
