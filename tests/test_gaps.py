"""Gap statistics: known answers, duplicate instants, undated rows, a busy member."""
import datetime as dt

import numpy as np
import pandas as pd
import pytest

from attrition.operators import gaps

BASE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
OFFSETS = {1: [0, 60, 180, 420, 900, 2820], 2: [0, 60, 360, 720], 3: [0, 60, 360],
           4: [0, 60, 120, 180, 240, 300], 5: [0, 0, 60], 6: [0, 90], 7: [0]}
EXPECTED = {
    1: (564, 240, 60, 1920, 2.008643, 4.117433), 2: (240, 300, 60, 360, -1.457863, 0),
    3: (180, 180, 60, 300, 0, 0), 4: (60, 60, 60, 60, 0, 0), 5: (30, 30, 0, 60, 0, 0),
    6: (90, 90, 90, 90, 0, 0), 7: (0, 0, 0, 0, 0, 0), 8: (0, 0, 0, 0, 0, 0),
}


def _events(spark, offsets=OFFSETS, extra_null=True):
    rows = [(m, BASE + dt.timedelta(seconds=s)) for m, o in offsets.items() for s in o]
    if extra_null:
        rows += [(1, None), (8, None)]
    return spark.createDataFrame(rows[::-1], "member_id long, timestamp timestamp")


def _pandas_stats(df: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for m, g in df.groupby("member_id"):
        ts = g["timestamp"].dropna().sort_values()
        d = ts.diff().dropna().dt.total_seconds()
        if len(ts) < 2:
            out[m] = [0.0] * 6
            continue
        vals = [d.mean(), d.median(), d.min(), d.max(), d.skew(), d.kurt()]
        out[m] = [0.0 if pd.isna(v) else float(v) for v in vals]
    return pd.DataFrame.from_dict(out, orient="index", columns=gaps.stat_columns("usage"))


def test_known_answers(spark):
    got = gaps.gap_statistics(_events(spark)).toPandas().set_index("member_id")
    for m, exp in EXPECTED.items():
        np.testing.assert_allclose(got.loc[m].values, exp, atol=1e-6)


def test_null_timestamp_changes_nothing(spark):
    a = gaps.gap_statistics(_events(spark, extra_null=False)).toPandas().set_index("member_id")
    b = gaps.gap_statistics(_events(spark)).toPandas().set_index("member_id").loc[a.index]
    np.testing.assert_allclose(a.values, b.values)


@pytest.mark.parametrize("bucket", [1, 60, 3600, 86400 * 30])
def test_bucket_width_does_not_change_results(spark, bucket):
    ref = gaps.gap_statistics(_events(spark)).toPandas().set_index("member_id").sort_index()
    got = gaps.gap_statistics(_events(spark), bucket_seconds=bucket).toPandas().set_index(
        "member_id").sort_index()
    np.testing.assert_allclose(got.values, ref.values, atol=1e-9)


@pytest.mark.parametrize("busy", [0, 3])
def test_busy_members_get_the_same_results_from_buckets(spark, busy):
    ref, got = (gaps.gap_statistics(_events(spark), bucket_seconds=100, busy_events=limit).toPandas().set_index(
        "member_id").sort_index() for limit in (1000, busy))
    np.testing.assert_allclose(got.values, ref.values, atol=1e-9)


def test_only_busy_members_are_spread_over_buckets(spark):
    inst, busy = gaps.instants(_events(spark)), gaps.busy_keys(_events(spark), limit=6)
    assert [r.member_id for r in busy.collect()] == [1]
    rows = gaps._stat_rows(inst, busy, "member_id", "timestamp", 1).groupBy("member_id").count().collect()
    # A row for each instant, and for member 1 the five edges between its buckets.
    assert {r.member_id: r["count"] for r in rows} == {1: 7 + 5, 2: 4, 3: 3, 4: 6, 5: 3, 6: 2, 7: 1, 8: 1}


def test_busy_member_matches_pandas(spark):
    rng = np.random.default_rng(7)
    # Made-up events: one busy member with bursts and repeats, plus a few quiet ones.
    busy = np.sort(rng.integers(0, 5 * 86400 * 1000, 20000)) // 1000
    busy = np.concatenate([busy, busy[:500], np.full(300, busy[100])])
    rows = [(42, BASE + dt.timedelta(seconds=int(s))) for s in busy]
    for m in range(1, 6):
        rows += [(m, BASE + dt.timedelta(seconds=int(s))) for s in rng.integers(0, 10**6, 30)]
    df = spark.createDataFrame(rows, "member_id long, timestamp timestamp").repartition(7)
    got = gaps.gap_statistics(df).toPandas().set_index("member_id").sort_index()
    exp = _pandas_stats(pd.DataFrame(rows, columns=["member_id", "timestamp"])).sort_index()
    np.testing.assert_allclose(got.values, exp.values, rtol=1e-7, atol=1e-7)


def test_event_gaps_rows(spark):
    got = gaps.event_gaps(_events(spark)).toPandas()
    assert len(got) == sum(len(o) for o in OFFSETS.values())
    m5 = sorted(got[got.member_id == 5].gap_seconds.fillna(-1).tolist())
    assert m5 == [-1, 0.0, 60.0]


def test_approx_median_within_band(spark):
    got = gaps.approx_gap_median(_events(spark)).toPandas().set_index("member_id")
    assert got.loc[1, "usage_gap_median_approx"] in (120.0, 240.0, 480.0)
    assert got.loc[7, "usage_gap_median_approx"] == 0.0
    assert got.loc[8, "usage_gap_median_approx"] == 0.0
