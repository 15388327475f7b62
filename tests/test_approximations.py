"""Approximate queries stay inside their stated error bounds on real tables."""
import math

import numpy as np
import pandas as pd

from attrition.plans import activity, standin


def test_median_within_rank_band(spark, sf_mid):
    usage = pd.read_parquet(f"{sf_mid}/app_usage.parquet")
    got = activity.approx_usage_gap_median(spark, sf_mid).toPandas().set_index("member_id")
    for m, g in usage.groupby("member_id"):
        ts = g["timestamp"].dropna().sort_values()
        d = np.sort(ts.diff().dropna().dt.total_seconds().values)
        v = got.loc[m, "usage_gap_median_approx"]
        if len(d) == 0:
            assert v == 0.0
            continue
        n = len(d)
        lo = d[max(1, math.floor(0.49 * n)) - 1]
        hi = d[min(n, math.ceil(0.51 * n) + 1) - 1]
        assert lo - 1e-9 <= v <= hi + 1e-9, (m, v, lo, hi)


def test_title_nunique_error(spark, sf_mid):
    visits = pd.read_parquet(f"{sf_mid}/web_visits.parquet")
    exact = visits.groupby("member_id")["title"].nunique()
    got = activity.approx_title_nunique(spark, sf_mid).toPandas().set_index("member_id")
    err = (got["title_nunique_approx"] - exact.reindex(got.index)).abs()
    d = exact.reindex(got.index)
    assert (err <= np.maximum(2, 0.15 * d)).all()
    assert (err <= np.maximum(1, 0.05 * d)).mean() >= 0.95


def test_binned_auc_close_to_exact(spark, sf_mid):
    exact = standin.roc_auc(spark, sf_mid).first()["auc"]
    approx = standin.approx_roc_auc(spark, sf_mid).first()["auc_approx"]
    assert abs(exact - approx) <= 0.005


def test_random_baseline_band(spark, sf_mid):
    rows = {r["label"]: r for r in standin.random_baseline(spark, sf_mid).collect()}
    p, q = rows["1"]["support"], rows["0"]["support"]
    assert abs(rows["auc"]["value"] - 0.5) <= 4 * math.sqrt((p + q + 1) / (12 * p * q))
    for c in ("0", "1"):
        assert abs(rows[c]["value"] - 0.5) <= 4 * math.sqrt(0.25 / rows[c]["support"])
