"""Whether the members to be scored still look like those the ranker learns from."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators.drift import column_drift
from attrition.plans.activity import (ACTIVITY_COLUMNS, MEMBER_ACTIVITY_FEATURES_SQL,
                                      member_activity_features_of)
from attrition.sources.tables import read_member_tables


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Each activity feature's mean, spread and distribution, training members against test members."""
    train, test = (member_activity_features_of(read_member_tables(spark, base, prefix)) for prefix in ("", "test_"))
    drift = column_drift(train, test, ACTIVITY_COLUMNS)
    return drift.select(F.col("column").alias("feature"), *[
        F.col(f"{what}_{side}").alias(f"{name}_{'members' if what == 'rows' else what}")
        for what in ("rows", "mean", "std") for side, name in (("before", "train"), ("after", "test"))], "ks")


_TEST_FEATURES_SQL = re.sub(r"\b(app_usage|web_visits|claims|churn_labels)\b", r"test_\1", MEMBER_ACTIVITY_FEATURES_SQL)
_LONG = ", ".join(f"CAST({name} AS DOUBLE) AS {name}" for name in ACTIVITY_COLUMNS)

FEATURE_DRIFT_SQL = f"""
WITH a AS (UNPIVOT (SELECT {_LONG} FROM ({MEMBER_ACTIVITY_FEATURES_SQL})) ON * INTO NAME feature VALUE x),
b AS (UNPIVOT (SELECT {_LONG} FROM ({_TEST_FEATURES_SQL})) ON * INTO NAME feature VALUE x),
n AS (SELECT feature, x, SUM(l) AS l, SUM(r) AS r
      FROM (SELECT feature, x, 1 AS l, 0 AS r FROM a UNION ALL SELECT feature, x, 0, 1 FROM b) GROUP BY feature, x),
c AS (SELECT feature, SUM(l) OVER w / SUM(l) OVER p AS fl, SUM(r) OVER w / SUM(r) OVER p AS fr
      FROM n WINDOW w AS (PARTITION BY feature ORDER BY x), p AS (PARTITION BY feature))
SELECT s.feature, CAST(s.n AS BIGINT) AS train_members, CAST(t.n AS BIGINT) AS test_members,
       s.mean AS train_mean, t.mean AS test_mean, s.std AS train_std, t.std AS test_std, k.ks
FROM (SELECT feature, COUNT(*) AS n, AVG(x) AS mean, STDDEV_SAMP(x) AS std FROM a GROUP BY feature) s
JOIN (SELECT feature, COUNT(*) AS n, AVG(x) AS mean, STDDEV_SAMP(x) AS std FROM b GROUP BY feature) t USING (feature)
JOIN (SELECT feature, MAX(ABS(fl - fr)) AS ks FROM c GROUP BY feature) k USING (feature)
"""
