"""Exploration and data-quality jobs over one set of member tables.

Each job takes a session and the folder that holds the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over views
named like the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions.columns import safe_div
from attrition.operators.ranking import global_rank
from attrition.operators.stats import arm_counts, pearson, pooled_ztest, shares_within
from attrition.sources.tables import read_named

WINDOW_START = "2026-03-01 00:00:00+00:00"
WINDOW_END = "2026-06-01 00:00:00+00:00"
WINDOW_FIRST_DAY = "2026-03-01"
WINDOW_LAST_DAY = "2026-05-31"


def code_distribution_of(claims: DataFrame) -> DataFrame:
    """Claims per non-null code, share of all coded claims, and position by size."""
    coded = claims.where(F.col("icd_code").isNotNull())
    counts = coded.groupBy("icd_code").agg(F.count(F.lit(1)).alias("claims"))
    total = coded.agg(F.count(F.lit(1))).scalar()
    ranked = global_rank(counts, [F.col("claims").desc(), F.col("icd_code").asc()], "position")
    return ranked.select("icd_code", F.col("claims").cast("long"),
                         (F.lit(100.0) * F.col("claims") / total).alias("percent"), "position")


def code_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Number and percentage of claims per diagnosis code, largest first."""
    return code_distribution_of(read_named(spark, base, "claims"))


CODE_DISTRIBUTION_SQL = """
SELECT icd_code, CAST(COUNT(*) AS BIGINT) AS claims,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, icd_code) AS BIGINT) AS position
FROM claims WHERE icd_code IS NOT NULL GROUP BY icd_code
"""


def contacted_members(spark: SparkSession, base: str) -> DataFrame:
    """The outreach cohort: labelled members who were contacted, columns unchanged."""
    return read_named(spark, base, "churn_labels").where(F.col("outreach") == 1)


CONTACTED_MEMBERS_SQL = """
SELECT member_id, signup_date, churn, outreach FROM churn_labels WHERE outreach = 1
"""


def outreach_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of churn and outreach over all labelled members."""
    return pearson(read_named(spark, base, "churn_labels"), "churn", "outreach")


OUTREACH_CORRELATION_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS members,
       CASE WHEN stddev_pop(churn) * stddev_pop(outreach) > 0
            THEN covar_pop(churn, outreach) / (stddev_pop(churn) * stddev_pop(outreach)) END
         AS correlation
FROM churn_labels
"""


def churn_by_outreach(spark: SparkSession, base: str) -> DataFrame:
    """Share of churners and non-churners within each outreach arm."""
    return shares_within(read_named(spark, base, "churn_labels"), "outreach", "churn")


CHURN_BY_OUTREACH_SQL = """
WITH arms AS (SELECT DISTINCT outreach FROM churn_labels),
     grid AS (SELECT a.outreach, c.churn FROM arms a, (VALUES (0), (1)) c(churn))
SELECT CAST(g.outreach AS INTEGER) AS outreach, CAST(g.churn AS INTEGER) AS churn,
       CAST(COUNT(l.member_id) AS BIGINT) AS members,
       COUNT(l.member_id) * 1.0 /
         (SELECT COUNT(*) FROM churn_labels x WHERE x.outreach = g.outreach) AS share
FROM grid g LEFT JOIN churn_labels l ON l.outreach = g.outreach AND l.churn = g.churn
GROUP BY g.outreach, g.churn
"""


def outreach_effect_of(labels: DataFrame) -> DataFrame:
    """Arm sizes and churn, rates, correlation, pooled z-test and verdict, one row."""
    counts = arm_counts(labels)
    tested = pooled_ztest(counts)
    corr = pearson(labels, "churn", "outreach").select("correlation").scalar()
    return tested.select(
        F.col("n0").cast("long"), F.col("n1").cast("long"), F.col("churn0").cast("long"),
        F.col("churn1").cast("long"), "rate0", "rate1",
        corr.alias("correlation"),
        "z", "p_value", "verdict")


def outreach_effect(spark: SparkSession, base: str) -> DataFrame:
    """Do contacted members churn less? Arm sizes, rates, correlation and z-test."""
    return outreach_effect_of(read_named(spark, base, "churn_labels"))


def outreach_ztest(spark: SparkSession, base: str) -> DataFrame:
    """Two-sided pooled z-test of churn between uncontacted and contacted members."""
    return pooled_ztest(arm_counts(read_named(spark, base, "churn_labels"))).select(
        "z", "p_value", "verdict")


# Abramowitz and Stegun 7.1.26 for erfc(x), x >= 0, with t = 1 / (1 + 0.3275911 x).
_ERFC_SQL = ("(((((1.061405429 * t - 1.453152027) * t + 1.421413741) * t - 0.284496736) * t"
             " + 0.254829592) * t * exp(-x * x))")

OUTREACH_ZTEST_SQL = f"""
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE outreach = 0) AS n0, COUNT(*) FILTER (WHERE outreach = 1) AS n1,
         COUNT(*) FILTER (WHERE outreach = 0 AND churn = 1) AS c0,
         COUNT(*) FILTER (WHERE outreach = 1 AND churn = 1) AS c1
  FROM churn_labels),
r AS (
  SELECT *, CASE WHEN n0 > 0 THEN c0 * 1.0 / n0 END AS r0, CASE WHEN n1 > 0 THEN c1 * 1.0 / n1 END AS r1,
         CASE WHEN n0 + n1 > 0 THEN (c0 + c1) * 1.0 / (n0 + n1) END AS p FROM c),
z AS (
  SELECT *, CASE WHEN n0 > 0 AND n1 > 0 AND p > 0 AND p < 1
                 THEN (r0 - r1) / sqrt(p * (1 - p) * (1.0 / n0 + 1.0 / n1)) END AS z FROM r),
e AS (SELECT *, abs(z) / sqrt(2.0) AS x, 1.0 / (1.0 + 0.3275911 * abs(z) / sqrt(2.0)) AS t FROM z)
SELECT z, CASE WHEN z IS NOT NULL THEN {_ERFC_SQL} END AS p_value,
       CASE WHEN z IS NOT NULL AND {_ERFC_SQL} < 0.05 AND r1 < r0 THEN 'lower'
            WHEN z IS NOT NULL AND {_ERFC_SQL} < 0.05 AND r1 > r0 THEN 'higher'
            ELSE 'no_difference' END AS verdict
FROM e
"""

OUTREACH_EFFECT_SQL = f"""
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE outreach = 0) AS n0, COUNT(*) FILTER (WHERE outreach = 1) AS n1,
         COUNT(*) FILTER (WHERE outreach = 0 AND churn = 1) AS c0,
         COUNT(*) FILTER (WHERE outreach = 1 AND churn = 1) AS c1,
         CASE WHEN stddev_pop(churn) * stddev_pop(outreach) > 0
              THEN covar_pop(churn, outreach) / (stddev_pop(churn) * stddev_pop(outreach)) END AS corr
  FROM churn_labels),
r AS (
  SELECT *, CASE WHEN n0 > 0 THEN c0 * 1.0 / n0 END AS r0, CASE WHEN n1 > 0 THEN c1 * 1.0 / n1 END AS r1,
         CASE WHEN n0 + n1 > 0 THEN (c0 + c1) * 1.0 / (n0 + n1) END AS p FROM c),
z AS (
  SELECT *, CASE WHEN n0 > 0 AND n1 > 0 AND p > 0 AND p < 1
                 THEN (r0 - r1) / sqrt(p * (1 - p) * (1.0 / n0 + 1.0 / n1)) END AS z FROM r),
e AS (SELECT *, abs(z) / sqrt(2.0) AS x, 1.0 / (1.0 + 0.3275911 * abs(z) / sqrt(2.0)) AS t FROM z)
SELECT CAST(n0 AS BIGINT) AS n0, CAST(n1 AS BIGINT) AS n1, CAST(c0 AS BIGINT) AS churn0,
       CAST(c1 AS BIGINT) AS churn1, r0 AS rate0, r1 AS rate1, corr AS correlation, z,
       CASE WHEN z IS NOT NULL THEN {_ERFC_SQL} END AS p_value,
       CASE WHEN z IS NOT NULL AND {_ERFC_SQL} < 0.05 AND r1 < r0 THEN 'lower'
            WHEN z IS NOT NULL AND {_ERFC_SQL} < 0.05 AND r1 > r0 THEN 'higher'
            ELSE 'no_difference' END AS verdict
FROM e
"""


def _activity_ids(spark: SparkSession, base: str, prefix: str = "") -> DataFrame:
    parts = [read_named(spark, base, f"{prefix}{t}").select("member_id")
             for t in ("web_visits", "claims", "app_usage")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def label_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Members active without a label, and labelled without activity."""
    active = _activity_ids(spark, base).withColumn("_a", F.lit(True))
    labelled = (read_named(spark, base, "churn_labels").select("member_id").distinct()
                .withColumn("_l", F.lit(True)))
    both = active.join(labelled, "member_id", "full")
    a, lab = F.col("_a").isNotNull(), F.col("_l").isNotNull()
    return both.agg(
        F.count_if(a).alias("active_members"), F.count_if(lab).alias("labelled_members"),
        F.count_if(a & ~lab).alias("active_unlabelled"),
        F.count_if(lab & ~a).alias("labelled_inactive"),
        F.count_if(a & lab).alias("both"))


LABEL_COVERAGE_SQL = """
WITH a AS (SELECT member_id FROM web_visits UNION SELECT member_id FROM claims
           UNION SELECT member_id FROM app_usage),
     l AS (SELECT DISTINCT member_id FROM churn_labels),
     j AS (SELECT a.member_id AS am, l.member_id AS lm FROM a FULL OUTER JOIN l ON a.member_id = l.member_id)
SELECT CAST(COUNT(am) AS BIGINT) AS active_members, CAST(COUNT(lm) AS BIGINT) AS labelled_members,
       CAST(COUNT(*) FILTER (WHERE am IS NOT NULL AND lm IS NULL) AS BIGINT) AS active_unlabelled,
       CAST(COUNT(*) FILTER (WHERE lm IS NOT NULL AND am IS NULL) AS BIGINT) AS labelled_inactive,
       CAST(COUNT(*) FILTER (WHERE am IS NOT NULL AND lm IS NOT NULL) AS BIGINT) AS both
FROM j
"""


def _window_counts(df: DataFrame, name: str, col: str, is_date: bool) -> DataFrame:
    c = F.col(col)
    if is_date:
        before, after = c < F.lit(WINDOW_FIRST_DAY).cast("date"), c > F.lit(WINDOW_LAST_DAY).cast("date")
    else:
        before = c < F.lit(WINDOW_START).cast("timestamp")
        after = c >= F.lit(WINDOW_END).cast("timestamp")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(before).alias("before"),
                  F.count_if(after).alias("after"), F.count_if(c.isNull()).alias("undated")
                  ).select(F.lit(name).alias("table_name"), "*")


def window_violations(spark: SparkSession, base: str) -> DataFrame:
    """Per event table, rows before or after the observation window, or undated."""
    parts = [
        _window_counts(read_named(spark, base, "app_usage"), "app_usage", "timestamp", False),
        _window_counts(read_named(spark, base, "web_visits"), "web_visits", "timestamp", False),
        _window_counts(read_named(spark, base, "claims"), "claims", "diagnosis_date", True),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "table_name", *[F.col(c).cast("long") for c in ("rows", "before", "after", "undated")])


WINDOW_VIOLATIONS_SQL = """
SELECT 'app_usage' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2026-03-01 00:00:00+00') AS BIGINT) AS before,
  CAST(COUNT(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-06-01 00:00:00+00') AS BIGINT) AS after,
  CAST(COUNT(*) FILTER (WHERE timestamp IS NULL) AS BIGINT) AS undated FROM app_usage
UNION ALL
SELECT 'web_visits', COUNT(*),
  COUNT(*) FILTER (WHERE timestamp < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
  COUNT(*) FILTER (WHERE timestamp >= TIMESTAMPTZ '2026-06-01 00:00:00+00'),
  COUNT(*) FILTER (WHERE timestamp IS NULL) FROM web_visits
UNION ALL
SELECT 'claims', COUNT(*), COUNT(*) FILTER (WHERE diagnosis_date < DATE '2026-03-01'),
  COUNT(*) FILTER (WHERE diagnosis_date > DATE '2026-05-31'),
  COUNT(*) FILTER (WHERE diagnosis_date IS NULL) FROM claims
"""


def duplicate_rows_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per member table: rows, distinct rows and rows repeating an identical row."""
    parts = []
    for name in ("app_usage", "web_visits", "claims", "churn_labels"):
        df = read_named(spark, base, name)
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(rows.select(F.lit(name).alias("table_name"), F.col("rows").cast("long"),
                                 distinct.scalar().cast("long").alias("distinct_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


DUPLICATE_ROWS_AUDIT_SQL = """
SELECT 'app_usage' AS table_name, (SELECT COUNT(*) FROM app_usage) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM app_usage)) AS distinct_rows,
       (SELECT COUNT(*) FROM app_usage) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM app_usage)) AS repeated_rows
UNION ALL
SELECT 'web_visits', (SELECT COUNT(*) FROM web_visits),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_visits)),
       (SELECT COUNT(*) FROM web_visits) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM web_visits))
UNION ALL
SELECT 'claims', (SELECT COUNT(*) FROM claims),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM claims)),
       (SELECT COUNT(*) FROM claims) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM claims))
UNION ALL
SELECT 'churn_labels', (SELECT COUNT(*) FROM churn_labels),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM churn_labels)),
       (SELECT COUNT(*) FROM churn_labels) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM churn_labels))
"""


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Members per churn value in the training and in the test labels."""
    train = read_named(spark, base, "churn_labels").select(F.lit("train").alias("set"), "churn")
    test = read_named(spark, base, "test_churn_labels").select(F.lit("test").alias("set"), "churn")
    counts = train.unionByName(test).groupBy("set", "churn").agg(
        F.count(F.lit(1)).alias("members"))
    # At most two rows per set reach this window.
    per_set = Window.partitionBy("set")
    return counts.select("set", F.col("churn").cast("int"), F.col("members").cast("long"),
                         safe_div(F.col("members"), F.sum("members").over(per_set)).alias("share"))


CLASS_COUNTS_SQL = """
WITH u AS (SELECT 'train' AS set, churn FROM churn_labels
           UNION ALL SELECT 'test', churn FROM test_churn_labels)
SELECT set, CAST(churn AS INTEGER) AS churn, CAST(COUNT(*) AS BIGINT) AS members,
       COUNT(*) * 1.0 / SUM(COUNT(*)) OVER (PARTITION BY set) AS share
FROM u GROUP BY set, churn
"""


def class_weight_of(labels: DataFrame) -> DataFrame:
    """Negatives, positives and their ratio (the weight given to each positive)."""
    return labels.agg(F.count_if(F.col("churn") == 0).alias("negatives"),
                      F.count_if(F.col("churn") == 1).alias("positives")).select(
        F.col("negatives").cast("long"), F.col("positives").cast("long"),
        safe_div(F.col("negatives"), F.col("positives")).alias("weight"))


def class_weight(spark: SparkSession, base: str) -> DataFrame:
    """Weight for churners in training: non-churners divided by churners."""
    return class_weight_of(read_named(spark, base, "churn_labels"))


CLASS_WEIGHT_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE churn = 0) AS BIGINT) AS negatives,
       CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) AS positives,
       CASE WHEN COUNT(*) FILTER (WHERE churn = 1) > 0
            THEN COUNT(*) FILTER (WHERE churn = 0) * 1.0 / COUNT(*) FILTER (WHERE churn = 1) END AS weight
FROM churn_labels
"""
