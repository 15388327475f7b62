"""Per-member activity jobs: gaps, category counts, text pooling, vocabularies, roster.

Jobs take a session and the folder holding the tables. ``*_SQL`` constants state
the same result over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import categories as cat
from attrition.operators import embeddings as emb
from attrition.operators import gaps
from attrition.sources.tables import MemberTables, read_member_tables, read_named, read_text_vectors

USAGE_STATS = gaps.stat_columns("usage")
VISIT_STATS = gaps.stat_columns("visits")


def event_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Seconds between each app session and the member's previous session."""
    return gaps.event_gaps(read_named(spark, base, "app_usage"))


EVENT_GAPS_SQL = """
SELECT member_id, timestamp,
       (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY member_id ORDER BY timestamp)))
         / 1000000.0 AS gap_seconds
FROM app_usage WHERE timestamp IS NOT NULL
"""


def usage_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per member: mean, median, min, max, skewness and kurtosis of session gaps."""
    return gaps.gap_statistics(read_named(spark, base, "app_usage"), prefix="usage")


def visit_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per member: the six gap statistics over web visit timestamps."""
    return gaps.gap_statistics(read_named(spark, base, "web_visits"), prefix="visits")


def _gap_stats_sql(table: str, prefix: str) -> str:
    return f"""
WITH g AS (
  SELECT member_id,
         (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY member_id ORDER BY timestamp)))
           / 1000000.0 AS gap
  FROM {table} WHERE timestamp IS NOT NULL),
m AS (SELECT DISTINCT member_id FROM {table})
SELECT m.member_id,
       coalesce(avg(gap), 0) AS {prefix}_gap_mean, coalesce(median(gap), 0) AS {prefix}_gap_median,
       coalesce(min(gap), 0) AS {prefix}_gap_min, coalesce(max(gap), 0) AS {prefix}_gap_max,
       coalesce(CASE WHEN isnan(skewness(gap)) THEN 0 ELSE skewness(gap) END, 0) AS {prefix}_gap_skew,
       coalesce(CASE WHEN isnan(kurtosis(gap)) THEN 0 ELSE kurtosis(gap) END, 0) AS {prefix}_gap_kurt
FROM m LEFT JOIN g ON m.member_id = g.member_id
GROUP BY m.member_id
"""


USAGE_GAP_STATS_SQL = _gap_stats_sql("app_usage", "usage")
VISIT_GAP_STATS_SQL = _gap_stats_sql("web_visits", "visits")


def approx_usage_gap_median(spark: SparkSession, base: str) -> DataFrame:
    """Per-member median session gap from a bounded-memory quantile sketch."""
    return gaps.approx_gap_median(read_named(spark, base, "app_usage"))


def claim_code_counts_of(claims: DataFrame) -> DataFrame:
    return cat.category_counts(claims, "member_id", "icd_code", "claims").select(
        "member_id", "icd_code", F.col("claims").cast("long"))


def claim_code_counts(spark: SparkSession, base: str) -> DataFrame:
    """Claims per member and diagnosis code, codes exactly as stored."""
    return claim_code_counts_of(read_named(spark, base, "claims"))


CLAIM_CODE_COUNTS_SQL = """
SELECT member_id, icd_code, CAST(COUNT(*) AS BIGINT) AS claims
FROM claims WHERE icd_code IS NOT NULL GROUP BY member_id, icd_code
"""


def page_title_counts_of(visits: DataFrame) -> DataFrame:
    return cat.category_counts(visits, "member_id", "title", "visits").select(
        "member_id", "title", F.col("visits").cast("long"))


def page_title_counts(spark: SparkSession, base: str) -> DataFrame:
    """Visits per member and page title, titles exactly as stored."""
    return page_title_counts_of(read_named(spark, base, "web_visits"))


PAGE_TITLE_COUNTS_SQL = """
SELECT member_id, title, CAST(COUNT(*) AS BIGINT) AS visits
FROM web_visits WHERE title IS NOT NULL GROUP BY member_id, title
"""


def visit_counts_of(visits: DataFrame) -> DataFrame:
    return cat.distinct_values(visits.select("member_id", "title"), "member_id", "title",
                               "title_count", "title_nunique")


def visit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per member: visits with a title and distinct titles seen."""
    return visit_counts_of(read_named(spark, base, "web_visits"))


VISIT_COUNTS_SQL = """
SELECT member_id, CAST(COUNT(title) AS BIGINT) AS title_count,
       CAST(COUNT(DISTINCT title) AS BIGINT) AS title_nunique
FROM web_visits GROUP BY member_id
"""


def approx_title_nunique(spark: SparkSession, base: str) -> DataFrame:
    """Per member: estimated number of distinct page titles (HyperLogLog++)."""
    return cat.approx_distinct_values(read_named(spark, base, "web_visits"), "member_id",
                                      "title", "title_nunique_approx")


def distinct_texts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct visit texts, their visit counts, and whether a stored vector exists."""
    return emb.distinct_texts(read_named(spark, base, "web_visits"), read_text_vectors(spark, base))


DISTINCT_TEXTS_SQL = """
WITH t AS (SELECT coalesce(title, '') || ' ' || coalesce(description, '') AS text FROM web_visits)
SELECT t.text, CAST(COUNT(*) AS BIGINT) AS visits,
       bool_or(v.text IS NOT NULL) AS has_vector
FROM t LEFT JOIN (SELECT DISTINCT text FROM text_vectors) v ON t.text = v.text
GROUP BY t.text
"""


def pool_embeddings_of(visits: DataFrame, vectors: DataFrame) -> DataFrame:
    pooled = emb.pool_vectors(emb.attach_vectors(visits, vectors))
    return emb.pooled_long(pooled, index_col="dim")


def pool_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Per member and dimension: mean and sample deviation of the visit text vectors."""
    return pool_embeddings_of(read_named(spark, base, "web_visits"), read_text_vectors(spark, base))


POOL_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT w.member_id, CAST(x.vector AS DOUBLE[]) AS vec
  FROM web_visits w JOIN text_vectors x
    ON coalesce(w.title, '') || ' ' || coalesce(w.description, '') = x.text),
e AS (SELECT member_id, CAST(d.i - 1 AS INTEGER) AS dim, vec[d.i] AS val
      FROM v, range(1, 65) d(i))
SELECT member_id, dim, CAST(COUNT(*) AS BIGINT) AS visits, avg(val) AS emb_mean,
       coalesce(stddev_samp(val), 0) AS emb_std
FROM e GROUP BY member_id, dim
"""


def _ids(df: DataFrame, flag: str) -> DataFrame:
    return df.select("member_id").distinct().withColumn(flag, F.lit(True))


def member_universe_of(tables: MemberTables) -> DataFrame:
    ids = (tables.web_visits.select("member_id")
           .unionByName(tables.claims.select("member_id"))
           .unionByName(tables.app_usage.select("member_id")))
    return ids.distinct()


def member_universe(spark: SparkSession, base: str) -> DataFrame:
    """Distinct members with any activity; labels alone do not count."""
    return member_universe_of(read_member_tables(spark, base))


MEMBER_UNIVERSE_SQL = """
SELECT member_id FROM web_visits UNION SELECT member_id FROM claims UNION SELECT member_id FROM app_usage
"""


def member_roster_of(tables: MemberTables) -> DataFrame:
    out = _ids(tables.app_usage, "has_usage")
    out = out.join(_ids(tables.web_visits, "has_visits"), "member_id", "full")
    out = out.join(_ids(tables.claims, "has_claims"), "member_id", "full")
    out = out.join(tables.churn_labels.select("member_id", "churn", "outreach", "signup_date"),
                   "member_id", "full")
    return out.select("member_id", *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                                     for c in ("has_usage", "has_visits", "has_claims")],
                      "churn", "outreach", "signup_date")


def member_roster(spark: SparkSession, base: str) -> DataFrame:
    """Every member of the four training tables, where they appear, labels unfilled."""
    return member_roster_of(read_member_tables(spark, base))


MEMBER_ROSTER_SQL = """
WITH ids AS (SELECT member_id FROM app_usage UNION SELECT member_id FROM web_visits
             UNION SELECT member_id FROM claims UNION SELECT member_id FROM churn_labels)
SELECT i.member_id,
       i.member_id IN (SELECT member_id FROM app_usage) AS has_usage,
       i.member_id IN (SELECT member_id FROM web_visits) AS has_visits,
       i.member_id IN (SELECT member_id FROM claims) AS has_claims,
       l.churn, l.outreach, l.signup_date
FROM ids i LEFT JOIN churn_labels l ON i.member_id = l.member_id
"""

ACTIVITY_COLUMNS = (USAGE_STATS + VISIT_STATS + ["title_count", "title_nunique", "claim_rows"])


def activity_features_from_parts(usage: DataFrame, visit_gaps: DataFrame, counts: DataFrame,
                                 claim_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Join per-member parts by member (full outer) and zero-fill the features."""
    out = usage.join(visit_gaps, "member_id", "full").join(counts, "member_id", "full")
    out = out.join(claim_rows, "member_id", "full").join(labels, "member_id", "full")
    filled = []
    for c in ACTIVITY_COLUMNS:
        zero = F.lit(0).cast("long") if c in ("title_count", "title_nunique", "claim_rows") else F.lit(0.0)
        filled.append(F.coalesce(F.col(c), zero).alias(c))
    return out.select("member_id", *filled, F.col("churn").cast("int"))


def member_activity_features_of(tables: MemberTables) -> DataFrame:
    """Fixed-width member features, zero-filled, with the (unfilled) label."""
    return activity_features_from_parts(
        gaps.gap_statistics(tables.app_usage, prefix="usage"),
        gaps.gap_statistics(tables.web_visits, prefix="visits"),
        visit_counts_of(tables.web_visits),
        tables.claims.groupBy("member_id").agg(F.count(F.lit(1)).cast("long").alias("claim_rows")),
        tables.churn_labels.select("member_id", "churn"))


def member_activity_features(spark: SparkSession, base: str) -> DataFrame:
    """Usage and visit gap statistics, title counts and claim rows per member."""
    return member_activity_features_of(read_member_tables(spark, base))


MEMBER_ACTIVITY_FEATURES_SQL = f"""
WITH u AS ({USAGE_GAP_STATS_SQL}),
v AS ({VISIT_GAP_STATS_SQL}),
c AS ({VISIT_COUNTS_SQL}),
k AS (SELECT member_id, CAST(COUNT(*) AS BIGINT) AS claim_rows FROM claims GROUP BY member_id),
ids AS (SELECT member_id FROM app_usage UNION SELECT member_id FROM web_visits
        UNION SELECT member_id FROM claims UNION SELECT member_id FROM churn_labels)
SELECT i.member_id,
       coalesce(u.usage_gap_mean, 0) AS usage_gap_mean, coalesce(u.usage_gap_median, 0) AS usage_gap_median,
       coalesce(u.usage_gap_min, 0) AS usage_gap_min, coalesce(u.usage_gap_max, 0) AS usage_gap_max,
       coalesce(u.usage_gap_skew, 0) AS usage_gap_skew, coalesce(u.usage_gap_kurt, 0) AS usage_gap_kurt,
       coalesce(v.visits_gap_mean, 0) AS visits_gap_mean, coalesce(v.visits_gap_median, 0) AS visits_gap_median,
       coalesce(v.visits_gap_min, 0) AS visits_gap_min, coalesce(v.visits_gap_max, 0) AS visits_gap_max,
       coalesce(v.visits_gap_skew, 0) AS visits_gap_skew, coalesce(v.visits_gap_kurt, 0) AS visits_gap_kurt,
       CAST(coalesce(c.title_count, 0) AS BIGINT) AS title_count,
       CAST(coalesce(c.title_nunique, 0) AS BIGINT) AS title_nunique,
       CAST(coalesce(k.claim_rows, 0) AS BIGINT) AS claim_rows,
       CAST(l.churn AS INTEGER) AS churn
FROM ids i
LEFT JOIN u ON i.member_id = u.member_id LEFT JOIN v ON i.member_id = v.member_id
LEFT JOIN c ON i.member_id = c.member_id LEFT JOIN k ON i.member_id = k.member_id
LEFT JOIN churn_labels l ON i.member_id = l.member_id
"""


def vocabularies_of(claims: DataFrame, visits: DataFrame) -> DataFrame:
    """(kind, value, column_name) for every distinct code and title."""
    return cat.vocabulary(claims, "icd_code", "icd_code").unionByName(
        cat.vocabulary(visits, "title", "title"))


def unseen_test_categories(spark: SparkSession, base: str) -> DataFrame:
    """Test codes and titles missing from the training vocabulary, with their usage."""
    train = vocabularies_of(read_named(spark, base, "claims"),
                            read_named(spark, base, "web_visits")).select("kind", "value")
    test_rows = (read_named(spark, base, "test_claims")
                 .select(F.lit("icd_code").alias("kind"), F.col("icd_code").alias("value"), "member_id")
                 .unionByName(read_named(spark, base, "test_web_visits")
                              .select(F.lit("title").alias("kind"), F.col("title").alias("value"),
                                      "member_id"))
                 .where(F.col("value").isNotNull()))
    unseen = test_rows.join(train, ["kind", "value"], "left_anti")
    return unseen.groupBy("kind", "value").agg(
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.count_distinct("member_id").cast("long").alias("test_members"))


UNSEEN_TEST_CATEGORIES_SQL = """
WITH t AS (SELECT 'icd_code' AS kind, icd_code AS value, member_id FROM test_claims WHERE icd_code IS NOT NULL
           UNION ALL
           SELECT 'title', title, member_id FROM test_web_visits WHERE title IS NOT NULL),
v AS (SELECT DISTINCT 'icd_code' AS kind, icd_code AS value FROM claims WHERE icd_code IS NOT NULL
      UNION SELECT DISTINCT 'title', title FROM web_visits WHERE title IS NOT NULL)
SELECT t.kind, t.value, CAST(COUNT(*) AS BIGINT) AS test_rows,
       CAST(COUNT(DISTINCT t.member_id) AS BIGINT) AS test_members
FROM t WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.kind = t.kind AND v.value = t.value)
GROUP BY t.kind, t.value
"""
