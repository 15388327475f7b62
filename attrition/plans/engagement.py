"""Outreach and engagement jobs: what members did around a contact, and how recently.

Jobs take a session and the folder of member tables. Events are summed up by member and UTC day
before members are compared, so an account with very many events is spread over its days. The
``*_SQL`` constants state the same results over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.plans.exploration import WINDOW_END, WINDOW_START
from attrition.session import cut_lineage
from attrition.sources.tables import MemberTables, read_member_tables, read_named

DAY = 86_400_000_000
"""Microseconds in a day of 24 hours."""
SPAN_DAYS = 14
PRIORITY_CODES = {"E119": "E11.9", "I10": "I10", "Z713": "Z71.3"}
"""Type 2 diabetes, hypertension and dietary counselling, by their code without dots."""


def _micros(instant: str) -> Column:
    return F.unix_micros(F.lit(instant).cast("timestamp"))


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(DAY))


def first_contacts(contacts: DataFrame) -> DataFrame:
    """Per contacted member: ``first_contact`` and ``contacts``, the number of distinct times."""
    dated = contacts.where("contacted_at is not null").select("member_id", "contacted_at").distinct()
    return dated.groupBy("member_id").agg(F.min("contacted_at").alias("first_contact"),
                                          F.count(F.lit(1)).alias("contacts"))


def outreach_response_of(contacts: DataFrame, usage: DataFrame, labels: DataFrame) -> DataFrame:
    firsts = first_contacts(contacts)
    at = F.unix_micros("first_contact")
    days = firsts.select("member_id", at.alias("_at"), F.explode(
        F.sequence(_day(at) - SPAN_DAYS, _day(at) + SPAN_DAYS)).alias("_day"))
    time = F.unix_micros("timestamp")
    sessions = usage.where("timestamp is not null").select("member_id", time.alias("_time"), _day(time).alias("_day"))
    since = F.col("_time") - F.col("_at")
    counts = sessions.join(days, ["member_id", "_day"]).groupBy("member_id").agg(
        F.count_if((since >= -SPAN_DAYS * DAY) & (since < 0)).alias("_before"),
        F.count_if((since >= 0) & (since < SPAN_DAYS * DAY)).alias("_after"))
    inside = (at - SPAN_DAYS * DAY >= _micros(WINDOW_START)) & (at + SPAN_DAYS * DAY <= _micros(WINDOW_END))
    return (firsts.join(counts, "member_id", "left").join(labels.select("member_id", "churn"), "member_id", "left")
            .select("member_id", "first_contact", "contacts", F.coalesce("_before", F.lit(0)).alias("sessions_before"),
                    F.coalesce("_after", F.lit(0)).alias("sessions_after"), inside.alias("comparable"), "churn"))


def outreach_response(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of each contacted member in the 14 days before and after the first contact.

    ``comparable`` says whether both spans lie inside the observation window.
    """
    return outreach_response_of(spark.read.parquet(f"{base}/outreach_contacts.parquet"),
                                read_named(spark, base, "app_usage"), read_named(spark, base, "churn_labels"))


OUTREACH_RESPONSE_SQL = """
WITH c AS (SELECT member_id, MIN(contacted_at) AS first_contact, COUNT(DISTINCT contacted_at) AS contacts
           FROM outreach_contacts WHERE contacted_at IS NOT NULL GROUP BY member_id),
s AS (SELECT c.member_id,
             COUNT(*) FILTER (WHERE u.timestamp < first_contact AND u.timestamp >= first_contact - INTERVAL 336 HOUR) AS b,
             COUNT(*) FILTER (WHERE u.timestamp >= first_contact AND u.timestamp < first_contact + INTERVAL 336 HOUR) AS a
      FROM c JOIN app_usage u USING (member_id) GROUP BY c.member_id)
SELECT c.member_id, first_contact, contacts, COALESCE(b, 0) AS sessions_before, COALESCE(a, 0) AS sessions_after,
       first_contact - INTERVAL 336 HOUR >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
       AND first_contact + INTERVAL 336 HOUR <= TIMESTAMPTZ '2026-06-01 00:00:00+00' AS comparable, churn
FROM c LEFT JOIN s USING (member_id) LEFT JOIN churn_labels l USING (member_id)
"""


def matched_outreach_effect_of(contacts: DataFrame, usage: DataFrame, labels: DataFrame) -> DataFrame:
    firsts = first_contacts(contacts).select("member_id", _day(F.unix_micros("first_contact")).alias("_day"))
    contacted = labels.join(firsts, "member_id").select("member_id", "churn", "_day")
    others = (labels.where("outreach = 0").join(contacts.select("member_id").distinct(), "member_id", "left_anti")
              .select("member_id", "churn"))
    daily = (usage.where("timestamp is not null").groupBy("member_id", _day(F.unix_micros("timestamp")).alias("_on"))
             .agg(F.count(F.lit(1)).alias("_n")))
    # Activity of a day counts for contacts on each of the following days of the span.
    prior = (daily.select("member_id", "_n", F.explode(F.sequence(F.col("_on") + 1, F.col("_on") + SPAN_DAYS)).alias("_day"))
             .groupBy("member_id", "_day").agg(F.sum("_n").alias("_prior")))
    days = contacted.select("_day").distinct()
    active = (prior.join(days, "_day", "left_semi").join(others, "member_id").groupBy("_day", "_prior")
              .agg(F.count(F.lit(1)).alias("_members"), F.sum("churn").alias("_churners")))
    seen = active.groupBy("_day").agg(F.sum("_members").alias("_m"), F.sum("_churners").alias("_c"))
    everyone = [others.agg(total).scalar() for total in (F.count(F.lit(1)), F.coalesce(F.sum("churn"), F.lit(0)))]
    idle = days.join(seen, "_day", "left").select(
        "_day", F.lit(0).cast("long").alias("_prior"), (everyone[0] - F.coalesce("_m", F.lit(0))).alias("_members"),
        (everyone[1] - F.coalesce("_c", F.lit(0))).alias("_churners"))
    peers = active.unionByName(idle).where("_members > 0").select(
        "_day", "_prior", (F.col("_churners") / F.col("_members")).alias("_expected"))
    compared = (contacted.join(prior, ["member_id", "_day"], "left").withColumn("_prior", F.coalesce("_prior", F.lit(0)))
                .join(peers, ["_day", "_prior"], "left"))
    rate = F.avg(F.when(F.col("_expected").isNotNull(), F.col("churn")))
    return compared.agg(F.count(F.lit(1)).alias("contacted"), F.count("_expected").alias("matched"),
                        rate.alias("churn_rate"), F.avg("_expected").alias("expected_rate"),
                        (rate - F.avg("_expected")).alias("effect"))


def matched_outreach_effect(spark: SparkSession, base: str) -> DataFrame:
    """Churn of contacted members against uncontacted ones who were equally active before the contact.

    Riskier members are contacted more often, so plain churn rates by arm mislead. Here each contacted
    member is held against all uncontacted members with as many sessions in the 14 days before.
    """
    return matched_outreach_effect_of(spark.read.parquet(f"{base}/outreach_contacts.parquet"),
                                      read_named(spark, base, "app_usage"), read_named(spark, base, "churn_labels"))


MATCHED_OUTREACH_EFFECT_SQL = """
WITH c AS (SELECT l.member_id, ANY_VALUE(l.churn) AS churn, CAST(MIN(contacted_at) AS DATE) AS d
           FROM churn_labels l JOIN outreach_contacts o USING (member_id)
           WHERE contacted_at IS NOT NULL GROUP BY l.member_id),
o AS (SELECT member_id, churn FROM churn_labels
      WHERE outreach = 0 AND member_id NOT IN (SELECT member_id FROM outreach_contacts)),
daily AS (SELECT member_id, CAST(timestamp AS DATE) AS day, COUNT(*) AS n FROM app_usage
          WHERE timestamp IS NOT NULL GROUP BY ALL),
mine AS (SELECT c.member_id, c.churn, c.d, COALESCE(SUM(n), 0) AS prior
         FROM c LEFT JOIN daily a ON a.member_id = c.member_id AND a.day >= c.d - 14 AND a.day < c.d GROUP BY ALL),
theirs AS (SELECT x.d, o.member_id, o.churn, COALESCE(SUM(n), 0) AS prior
           FROM (SELECT DISTINCT d FROM c) x CROSS JOIN o
           LEFT JOIN daily a ON a.member_id = o.member_id AND a.day >= x.d - 14 AND a.day < x.d GROUP BY ALL),
peers AS (SELECT d, prior, AVG(churn) AS expected FROM theirs GROUP BY d, prior)
SELECT COUNT(*) AS contacted, COUNT(expected) AS matched, AVG(churn) FILTER (WHERE expected IS NOT NULL) AS churn_rate,
       AVG(expected) AS expected_rate, AVG(churn) FILTER (WHERE expected IS NOT NULL) - AVG(expected) AS effect
FROM mine LEFT JOIN peers USING (d, prior)
"""


def _stacked(*parts: DataFrame) -> DataFrame:
    """The rows of all parts; columns that a part lacks are null."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def seniority_and_recency_of(tables: MemberTables) -> DataFrame:
    end, last = _micros(WINDOW_END), F.lit(WINDOW_END[:10]).cast("date")

    def latest(events: DataFrame, name: str) -> DataFrame:
        time = F.unix_micros("timestamp")
        return events.select("member_id", F.when(time < end, time).alias(name))

    diagnosed = F.when(F.col("diagnosis_date") < last, F.col("diagnosis_date"))
    rows = _stacked(latest(tables.app_usage, "_session"), latest(tables.web_visits, "_visit"),
                    tables.claims.select("member_id", diagnosed.alias("_diagnosis")),
                    tables.churn_labels.select("member_id", "signup_date", "churn"))

    def days(date: Column) -> Column:
        return F.date_diff(last, date).cast("long")

    return rows.groupBy("member_id").agg(
        days(F.max("signup_date")).alias("seniority_days"), _day(end - F.max("_session")).alias("days_since_session"),
        _day(end - F.max("_visit")).alias("days_since_visit"), days(F.max("_diagnosis")).alias("days_since_diagnosis"),
        days(F.min("_diagnosis")).alias("days_since_first_diagnosis"), F.max("churn").alias("churn"))


def seniority_and_recency_features(spark: SparkSession, base: str) -> DataFrame:
    """Days since signup, last session, last visit and diagnoses, seen from the end of the window.

    Null, not 0, where a member has no such date. Later events are left out, as scoring can't know them.
    """
    return seniority_and_recency_of(read_member_tables(spark, base))


SENIORITY_AND_RECENCY_FEATURES_SQL = """
WITH e AS (SELECT member_id, timestamp AS s, NULL AS v, NULL AS d FROM app_usage
           UNION ALL SELECT member_id, NULL, timestamp, NULL FROM web_visits
           UNION ALL SELECT member_id, NULL, NULL, diagnosis_date FROM claims
           UNION ALL SELECT member_id, NULL, NULL, NULL FROM churn_labels),
m AS (SELECT member_id, MAX(s) FILTER (WHERE s < TIMESTAMPTZ '2026-06-01 00:00:00+00') AS s,
             MAX(v) FILTER (WHERE v < TIMESTAMPTZ '2026-06-01 00:00:00+00') AS v,
             MAX(d) FILTER (WHERE d < DATE '2026-06-01') AS d, MIN(d) FILTER (WHERE d < DATE '2026-06-01') AS f
      FROM e GROUP BY member_id)
SELECT member_id, DATE '2026-06-01' - signup_date AS seniority_days,
       (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(s)) // 86400000000 AS days_since_session,
       (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(v)) // 86400000000 AS days_since_visit,
       DATE '2026-06-01' - d AS days_since_diagnosis, DATE '2026-06-01' - f AS days_since_first_diagnosis, churn
FROM m LEFT JOIN churn_labels USING (member_id)
"""


def population_members(tables: MemberTables) -> DataFrame:
    """Each member once for each ``population`` it belongs to, with its counts of rows.

    Spelling variants of a code count as that code. Members without a priority code are in ``other``.
    """
    plain = F.upper(F.translate("icd_code", " .", ""))
    population = F.coalesce(*[F.when(plain == code, F.lit(name)) for code, name in PRIORITY_CODES.items()])
    one = F.lit(1).cast("long")
    rows = _stacked(tables.app_usage.select("member_id", one.alias("_session")),
                    tables.web_visits.select("member_id", one.alias("_visit")),
                    tables.claims.select("member_id", population.alias("_population")),
                    tables.churn_labels.select("member_id", one.alias("_label"), "churn", "outreach"))
    members = rows.groupBy("member_id").agg(
        F.collect_set("_population").alias("_in"), F.count("_session").alias("_sessions"), F.count("_visit").alias("_visits"),
        F.count("_label").alias("_labels"), F.count_if(F.col("churn") == 1).alias("_churn"),
        F.count_if(F.col("outreach") == 1).alias("_outreach"))
    return members.withColumn("population", F.explode(
        F.when(F.size("_in") > 0, F.col("_in")).otherwise(F.array(F.lit("other")))))


def _populations() -> Column:
    return F.array(*map(F.lit, [*PRIORITY_CODES.values(), "other"]))


def priority_condition_report_of(tables: MemberTables) -> DataFrame:
    spread = population_members(tables)
    totals = spread.groupBy("population").agg(F.count(F.lit(1)).alias("members"), *[
        F.sum(c).alias(c) for c in ("_labels", "_churn", "_outreach", "_sessions", "_visits")])
    every = tables.claims.sparkSession.range(1).select(F.explode(_populations()).alias("population"))
    filled = every.join(totals, "population", "left").na.fill(0)
    return filled.select("population", "members", F.col("_labels").alias("labelled"), F.col("_churn").alias("churners"),
                         F.try_divide("_churn", "_labels").alias("churn_rate"), F.col("_outreach").alias("contacted"),
                         F.try_divide("_sessions", "members").alias("sessions_per_member"),
                         F.try_divide("_visits", "members").alias("visits_per_member"))


def priority_condition_report(spark: SparkSession, base: str) -> DataFrame:
    """Size, churn, outreach and engagement of members with each priority diagnosis, and of all others.

    Spelling variants of a code count as that code; a member with several counts for each.
    """
    return priority_condition_report_of(read_member_tables(spark, base))


PRIORITY_CONDITION_REPORT_SQL = """
WITH ids AS (SELECT member_id FROM app_usage UNION SELECT member_id FROM web_visits
             UNION SELECT member_id FROM claims UNION SELECT member_id FROM churn_labels),
coded AS (SELECT DISTINCT member_id, CASE UPPER(REPLACE(REPLACE(icd_code, ' ', ''), '.', ''))
            WHEN 'E119' THEN 'E11.9' WHEN 'I10' THEN 'I10' WHEN 'Z713' THEN 'Z71.3' END AS population FROM claims),
p AS (SELECT * FROM coded WHERE population IS NOT NULL
      UNION ALL SELECT member_id, 'other' FROM ids
      WHERE member_id NOT IN (SELECT member_id FROM coded WHERE population IS NOT NULL)),
u AS (SELECT member_id, COUNT(*) AS n FROM app_usage GROUP BY member_id),
v AS (SELECT member_id, COUNT(*) AS n FROM web_visits GROUP BY member_id)
SELECT x.population, COUNT(p.member_id) AS members, COUNT(l.member_id) AS labelled,
       COUNT(*) FILTER (WHERE churn = 1) AS churners,
       COUNT(*) FILTER (WHERE churn = 1) / NULLIF(COUNT(l.member_id), 0) AS churn_rate,
       COUNT(*) FILTER (WHERE outreach = 1) AS contacted,
       CAST(COALESCE(SUM(u.n), 0) AS DOUBLE) / NULLIF(COUNT(p.member_id), 0) AS sessions_per_member,
       CAST(COALESCE(SUM(v.n), 0) AS DOUBLE) / NULLIF(COUNT(p.member_id), 0) AS visits_per_member
FROM (VALUES ('E11.9'), ('I10'), ('Z71.3'), ('other')) x(population) LEFT JOIN p USING (population)
LEFT JOIN churn_labels l ON l.member_id = p.member_id LEFT JOIN u ON u.member_id = p.member_id
LEFT JOIN v ON v.member_id = p.member_id GROUP BY x.population
"""


def url_section(url: str | Column) -> Column:
    """The first part of a URL's path, '' where there is none. Query string and fragment don't count."""
    address = F.get(F.split(F.get(F.split(url, "[?#]", 2), F.lit(0)), "://", 2), F.lit(1))
    return F.coalesce(F.get(F.split(address, "/"), F.lit(1)), F.lit(""))


def content_exposure_report_of(tables: MemberTables) -> DataFrame:
    members = cut_lineage(population_members(tables).select("member_id", "population", "_visits", "_labels", "_churn"))
    totals = members.groupBy("population").agg(
        F.count(F.lit(1)).alias("members"), *[F.sum(c).alias(c) for c in ("_visits", "_labels", "_churn")])
    # A member's visits to a section are one row before they meet the populations.
    seen = tables.web_visits.groupBy("member_id", url_section("url").alias("section")).agg(F.count(F.lit(1)).alias("_n"))
    seen = cut_lineage(seen)
    read = seen.join(members, "member_id").groupBy("population", "section").agg(
        F.count(F.lit(1)).alias("readers"), F.sum("_n").alias("visits"), F.sum("_labels").alias("_read_labels"),
        F.sum("_churn").alias("_read_churn"))
    every = seen.select("section").distinct().select(F.explode(_populations()).alias("population"), "section")
    rows = every.join(read, ["population", "section"], "left").join(totals, "population", "left").na.fill(0)
    return rows.select(
        "population", "section", "members", "readers", "visits", F.try_divide("visits", "_visits").alias("visit_share"),
        F.try_divide("_read_churn", "_read_labels").alias("reader_churn_rate"),
        F.try_divide(F.col("_churn") - F.col("_read_churn"), F.col("_labels") - F.col("_read_labels")).alias("other_churn_rate"))


def content_exposure_report(spark: SparkSession, base: str) -> DataFrame:
    """Which site sections each priority population reads, and churn of readers against its other members.

    Every population is listed with every section of the site, read or not.
    """
    return content_exposure_report_of(read_member_tables(spark, base))


CONTENT_EXPOSURE_REPORT_SQL = """
WITH ids AS (SELECT member_id FROM app_usage UNION SELECT member_id FROM web_visits
             UNION SELECT member_id FROM claims UNION SELECT member_id FROM churn_labels),
coded AS (SELECT DISTINCT member_id, CASE UPPER(REPLACE(REPLACE(icd_code, ' ', ''), '.', ''))
            WHEN 'E119' THEN 'E11.9' WHEN 'I10' THEN 'I10' WHEN 'Z713' THEN 'Z71.3' END AS population FROM claims),
p AS (SELECT * FROM coded WHERE population IS NOT NULL
      UNION ALL SELECT member_id, 'other' FROM ids
      WHERE member_id NOT IN (SELECT member_id FROM coded WHERE population IS NOT NULL)),
cut AS (SELECT member_id, regexp_extract(url, '^[^?#]*') AS u FROM web_visits),
v AS (SELECT member_id, CASE WHEN u LIKE '%://%' THEN split_part(substr(u, strpos(u, '://') + 3), '/', 2) ELSE '' END AS section
      FROM cut),
r AS (SELECT member_id, section, COUNT(*) AS n FROM v GROUP BY ALL),
cells AS (SELECT x.population, s.section, p.member_id, l.churn, r.n
          FROM (VALUES ('E11.9'), ('I10'), ('Z71.3'), ('other')) x(population)
          CROSS JOIN (SELECT DISTINCT section FROM v) s LEFT JOIN p USING (population)
          LEFT JOIN churn_labels l ON l.member_id = p.member_id
          LEFT JOIN r ON r.member_id = p.member_id AND r.section = s.section)
SELECT population, section, COUNT(member_id) AS members, COUNT(n) AS readers, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS visits,
       CAST(COALESCE(SUM(n), 0) AS DOUBLE) / NULLIF(SUM(SUM(n)) OVER (PARTITION BY population), 0) AS visit_share,
       AVG(churn) FILTER (WHERE n IS NOT NULL) AS reader_churn_rate, AVG(churn) FILTER (WHERE n IS NULL) AS other_churn_rate
FROM cells GROUP BY population, section
"""
