"""Ingest one set of raw member tables: declared schemas, validation, quarantine.

A row is rejected when its member id is null; a label row also when churn or
outreach is null or not 0/1, or when its member id occurs more than once (every
such row). Nothing else is rejected: null times, codes and titles, spelling
variants, out-of-window times and exact duplicate event rows are kept as they
are. Raw text records are also rejected when they can't be read as a row of their
table (see :mod:`attrition.sources.records`).

Kept rows go to ``<out>/<table>.parquet``, so ``<out>`` can be the base folder of
every other job; rejected rows, with the table name, the reason and the row, go to
``<out>/quarantine``. Writers overwrite, so a rerun replaces its outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.session import stored, work_dir
from attrition.sources.records import damage, split_record, typed_columns
from attrition.sources.tables import (MEMBER_SCHEMAS, MEMBER_TABLES, MemberTables, read_csv_text,
                                      read_member_tables, read_table, table_path)


def broken_rule(name: str, field: Callable[[str], Column]) -> Column:
    """What a single row of table ``name`` violates, or null; ``field`` gives its columns."""
    reason = F.when(field("member_id").isNull(), F.lit("null member_id"))
    for flag in ("churn", "outreach") if name == "churn_labels" else ():
        reason = reason.when(field(flag).isNull() | ~field(flag).isin(0, 1), F.lit(f"invalid {flag}"))
    return reason


def with_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_repeated``, true where another row has the same member id."""
    repeated = (rows.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("member_id", F.lit(True).alias("_repeated")))
    return rows.join(repeated, "member_id", "left")


def _read_with_damage(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    """A raw table in its declared types, with ``_damage`` where a row's text doesn't fit them."""
    schema = MEMBER_SCHEMAS[name]
    if fmt != "csv":
        return read_table(spark, path, schema, fmt).withColumn("_damage", F.lit(None).cast("string"))
    values = F.array(*schema.names)
    return read_csv_text(spark, path, schema).select(*typed_columns(values, schema), damage(values, schema).alias("_damage"))


def ingest_member_tables_to(spark: SparkSession, base: str, out_dir: str,
                            prefix: str = "", fmt: str = "parquet") -> DataFrame:
    rejected_all = None
    summary = []
    for name in MEMBER_TABLES:
        schema = MEMBER_SCHEMAS[name]
        raw = _read_with_damage(spark, table_path(base, name, prefix, fmt), name, fmt)
        reason = F.coalesce("_damage", broken_rule(name, F.col))
        checked = raw
        if name == "churn_labels":
            checked = with_repeats(raw)
            reason = F.coalesce(reason, F.when(F.col("_repeated"), F.lit("duplicate member_id")))
        checked = checked.withColumn("_reason", reason)
        cols = [f.name for f in schema.fields]
        checked.where(F.col("_reason").isNull()).select(*cols).write.mode("overwrite").parquet(
            table_path(out_dir, name))
        rejected = checked.where(F.col("_reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
            F.to_json(F.struct(*cols)).alias("record"))
        rejected_all = rejected if rejected_all is None else rejected_all.unionByName(rejected)
        summary.append((name, raw))
    rejected_all.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    parts = []
    for name, raw in summary:
        read_n = raw.agg(F.count(F.lit(1))).scalar()
        kept_n = spark.read.parquet(table_path(out_dir, name)).agg(F.count(F.lit(1))).scalar()
        rej_n = quarantine.where(F.col("table_name") == name).agg(F.count(F.lit(1))).scalar()
        parts.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                           read_n.cast("long").alias("rows_read"),
                                           kept_n.cast("long").alias("rows_kept"),
                                           rej_n.cast("long").alias("rows_rejected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_member_tables(spark: SparkSession, base: str) -> DataFrame:
    """Validate the four training tables, write clean tables and a quarantine table."""
    return ingest_member_tables_to(spark, base, work_dir(spark, "ingest_member_tables"))


def ingest_records_to(records: DataFrame, out_dir: str) -> MemberTables:
    """Sort raw text records into typed member tables and a quarantine table, and read the tables.

    ``records`` has ``record_id``, ``file`` (the table a record belongs to) and ``record`` (its values,
    comma-separated in the order of that table). Members with several labels are looked for among the
    records that pass all other rules. The records are read and judged once.
    """
    values = F.col("values")
    reason = F.when(~F.coalesce("file", F.lit("")).isin(*MEMBER_TABLES), F.lit("unknown file"))
    for name, schema in MEMBER_SCHEMAS.items():
        fields = dict(zip(schema.names, typed_columns(values, schema)))
        reason = reason.when(F.col("file") == name, F.coalesce(damage(values, schema), broken_rule(name, fields.__getitem__)))
    split = records.select("record_id", "file", "record", split_record(F.col("record")).alias("values"))
    judged = split.withColumn("reason", reason)
    # Only rejected records are needed as text again, and labels, which may still turn out to be repeated.
    text = F.when(F.col("reason").isNotNull() | (F.col("file") == "churn_labels"), F.col("record"))
    judged = stored(judged.withColumn("record", text))

    rejected = judged.where("reason IS NOT NULL").select("record_id", F.col("file").alias("table_name"), "reason", "record")
    for name, schema in MEMBER_SCHEMAS.items():
        rows = judged.where((F.col("file") == name) & F.col("reason").isNull()).select(
            "record_id", "record", *typed_columns(values, schema))
        if name == "churn_labels":
            rows = with_repeats(rows)
            rejected = rejected.unionByName(rows.where("_repeated").select(
                "record_id", F.lit(name).alias("table_name"), F.lit("duplicate member_id").alias("reason"), "record"))
            rows = rows.where("_repeated IS NULL")
        rows.select(*schema.names).write.mode("overwrite").parquet(table_path(out_dir, name))
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return read_member_tables(records.sparkSession, out_dir)


INGEST_MEMBER_TABLES_SQL = """
WITH d AS (SELECT member_id FROM churn_labels WHERE member_id IS NOT NULL
           GROUP BY member_id HAVING COUNT(*) > 1)
SELECT 'app_usage' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(member_id) AS BIGINT) AS rows_kept,
       CAST(COUNT(*) - COUNT(member_id) AS BIGINT) AS rows_rejected FROM app_usage
UNION ALL SELECT 'web_visits', COUNT(*), COUNT(member_id), COUNT(*) - COUNT(member_id) FROM web_visits
UNION ALL SELECT 'claims', COUNT(*), COUNT(member_id), COUNT(*) - COUNT(member_id) FROM claims
UNION ALL SELECT 'churn_labels', COUNT(*),
  COUNT(*) FILTER (WHERE member_id IS NOT NULL AND churn IN (0, 1) AND outreach IN (0, 1)
                   AND member_id NOT IN (SELECT member_id FROM d)),
  COUNT(*) - COUNT(*) FILTER (WHERE member_id IS NOT NULL AND churn IN (0, 1) AND outreach IN (0, 1)
                              AND member_id NOT IN (SELECT member_id FROM d))
FROM churn_labels
"""
