"""Member tables: declared schemas and readers.

A set of member tables is four tables that share ``member_id``: app sessions,
page visits, diagnosis claims and churn labels, plus the shared text-vector
lookup. A training set and a scoring set hold different members; the scoring set's
tables carry a name prefix such as ``test_``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.sources.records import present, typed_columns

APP_USAGE_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

WEB_VISITS_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

CLAIMS_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("icd_code", T.StringType()),
    T.StructField("diagnosis_date", T.DateType()),
])

CHURN_LABELS_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("churn", T.IntegerType()),
    T.StructField("outreach", T.IntegerType()),
])

TEXT_VECTORS_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

MEMBER_SCHEMAS: dict[str, T.StructType] = {
    "app_usage": APP_USAGE_SCHEMA,
    "web_visits": WEB_VISITS_SCHEMA,
    "claims": CLAIMS_SCHEMA,
    "churn_labels": CHURN_LABELS_SCHEMA,
}

MEMBER_TABLES = tuple(MEMBER_SCHEMAS)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Timestamps without a time zone are read as UTC instants. A missing column is
    an error, not a silent null.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """The columns of a headed CSV as text, missing values null.

    ``multi_line`` allows line breaks inside quotes; Spark then reads each file in one task.
    """
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text).csv(path, header=True, quote='"', escape='"', multiLine=multi_line)
    return raw.select(*[present(F.col(name)).alias(name) for name in schema.names])


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema from Parquet or headed CSV.

    A CSV value that doesn't fit its type is null; ingest rejects the rows that have one.
    """
    if fmt == "parquet":
        return conform(spark.read.parquet(path), schema)
    if fmt == "csv":
        return read_csv_text(spark, path, schema).select(*typed_columns(F.array(*schema.names), schema))
    raise ValueError(f"unknown format {fmt!r}")


@dataclass(frozen=True)
class MemberTables:
    """The four member tables of one set."""

    app_usage: DataFrame
    web_visits: DataFrame
    claims: DataFrame
    churn_labels: DataFrame

    def map(self, fn) -> "MemberTables":
        return MemberTables(*(fn(name, getattr(self, name)) for name in MEMBER_TABLES))

    def items(self):
        return [(name, getattr(self, name)) for name in MEMBER_TABLES]


def table_path(base: str, name: str, prefix: str = "", fmt: str = "parquet") -> str:
    ext = "parquet" if fmt == "parquet" else "csv"
    return f"{base.rstrip('/')}/{prefix}{name}.{ext}"


def read_member_tables(spark: SparkSession, base: str, prefix: str = "",
                       fmt: str = "parquet") -> MemberTables:
    """Read the four member tables of one set, e.g. prefix ``test_`` for scoring."""
    return MemberTables(*(read_table(spark, table_path(base, name, prefix, fmt),
                                     MEMBER_SCHEMAS[name], fmt)
                          for name in MEMBER_TABLES))


def read_text_vectors(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, table_path(base, "text_vectors", "", fmt),
                      TEXT_VECTORS_SCHEMA, fmt)


def read_named(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a member table by its stored name, e.g. ``test_claims``."""
    plain = name[5:] if name.startswith("test_") else name
    schema = MEMBER_SCHEMAS.get(plain, TEXT_VECTORS_SCHEMA if plain == "text_vectors" else None)
    if schema is None:
        raise KeyError(name)
    return read_table(spark, table_path(base, name), schema)
