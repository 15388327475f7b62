"""Keeping the store of page-text vectors up to date with later runs of the encoder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators.embeddings import with_visit_text
from attrition.session import cut_lineage, work_dir
from attrition.sources.tables import TEXT_VECTORS_SCHEMA, WEB_VISITS_SCHEMA, conform, table_path

WIDTH = 64


def rejection(width: int = WIDTH) -> Column:
    """Why a row of encoder output can't be used, or null."""
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    return (F.when(F.col("encoded_at").isNull(), F.lit("no time"))
            .when(F.col("vector").isNull(), F.lit("no vector"))
            .when(F.size("vector") != width, F.concat(F.size("vector"), F.lit(f" entries instead of {width}")))
            .when(~finite, F.lit("an entry is missing or not finite")))


def merge_vectors(stored: DataFrame, encoded: DataFrame, width: int = WIDTH) -> DataFrame:
    """The vector that holds for each text, and its ``origin``: stored, replaced or new.

    Of a text's usable encoder rows the latest counts; among equally late ones, the vector with the larger
    number at the first entry that differs. It wins over a stored vector, so merging the same rows again
    changes no vector. Texts are compared exactly. A text that the store holds twice keeps one row, with
    the larger vector by the same rule.
    """
    latest = encoded.where(rejection(width).isNull()).groupBy("text").agg(
        F.max(F.struct("encoded_at", "vector")).alias("_latest"))
    known = stored.groupBy("text").agg(F.max(F.struct("vector")).alias("_known"))
    origin = F.when(F.col("_latest").isNull(), "stored").when(F.col("_known").isNull(), "new").otherwise("replaced")
    return known.join(latest, "text", "full").select(
        "text", origin.alias("origin"), F.coalesce("_latest.vector", "_known.vector").alias("vector"))


def refresh_text_vectors_to(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    encoded = spark.read.parquet(table_path(base, "encoder_output"))
    merged = cut_lineage(merge_vectors(conform(spark.read.parquet(table_path(base, "text_vectors")), TEXT_VECTORS_SCHEMA), encoded))
    merged.select("text", "vector").write.mode("overwrite").parquet(table_path(out_dir, "text_vectors"))
    encoded.withColumn("reason", rejection()).where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    visits = with_visit_text(conform(spark.read.parquet(table_path(base, "new_web_visits")), WEB_VISITS_SCHEMA))
    counts = visits.groupBy("text").agg(F.count(F.lit(1)).alias("visits"))
    return merged.join(counts, "text", "full").select(
        "text", F.coalesce("origin", F.lit("missing")).alias("origin"), "vector",
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"))


def refresh_text_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Merge encoder output into the vector store and count new visits to each text, with a vector or without.

    Writes the new store as ``text_vectors.parquet``, which the other jobs can read, and the unusable
    encoder rows with a reason as ``quarantine``.
    """
    return refresh_text_vectors_to(spark, base, work_dir(spark, "refresh_text_vectors"))


REFRESH_TEXT_VECTORS_SQL = """
WITH ok AS (
  SELECT text, vector, row_number() OVER (PARTITION BY text ORDER BY encoded_at DESC, vector DESC) AS place
  FROM encoder_output
  WHERE encoded_at IS NOT NULL AND len(vector) = 64
    AND len(list_filter(vector, lambda x: x IS NOT NULL AND isfinite(x))) = 64),
new AS (SELECT text, vector FROM ok WHERE place = 1),
known AS (SELECT text, max(vector) AS vector FROM text_vectors GROUP BY text),
seen AS (SELECT coalesce(title, '') || ' ' || coalesce(description, '') AS text, COUNT(*) AS visits
         FROM new_web_visits GROUP BY 1)
SELECT text,
       CASE WHEN new.text IS NOT NULL AND known.text IS NOT NULL THEN 'replaced' WHEN new.text IS NOT NULL THEN 'new'
            WHEN known.text IS NOT NULL THEN 'stored' ELSE 'missing' END AS origin,
       coalesce(new.vector, known.vector) AS vector, CAST(coalesce(seen.visits, 0) AS BIGINT) AS visits
FROM known FULL JOIN new USING (text) FULL JOIN seen USING (text)
"""
