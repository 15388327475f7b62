"""Newly joined members, from the text records of their exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators.ranking import global_rank
from attrition.plans.activity import member_activity_features_of
from attrition.plans.churn import FittedRanker, train_ranker_to
from attrition.session import work_dir
from attrition.sources.ingest import ingest_records_to
from attrition.sources.tables import read_text_vectors, table_path


def features_from_raw_exports_to(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    records = spark.read.parquet(table_path(base, "raw_exports"))
    return member_activity_features_of(ingest_records_to(records, out_dir))


def features_from_raw_exports(spark: SparkSession, base: str) -> DataFrame:
    """Activity features of new members; damaged records go to a quarantine table and stop nothing.

    The kept rows become four typed tables in the job's output folder, which can be the base folder of
    any other job.
    """
    return features_from_raw_exports_to(spark, base, work_dir(spark, "features_from_raw_exports"))


def score_records_to(records: DataFrame, model_dir: str, vectors: DataFrame, out_dir: str) -> DataFrame:
    """``(member_id, score, churn, rank)`` of the members in raw ``records``, by the model stored in ``model_dir``.

    Nothing is fitted here, so a member's score doesn't depend on who else is scored. Kept rows and the
    quarantine table go to ``out_dir``.
    """
    tables = ingest_records_to(records, out_dir)
    scored = FittedRanker.load(records.sparkSession, model_dir).score(tables, vectors)
    ranked = global_rank(scored, [F.col("score").desc(), F.col("member_id").asc()], "rank")
    return ranked.select("member_id", "score", F.col("churn").cast("int").alias("churn"), "rank")


def score_new_members(spark: SparkSession, base: str) -> DataFrame:
    """Store the churn model of the training members, then score new members from their raw exports with it."""
    folder = work_dir(spark, "score_new_members")
    train_ranker_to(spark, base, f"{folder}/model")
    return score_records_to(spark.read.parquet(table_path(base, "raw_exports")), f"{folder}/model",
                            read_text_vectors(spark, base), f"{folder}/members")
