"""From raw documents to sharded training data.

Each stage takes the documents that the one before it left, and its result is written and read
again before the next. Run it with :func:`run`, or call the functions of STAGES one by one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.contamination import without_items
from attrition.llm.mixing import copy_documents
from attrition.llm.near_duplicates import without_near_duplicates
from attrition.llm.sharding import assign_shards
from attrition.llm.toxicity import fit_on_labels, score_toxicity
from attrition.session import work_dir

SHARDS = [f"shard-{n:05d}" for n in range(64)]


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5; the model learns from all labels."""
    model = fit_on_labels(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return copy_documents(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents with their ``slot`` and ``shard``."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_targets),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``<base>/documents.parquet``; results go to the session's output folder."""
    folder = f"{work_dir(spark, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
