"""Session helpers: building a session, resolving shared folders, cutting lineage.

Jobs never pick machine-local folders on a cluster. Durable intermediate data goes
to the folder named by ``spark.checkpoint.dir``; only a ``local[...]`` session that
has none gets a fresh temporary one, so that laptops and tests work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_DIR_CONF = "attrition.output.dir"


def build_session(app_name: str = "attrition", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the churn jobs (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    A cluster session must name ``spark.checkpoint.dir``. A local session without
    one gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for it")
        configured = tempfile.mkdtemp(prefix="attrition-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """The output folder of a job: ``<attrition.output.dir>/<name>``.

    Without that setting the folder sits beside the session's checkpoints. Writers
    replace its contents, so a rerun overwrites the previous outputs.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "-output"
    return f"{base.rstrip('/')}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same partition layout (range
    slices, sampled boundaries), and where recomputation after a lost executor
    would be costly.
    """
    checkpoint_dir(df.sparkSession)
    # Fill the cache first: the plan is then computed once, and the checkpoint knows its
    # size, so that joins with a small one need no shuffle.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """``df``, written as Parquet below the shared checkpoint folder and read again.

    Cuts the lineage like :func:`cut_lineage`, for steps that move much data: the plan is
    computed once, and its shuffle files go as soon as the table is written instead of when
    the driver next collects its garbage, so that disk use is that of the largest step and
    not their sum. The table stays until the checkpoint folder is cleaned.
    ``schema`` gives the columns other types that are stored alike.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    clean_up = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(clean_up, "false")
    spark.conf.set(clean_up, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(clean_up, before)
    return spark.read.schema(schema or df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain-Python file helpers can read a path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
