"""k-means whose vectors and centroids are split by columns.

Each vector is cut into column blocks, and a shard holds one block of many vectors beside the same
columns of all centroids. In every round the shards compute exact partial distances, which are added up
by vector to find the nearest centroid. The choice goes back to the shards, and each averages its own
columns. So no task needs a whole vector or a whole centroid. Vectors travel in chunks: matrices with a
row for each vector.

All arithmetic is on whole numbers, so results don't depend on how the data is spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.session import cut_lineage, stored

SCALE = 64
BLOCK_COLUMNS = 16
CHUNK_ROWS = 2048
LARGEST = 2**26
"""Scaled components stay below this, so that distances fit 64 bits."""


def _chunks(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors in chunks: ``chunk``, ``ids`` and, for each column block, its ``block`` and ``values``."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                values = part.column(1).flatten().to_numpy().reshape(-1, width)
                if max(values.max(), -values.min()) >= LARGEST:
                    raise ValueError(f"a scaled component reaches {LARGEST}")
                cuts = [values[:, i:i + BLOCK_COLUMNS] for i in range(0, width, BLOCK_COLUMNS)]
                yield pa.RecordBatch.from_pydict({
                    "chunk": [number] * len(cuts), "block": pa.array(range(len(cuts)), pa.int32()),
                    "ids": [part.column(0).to_pylist(), *[None] * (len(cuts) - 1)],
                    "values": [cut.astype("<i4").tobytes() for cut in cuts]})
                number += 1

    return vectors.mapInArrow(packed, "chunk long, block int, ids array<long>, values binary")


def _distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances over these columns, a row for each vector and a column for each centroid."""
    return np.stack([((values - centroid) ** 2).sum(1) for centroid in centroids], 1)


def _slice_totals(values: np.ndarray, nearest: np.ndarray, k: int) -> np.ndarray:
    """For each centroid, the sums of its vectors' columns and, last, their number."""
    totals = np.zeros((k, values.shape[1] + 1), np.int64)
    np.add.at(totals, nearest, np.column_stack((values, np.ones(len(values), np.int64))))
    return totals


def _nearest(shards: RDD, slices: dict[int, np.ndarray]) -> RDD:
    """For each chunk, its vectors' nearest centroids and the distances to them."""
    own = shards.context.broadcast(slices)
    partial = shards.map(lambda row: (row[0][0], _distances(row[1], own.value[row[0][1]])))
    return partial.reduceByKey(np.add, shards.getNumPartitions()).mapValues(lambda d: (d.argmin(1), d.min(1)))


def _moved(shards: RDD, slices: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The centroids after one round, slice by slice."""
    n_blocks, k = len(slices), len(slices[0])
    choices = _nearest(shards, slices).flatMap(
        lambda row: [((row[0], block), row[1][0].astype(np.int32)) for block in range(n_blocks)])
    totals = shards.join(choices, shards.getNumPartitions()).map(
        lambda row: (row[0][1], _slice_totals(*row[1], k))).reduceByKey(np.add, n_blocks)
    old = shards.context.broadcast(slices)

    def average(row: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        block, total = row
        counts = total[:, -1:]
        return block, np.where(counts > 0, total[:, :-1] // np.maximum(counts, 1), old.value[block])

    return dict(totals.map(average).collect())


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, key: str = "vec_id",
            column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The cluster of each vector after ``rounds`` rounds, and the final centroids.

    Components are scaled by SCALE and rounded down. Vectors of another width, null ones, and those with
    a null or non-finite component take no part. The first centroids are the ``k`` vectors whose id has
    the smallest SHA-256 digest (of ``1:<id>``), fewer if there are fewer vectors; of rows that share an
    id, the one with the smaller components comes first. Rows without an id are clustered but start no
    centroid. Ties go to the smaller centroid number, and a centroid without vectors stays where it is.
    A scaled component of LARGEST or more is an error.

    Returns a row for each vector with its id, ``cluster`` and squared ``distance``. Centroids are k times
    width numbers; they alone pass through the driver.
    """
    finite = F.forall(column, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < F.lit(float("inf"))))
    whole = F.transform(column, lambda v: F.floor(v.cast("double") * F.lit(float(SCALE))).cast("long"))
    usable = vectors.where((F.size(column) == width) & finite).select(F.col(key).cast("long").alias("id"), whole.alias("v"))
    digest = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = usable.where("id IS NOT NULL").orderBy(digest, "v").limit(k).collect()
    schema = f"`{key}` long, cluster int, distance long"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((0, width), np.int64)
    centroids = np.array([row.v for row in first], np.int64)
    cuts = range(0, width, BLOCK_COLUMNS)
    slices = {block: centroids[:, start:start + BLOCK_COLUMNS] for block, start in enumerate(cuts)}

    chunks = stored(_chunks(usable, width))
    n_shards = max(chunks.rdd.getNumPartitions(), len(slices))
    shards = chunks.select("chunk", "block", "values").rdd.map(
        lambda row: ((row[0], row[1]), np.frombuffer(row[2], "<i4").reshape(-1, slices[row[1]].shape[1]).astype(np.int64))
    ).partitionBy(n_shards).persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        slices = _moved(shards, slices)
    ids = chunks.where("block = 0").select("chunk", "ids").rdd.map(tuple)
    rows = ids.join(_nearest(shards, slices), n_shards).flatMap(
        lambda row: zip(row[1][0], row[1][1][0].tolist(), row[1][1][1].tolist()))
    found = cut_lineage(vectors.sparkSession.createDataFrame(rows, schema, verifySchema=False))
    shards.unpersist()
    return found, np.concatenate([slices[block] for block in range(len(slices))], 1)


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings in 16 clusters, with the inertia of each cluster and of all, and each centroid's digest."""
    found, centroids = cluster(spark.read.parquet(f"{base}/embeddings.parquet"))
    digests = spark.createDataFrame(
        [(number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
         for number, centroid in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    of_cluster = F.broadcast(inertia.join(digests, "cluster").crossJoin(total))
    return found.join(of_cluster, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
