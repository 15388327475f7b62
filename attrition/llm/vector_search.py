"""Exact nearest vectors by inner product, with whole blocks skipped by their bounds.

Vectors are packed into blocks of neighbouring ids. A block keeps the greatest and least value of
each component, which bound what any of its rows can score for a query. Each query takes the
blocks in the order of these bounds and stops when the next bound is below its k-th best score.
Queries are packed as well, and meet the candidates group by group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.session import cut_lineage

BLOCK_ROWS = 1024
CHUNK_ROWS = 16_384
GROUP_QUERIES = 4096
SCALE = 256


def _top(k: int, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of rows (query, score, id, row): each query's k best, by score and then by smaller id."""
    query, score, ids, row = columns
    order = np.lexsort((row, ids, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return tuple(column[order][place < k] for column in columns)


def _products(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in floating point where that is exact too."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(block).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ block.astype(np.float64).T).astype(np.int64)
    return queries @ block.T


def search_blocks(queries: np.ndarray, own: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
                  k: int) -> tuple[np.ndarray, ...]:
    """Each query's k best rows of the blocks, as (query, score, id, row).

    ``own`` has the row number of each query, which it does not find. A block is its ids, row
    numbers and vectors.
    """
    above, below = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    bounds = np.stack([above @ v.max(0).astype(float) + below @ v.min(0).astype(float) for _, _, v in blocks], 1)
    turns = np.argsort(-bounds, 1, kind="stable")
    best = (np.zeros(0, np.int64),) * 4
    kth = np.full(len(queries), -np.inf)
    for turn in range(len(blocks)):
        mine = turns[:, turn]
        # The slack covers rounding of the bounds.
        going = bounds[np.arange(len(queries)), mine] * (1 + 1e-12) + 1 >= kth
        if not going.any():
            break
        found = [best]
        for b in np.unique(mine[going]):
            ids, rows, vectors = blocks[b]
            who = np.flatnonzero(going & (mine == b))
            scores = _products(queries[who], vectors)
            # One more than k, as the query itself may be among them.
            floor = np.partition(scores, -k - 1, 1)[:, -k - 1] if len(ids) > k + 1 else np.full(len(who), scores.min(initial=0))
            q, c = np.nonzero(scores >= np.maximum(floor, kth[who])[:, None])
            other = rows[c] != own[who[q]]
            found.append((who[q][other], scores[q, c][other], ids[c][other], rows[c][other]))
        best = _top(k, *map(np.concatenate, zip(*found)))
        count = np.bincount(best[0], minlength=len(queries))
        last = np.cumsum(count) - 1
        kth = np.where(count >= k, best[1][last], -np.inf) if len(best[0]) else kth
    return best


def _pack(vectors: DataFrame, name: str, rows_each: int) -> DataFrame:
    """One row for up to ``rows_each`` vectors of a partition: their width, and a struct ``name`` of
    their ids, row numbers and values as bytes."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = (np.asarray(batch.column(i)) for i in (0, 1))
            values = batch.column(2)
            starts, flat = np.asarray(values.offsets), np.asarray(values.values)
            widths = np.diff(starts)
            for width in np.unique(widths).tolist():
                some = np.flatnonzero(widths == width)
                for i in range(0, len(some), rows_each):
                    part = some[i:i + rows_each]
                    block = flat[starts[part][:, None] + np.arange(width)]
                    yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), **{
                        key: pa.array([x.astype("<i8").tobytes()], pa.binary())
                        for key, x in (("ids", ids[part]), ("rows", rows[part]), ("values", block))}})

    blocks = vectors.select("id", "row", "v").mapInArrow(packed, "width int, ids binary, rows binary, values binary")
    return blocks.select("width", F.struct("ids", "rows", "values").alias(name))


def _unpack(packed: dict, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, rows, values = (np.frombuffer(packed[key], "<i8") for key in ("ids", "rows", "values"))
    return ids, rows, values.reshape(-1, width)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` marks.

    Components are scaled by SCALE and rounded down to whole numbers. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id. A query does not find its own row,
    though it does find another row with its id. Rows without an id, without a vector, or with a
    null or non-finite component take no part, and vectors of different width do not meet.
    """
    finite = F.forall(column, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < F.lit(float("inf"))))
    whole = F.transform(column, lambda v: F.floor(v.cast("double") * F.lit(float(SCALE))).cast("long"))
    usable = vectors.where(F.col(key).isNotNull() & (F.size(column) > 0) & finite)
    rows = cut_lineage(usable.select(F.col(key).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"),
                                     whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    parts = -(-n // CHUNK_ROWS) or 1
    chunks = _pack(rows.repartitionByRange(parts, "id", "row").sortWithinPartitions("id"), "chunk", CHUNK_ROWS)
    groups = _pack(rows.where("asks").repartition(-(-asking // GROUP_QUERIES) or 1), "asking", GROUP_QUERIES)
    # Every group of queries meets every chunk once, in the part that holds the chunk.
    pairs = (groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
             .join(chunks.withColumn("part", F.pmod(F.xxhash64("chunk.rows"), F.lit(parts)).cast("int")), ["part", "width"]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, rows, values = _unpack(pair["chunk"], pair["width"])
                blocks = [(ids[i:i + BLOCK_ROWS], rows[i:i + BLOCK_ROWS], values[i:i + BLOCK_ROWS])
                          for i in range(0, len(ids), BLOCK_ROWS)]
                query_ids, own, queries = _unpack(pair["asking"], pair["width"])
                query, score, found, row = search_blocks(queries, own, blocks, k)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[query], "query_row": own[query],
                                                  "vec_id": found, "row": row, "score": score})

    hits = pairs.select("width", "asking", "chunk").mapInArrow(
        searched, "query_id long, query_row long, vec_id long, row long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest of all embeddings to every fiftieth id."""
    return nearest(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
