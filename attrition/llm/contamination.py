"""Benchmark items inside documents, found by size-partitioned MinHash containment search.

An item of a few dozen shingles is lost in the signature of a long document. So documents are cut
into short cells, and an item is compared with runs of cells about as long as itself: items are
partitioned by size, and each size class has runs of its own length. A run that shares a
signature coordinate with an item makes a candidate, and the item's shingles are then looked for in
the whole document. Items of a cell or less have too few shingles for minima to be dependable;
they are found by the shingles themselves. Items with fewer words than a shingle are found as whole
runs of words.

Documents only test their coordinates against a bit field of the items' values, whose size is
fixed; the hits are then joined with the items' postings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.hashing import blocks, mixed, shingle_hashes, word_hashes
from attrition.session import cut_lineage

COORDINATES = 32
CELL = 8
"""Shingles in a cell. Items of up to CELL * 2**c shingles are in size class c."""
CLASSES = 24
FIELD_BITS = 24
"""The bit field has 2**FIELD_BITS bits. With very many items more runs pass it, but none is lost."""

SEEDS = mixed(np.arange(101, 101 + COORDINATES, dtype=np.uint64)) | np.uint64(1)
SALTS = mixed(np.arange(1, 1 + CLASSES * COORDINATES, dtype=np.uint64)).reshape(CLASSES, COORDINATES)


def _short_salt(words: int) -> np.ndarray:
    """Sets the keys of items with so few words apart from all others."""
    return mixed(np.array([10**6 + words], np.uint64))


def _has_short(item: np.ndarray, words: np.ndarray) -> bool:
    """Whether the few word hashes of ``item`` stand in a row among ``words``."""
    runs = max(len(words) - len(item) + 1, 0)
    return bool(np.logical_and.reduce([words[k:k + runs] == word for k, word in enumerate(item)]).any())


def item_keys(shingles: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """The size class of an item and its posting keys, one for each coordinate.

    In the smallest class the keys are shingles: one more than a document with ``percent`` of them can lack.
    """
    size = max(0, int(np.ceil(np.log2(len(shingles) / CELL))))
    if size == 0:
        distinct = np.unique(shingles)
        return size, distinct[:len(distinct) * (100 - percent) // 100 + 1] ^ SALTS[0, 0]
    return size, np.array([(shingles * seed).min() for seed in SEEDS]) ^ SALTS[size]


def _known(key: np.ndarray, field: np.ndarray) -> np.ndarray:
    """Where the bit of a key is set."""
    at = key & np.uint64(2**FIELD_BITS - 1)
    return np.flatnonzero(field[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)


def run_hits(hashes: np.ndarray, first: np.ndarray, field: np.ndarray, classes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The posting keys of shingles and runs of cells that the bit field knows, and the text each is in."""
    counts = np.diff(first)
    cells = -(-counts // CELL)
    text = np.repeat(np.arange(len(counts)), cells)
    starts = np.repeat(first[:-1] - CELL * (np.cumsum(cells) - cells), cells) + CELL * np.arange(len(text))
    keys, texts = [], []
    if 0 in classes:
        key = hashes ^ SALTS[0, 0]
        hit = _known(key, field)
        keys.append(key[hit])
        texts.append(np.repeat(np.arange(len(counts)), counts)[hit])
    for k, seed in enumerate(SEEDS) if len(text) else ():
        one = np.minimum.reduceat(hashes * seed, starts)
        run, length = one, 1
        for size in range(max(classes, default=-1) + 1):
            # run covers 2**size cells; a further one takes in an item that starts within a cell.
            if size and size in classes:
                wide = run.copy()
                np.minimum(run[:-length], one[length:], out=wide[:-length])
                key = wide ^ SALTS[size, k]
                hit = _known(key, field)
                keys.append(key[hit])
                texts.append(text[hit])
            longer = run.copy()
            np.minimum(run[:-length], run[length:], out=longer[:-length])
            run, length = longer, 2 * length
    return (np.concatenate(keys), np.concatenate(texts)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _short_hits(words: np.ndarray, first: np.ndarray, field: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The posting keys of runs of few words that the bit field knows, and the text each is in."""
    keys, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for n in lengths:
        hashes, begins = shingle_hashes(words, first, n)
        key = hashes ^ _short_salt(n)
        hit = _known(key, field)
        keys.append(key[hit])
        texts.append(np.searchsorted(begins, hit, "right") - 1)
    return np.concatenate(keys), np.concatenate(texts)


def _postings(items: DataFrame, width: int, percent: int, least: int) -> DataFrame:
    """``item_id``, ``item`` (its text), ``size`` and ``keys`` of items with at least ``least`` words.

    Items with fewer than ``width`` words have the negative number of their words as size.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = [text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()]
            words, first = word_hashes(texts) if texts else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
            hashes, begins = shingle_hashes(words, first, width)
            for i in np.flatnonzero(np.diff(first) >= least).tolist():
                n = int(first[i + 1] - first[i])
                if n < width:
                    size, keys = -n, shingle_hashes(words[first[i]:first[i + 1]], np.array([0, n]), n)[0] ^ _short_salt(n)
                else:
                    size, keys = item_keys(hashes[begins[i]:begins[i + 1]], percent)
                rows.append((i, size, keys.view(np.int64)))
            at = pa.array([i for i, _, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(at), batch.column(1).take(at), pa.array([size for _, size, _ in rows], pa.int32()),
                pa.array([keys for _, _, keys in rows], pa.list_(pa.int64()))], names=["item_id", "item", "size", "keys"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(post, f"item_id {kind}, item string, size int, keys array<long>")


def _field(postings: DataFrame) -> np.ndarray:
    """The bits of all posting keys; at most 2**FIELD_BITS / 64 rows come to the driver."""
    place = F.explode("keys").alias("key")
    at = F.col("key").bitwiseAND(F.lit(2**FIELD_BITS - 1))
    words = postings.select(place).select(F.expr("CAST(1 AS BIGINT)").alias("one"), at.alias("at"))
    words = (words.select(F.shiftright("at", 6).alias("word"), F.expr("shiftleft(one, CAST(at & 63 AS INT))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    field = np.zeros(2**FIELD_BITS // 64, "<i8")
    field[np.asarray(words["word"])] = np.asarray(words["bits"])
    return field.view(np.uint8)


def _contained(docs: DataFrame, items: DataFrame, width: int, percent: int, least: int = 1) -> DataFrame:
    postings = cut_lineage(_postings(items, width, percent, least))
    field = docs.sparkSession.sparkContext.broadcast(_field(postings))
    sizes = [row[0] for row in postings.select("size").distinct().collect()]
    classes, short = [size for size in sizes if size >= 0], [-size for size in sizes if size < 0]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(2).cast(pa.binary()).to_pylist()]
            for part in blocks(texts):
                words, first = word_hashes(texts[part])
                hits = (run_hits(*shingle_hashes(words, first, width), field.value, classes),
                        _short_hits(words, first, field.value, short))
                keys, at = map(np.concatenate, zip(*hits))
                rows, which = np.unique(at, return_inverse=True)
                order = np.argsort(which, kind="stable")
                lists = pa.ListArray.from_arrays(np.searchsorted(which[order], np.arange(len(rows) + 1)).astype(np.int32),
                                                 keys[order].view(np.int64))
                found = batch.take(pa.array(rows + part.start))
                yield pa.RecordBatch.from_arrays([*found.columns, lists], names=["doc_id", "row_key", "text", "hits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    probed = cut_lineage(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(
        probe, f"doc_id {kind}, row_key long, text string, hits array<long>"))
    posted = postings.select("item_id", F.explode("keys").alias("key"))
    candidates = (probed.select("row_key", F.explode(F.array_distinct("hits")).alias("key")).join(posted, "key")
                  .select("row_key", "item_id").distinct())
    pairs = (candidates.join(postings.select("item_id", "item"), "item_id")
             .join(probed.select("doc_id", "row_key", "text").dropDuplicates(["row_key"]), "row_key"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = (batch.column(i).cast(pa.binary()).to_pylist() for i in (3, 4))
            shares = []
            for part in blocks(texts):
                (words, first), (few, begins) = word_hashes(texts[part]), word_hashes(wanted[part])
                (docs_, d), (items_, i) = shingle_hashes(words, first, width), shingle_hashes(few, begins, width)
                for n in range(part.stop - part.start):
                    if begins[n + 1] - begins[n] < width:
                        shares.append((int(_has_short(few[begins[n]:begins[n + 1]], words[first[n]:first[n + 1]])), 1))
                        continue
                    item = np.unique(items_[i[n]:i[n + 1]])
                    shares.append((int(np.isin(item, docs_[d[n]:d[n + 1]]).sum()), len(item)))
            enough = pa.array([100 * found >= percent * size for found, size in shares], pa.bool_())
            containment = pa.array([found / size for found, size in shares], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], containment],
                                             names=["doc_id", "row_key", "item_id", "containment"]).filter(enough)

    item_kind = items.schema["item_id"].dataType.simpleString()
    return pairs.select("doc_id", "row_key", "item_id", "text", "item").mapInArrow(
        confirm, f"doc_id {kind}, row_key long, item_id {item_kind}, containment double")


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The items (item_id, text) of which a document holds at least ``percent`` of the shingles.

    Returns ``doc_id``, ``item_id`` and ``containment``, once for each document text and item;
    documents without such an item have no row. Shingles are runs of ``width`` words, A-Z lowered.
    Items with fewer words are contained where all their words stand in a row. Null and empty texts
    contain nothing and are in no document.
    """
    return _contained(docs, items, width, percent).select("doc_id", "item_id", "containment")


def without_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the rows that contain an item; all other rows stay as they are.

    An item with fewer than ``width`` words, such as a short answer, also occurs in clean documents by
    chance, so it removes none.
    """
    found = _contained(docs, items, width, percent, least=width).select(F.col("row_key").alias("_row_key")).distinct()
    return (docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(found, "_row_key", "left_anti")
            .select(*docs.columns))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark items in every document that has any."""
    docs, items = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "benchmark"))
    return contained_items(docs, items)
