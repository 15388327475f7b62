"""Passages that an earlier document already has, removed byte by byte.

A byte goes when some string of LENGTH bytes covers it that also starts in a document with a smaller
id. Each string is stood for by the least hash of its parts. Neighbouring strings mostly share their
stand-in and form a run; equal strings have equal stand-ins, so only runs with the same one need
comparing:

1. Runs whose stand-in occurs once in the corpus are done: nothing repeats them.
2. A run that an earlier document has in full goes as a whole, by one hash of all its bytes.
3. Where a stand-in has several different runs, as at the edges of a repeated passage, the first
   occurrence of each is split into shorter runs by longer parts, and these are compared alike. Only
   the bytes of such runs are read for it, not their texts again.

In the end a part is a whole string. Each step groups or joins by a hash, and what comes back to a
document is limited by its own length. Hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.hashing import SubstringHashes, blocks
from attrition.session import stored

LENGTH = 50
PARTS = (32, 8, 1)
"""Parts in a string at each splitting, powers of two; a part has LENGTH + 1 bytes less these."""

BLOCK = 300_000
"""Texts are read in blocks of about so many bytes, whose hashes fit a processor's cache."""


class Runs(NamedTuple):
    """Runs of strings in a block of texts, in order."""
    starts: np.ndarray
    """Where the first string of each run starts in the block."""
    counts: np.ndarray
    """How many strings each run has."""
    stand_ins: np.ndarray
    whole: np.ndarray
    """The hash of all bytes of each run."""

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(column[chosen] for column in self))


def split(hashes: SubstringHashes, runs: Runs, parts: int) -> Runs:
    """The runs, split where the least hash of the ``parts`` parts of a string changes.

    Where a part is a whole string, each string is a run, those of a text like "aaaa" too.
    """
    counts = runs.counts
    if not counts.sum():
        return runs.where(counts > 0)
    least, width = hashes.every(LENGTH - parts + 1), 1
    while width < parts:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    begins = np.cumsum(counts) - counts
    at = np.repeat(runs.starts - begins, counts) + np.arange(counts.sum())
    values = least[at]
    new = np.append(True, (values[1:] != values[:-1]) | (parts == 1))
    new[begins[counts > 0]] = True
    edges = np.flatnonzero(new)
    starts, counts = at[edges], np.diff(np.append(edges, len(at)))
    return Runs(starts, counts, values[edges], hashes.of(starts, starts + counts + LENGTH - 1))


def read_block(texts: list[bytes]) -> tuple[SubstringHashes, np.ndarray, Runs]:
    """The hashes of a block, where its texts start, and all strings of a text as one run."""
    offsets = np.cumsum([0, *map(len, texts)])
    counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    none = np.zeros(len(texts), np.uint64)
    return SubstringHashes(np.frombuffer(b"".join(texts), np.uint8)), offsets, Runs(offsets[:-1], counts, none, none)


def _texts(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def _hashes_of(column: pa.Array, rows: slice) -> tuple[np.ndarray, np.ndarray]:
    """The hashes listed in some rows, and the row of each, counted from the first."""
    lists = column.slice(rows.start, rows.stop - rows.start)
    return np.asarray(lists.flatten()).view(np.uint64), np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))


def _in_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One key for each value and its row."""
    return values ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _among(values: np.ndarray, rows: np.ndarray, listed: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether each value is listed in its own row."""
    return np.isin(_in_row(values, rows), _in_row(*listed))


def _split_batch(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[bytes, np.ndarray, Runs]]:
    """Blocks of the texts of each (place, texts), with their runs and the row of each run."""
    lists = batch.column(1)
    texts, owners = _texts(lists.flatten()), np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    for part in blocks(texts, BLOCK):
        hashes, offsets, runs = read_block(texts[part])
        runs = split(hashes, runs, parts)
        yield b"".join(texts[part]), owners[part][np.searchsorted(offsets, runs.starts, "right") - 1], runs


def _runs_at(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct runs of each (place, texts)."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.asarray(batch.column(0))
            for _, rows, runs in _split_batch(batch, parts):
                keys = _in_row(runs.whole, rows)
                order = np.argsort(keys)
                keys = keys[order]
                new = order[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]
                yield pa.RecordBatch.from_pydict({
                    "stand_in": runs.stand_ins[new].view(np.int64), "run": runs.whole[new].view(np.int64),
                    "place": places[rows[new]]})
    return task


def _bytes_of(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The listed runs of each (place, texts, runs), as texts of their own."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[set[bytes]] = [set() for _ in range(len(batch))]
            for data, rows, runs in _split_batch(batch, parts):
                if not len(rows):
                    continue
                listed = _among(runs.whole, rows - rows[0], _hashes_of(batch.column(2), slice(rows[0], rows[-1] + 1)))
                ends = runs.starts + runs.counts + LENGTH - 1
                for row, start, end in zip(rows[listed].tolist(), runs.starts[listed].tolist(), ends[listed].tolist()):
                    out[row].add(data[start:end])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(texts) for texts in out], pa.list_(pa.binary()))], names=["place", "texts"])
    return task


def _covered(texts: list[bytes], divided: pa.Array, earlier: pa.Array) -> Iterator[np.ndarray]:
    """Whether each byte of each text lies in a run that is listed as earlier."""
    for part in blocks(texts, BLOCK):
        hashes, offsets, runs = read_block(texts[part])
        in_parts, in_full = _hashes_of(divided, part), _hashes_of(earlier, part)
        edges = np.zeros(offsets[-1] + 1, np.int64)
        for parts in PARTS:
            runs = split(hashes, runs, parts)
            rows = np.searchsorted(offsets, runs.starts, "right") - 1
            gone = _among(runs.whole, rows, in_full)
            begins, counts = runs.starts[gone], runs.counts[gone]
            np.add.at(edges, begins, 1)
            np.add.at(edges, begins + counts + LENGTH - 1, -1)
            runs = runs.where(~gone & _among(runs.whole, rows, in_parts))
        covered = np.cumsum(edges) > 0
        yield from (covered[start:end] for start, end in zip(offsets[:-1], offsets[1:]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each (place, text, runs, earlier).

    ``earlier`` lists the runs that earlier texts have in full, ``runs`` those that were split. A
    text without earlier runs stays as it is.
    """
    for batch in batches:
        texts, out = _texts(batch.column(1)), []
        repeating = np.flatnonzero(np.asarray(batch.column(3).is_valid()))
        covered = _covered([texts[i] for i in repeating], *(batch.column(i).take(pa.array(repeating)) for i in (2, 3)))
        repeating = set(repeating.tolist())
        for i, text in enumerate(texts):
            kept, spans = text, 0
            if i in repeating:
                gone = next(covered)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(
            [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()])]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is to do for each (stand_in, run, place), sorted and with equal stand-ins together.

    A place has an ``earlier`` one with the same run, or it is the first with it and other runs have the
    same stand-in. Rows that are neither go. The last run of a batch is held until its next one is known.
    """
    held, alike = [np.zeros(0, np.int64)] * 3, np.zeros(0, bool)
    for batch in chain(batches, [None]):
        stand_ins, runs, places = held if batch is None else [
            np.concatenate([first, np.asarray(column)]) for first, column in zip(held, batch.columns)]
        if not len(runs):
            continue
        starts = np.flatnonzero(np.append(True, (stand_ins[1:] != stand_ins[:-1]) | (runs[1:] != runs[:-1])))
        first = np.repeat(places[starts], np.diff(np.append(starts, len(runs))))
        same = stand_ins[starts[1:]] == stand_ins[starts[:-1]]
        before = np.concatenate([alike if len(alike) else [False], same])
        varied = starts[before | np.append(same, False)]
        held, alike = [column[starts[-1:]] for column in (stand_ins, runs, first)], before[-1:]
        if batch is not None:
            varied = varied[varied < starts[-1]]
        repeated = np.flatnonzero(places > first)
        chosen = np.concatenate([repeated, varied])
        yield pa.RecordBatch.from_pydict({
            "place": places[chosen], "run": runs[chosen], "earlier": np.arange(len(chosen)) < len(repeated)})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each row of ``docs`` (doc_id, text) without the passages of earlier documents.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` and ``kept``, the remaining bytes. Rows with the same id are not earlier than each
    other, and rows without an id come after all others. Null texts count as empty.
    """
    last = 2**63 - 1
    placed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("place"), "text")
    compared = []
    texts = placed.select("place", F.array(F.col("text").cast("binary")).alias("texts"))
    for level, parts in enumerate(PARTS):
        if level:
            divided = compared[-1].where("not earlier").groupBy("place").agg(F.collect_set("run").alias("runs"))
            texts = stored(texts.join(divided, "place").select("place", "texts", "runs").mapInArrow(
                _bytes_of(PARTS[level - 1]), "place long, texts array<binary>"))
        # All that a stand-in decides is read off its sorted runs, so they are shuffled once.
        runs = texts.mapInArrow(_runs_at(parts), "stand_in long, run long, place long")
        compared.append(stored(runs.repartition("stand_in").sortWithinPartitions("stand_in", "run", "place").mapInArrow(
            _compared, "place long, run long, earlier boolean")))
    # Lists of a place's runs are bounded by its own text.
    known = stored(reduce(DataFrame.union, compared).groupBy("place").agg(
        F.collect_set(F.when(~F.col("earlier"), F.col("run"))).alias("runs"),
        F.collect_set(F.when(F.col("earlier"), F.col("run"))).alias("earlier")).where(F.size("earlier") > 0))
    left = placed.join(known, "place", "left").select("place", "text", "runs", "earlier").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return left.withColumn("doc_id", F.nullif("doc_id", F.lit(last)))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats an earlier one, and the digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{base}/documents.parquet")).drop("kept")
