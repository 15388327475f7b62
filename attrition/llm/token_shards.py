"""Token ids in binary shards with constant-time access by document key.

A shard is two files. ``*.ids`` holds nothing but the token ids of its documents, one after
another, as little-endian unsigned numbers of 16 bits where the vocabulary allows it, else 32.
``*.idx`` is an uncompressed NumPy archive: the documents' keys and offsets in file order, and a
minimal perfect hash from key to document. That hash gives every key its own number below the
number of keys, without storing the keys: each level is a bit field in which a key that collides
with no other key sets its bit, and the rest go on to the next level. A stored fingerprint tells
keys that are not in the shard.

Shards cover ascending ranges of keys, so the files in order are the corpus in order.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from attrition.llm.hashing import SubstringHashes, blocks, mixed
from attrition.session import cut_lineage, work_dir

END_ID = 0
CACHE_WORDS = 600_000
PIECE_IDS = 4_000_000
"""Shards are read front to end in pieces of about so many ids; a longer document is one piece."""
LEVEL_ROOM = 2
"""Bits a level has for each key that reaches it."""


# --- the minimal perfect hash ------------------------------------------------------------

def _at_level(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return mixed(keys + np.uint64((level + 1) * 0x632BE59BD9B4E019 % 2**64)) % np.uint64(bits)


def build_index(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The perfect hash of distinct unsigned 64-bit keys: its levels' bits, sizes and bit counts."""
    fields, sizes, rest = [], [], keys
    while len(rest):
        bits = LEVEL_ROOM * len(rest) + 1
        at = _at_level(rest, len(sizes), bits)
        alone = np.bincount(at.astype(np.int64), minlength=bits) == 1
        fields.append(alone)
        sizes.append(bits)
        rest = rest[~alone[at]]
    field = np.concatenate(fields) if fields else np.zeros(0, bool)
    words = np.packbits(np.concatenate((field, np.zeros(-len(field) % 64, bool))), bitorder="little").view("<u8")
    before = np.concatenate(([0], np.cumsum(np.bitwise_count(words)))).astype("<u8")
    return {"bits": words, "before": before, "sizes": np.array(sizes, "<u8")}


def index_numbers(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's number, or -1 for some of the keys that the index was not built from."""
    out, start = np.full(len(keys), -1, np.int64), 0
    for level, bits in enumerate(index["sizes"].tolist()):
        open_ = np.flatnonzero(out < 0)
        at = _at_level(keys[open_], level, bits) + np.uint64(start)
        word, bit = at >> np.uint64(6), at & np.uint64(63)
        hit = (index["bits"][word] >> bit) & np.uint64(1) == 1
        below = index["bits"][word] & ((np.uint64(1) << bit) - np.uint64(1))
        number = index["before"][word] + np.bitwise_count(below)
        out[open_[hit]] = number[hit]
        start += bits
    return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype("<u4")


# --- encoding ----------------------------------------------------------------------------

CUT_BEFORE = np.zeros(256, bool)
CUT_BEFORE[[0x20, 0x0A]] = True
#: Bytes that surely start no white space: other ASCII, and lead bytes of no Unicode blank.
SOLID = np.array([0x21 <= b < 0x7F or b >= 0xC3 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])
#: Bytes of words that can stand on a line of their own: solid, and in no special token.
PLAIN = SOLID & (np.arange(256) != ord("<")) | (np.arange(256) >= 0x80) & (np.arange(256) < 0xC0)
LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
MARK = np.isin(np.arange(256), list(b",.;:!?"))


class WordEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Texts are cut where the tokenizer always cuts too: before a single blank or line break that
    a solid character follows, after such a line break, and between a letter and a mark. Pieces
    are then encoded by the tokenizer, all new ones of a block together, and kept by hash.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._line_end = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[int, int] = {}
        self._ids = np.array([END_ID], self.dtype)
        self._starts = np.zeros(1, np.int64)
        self._lengths = np.ones(1, np.int64)

    def _encode_lines(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, which go through the tokenizer as the lines of one text."""
        text = b"\n".join(words).decode()
        ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
        ends = ids == self._line_end[0]
        return ids[~ends], np.diff(np.concatenate(([-1], np.flatnonzero(ends), [len(ids)]))) - 1

    def _learn(self, hashes: list[int], pieces: list[bytes], plain: np.ndarray) -> None:
        """Encode new pieces and keep them, plain words first."""
        order = np.argsort(~plain, kind="stable").tolist()
        n = int(plain.sum())
        ids, lengths = self._encode_lines([pieces[i] for i in order[:n]]) if n else (self._ids[:0], self._starts[:0])
        rest = [np.array(e.ids, self.dtype) for e in self._tokenizer.encode_batch_fast(
            [pieces[i].decode() for i in order[n:]], add_special_tokens=False)]
        lengths = np.append(lengths, [len(x) for x in rest]).astype(np.int64)
        self._slots.update(zip([hashes[i] for i in order], range(len(self._starts), len(self._starts) + len(order))))
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(lengths) - lengths)
        self._lengths = np.append(self._lengths, lengths)
        self._ids = np.concatenate((self._ids, ids, *rest))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids with END_ID after each text, and how many each text has."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([len(text) for text in texts])
        solid_next = np.zeros(len(data), bool)
        solid_next[:-1] = SOLID[data[1:]]
        solid_next[text_ends[text_ends > 0] - 1] = False
        cut = CUT_BEFORE[data] & solid_next
        cut[1:] |= (data[:-1] == 0x0A) & cut[:-1] | LETTER[data[:-1]] & MARK[data[1:]]
        text_starts = text_ends - [len(text) for text in texts]
        cut[text_starts[text_starts < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, sample, which = np.unique(SubstringHashes(data).of_words(starts, ends), return_index=True, return_inverse=True)

        if len(self._slots) > CACHE_WORDS:
            self._forget()
        get, keys = self._slots.get, hashes.tolist()
        slots = [get(key, -1) for key in keys]
        if new := [i for i, slot in enumerate(slots) if slot < 0]:
            raw, first, last = data.tobytes(), starts[sample[new]], ends[sample[new]]
            unsure = np.concatenate(([0], np.cumsum(~PLAIN[data])))
            plain = (unsure[last] == unsure[first + 1]) & (PLAIN[data[first]] | (data[first] == 0x20) & (last > first + 1))
            self._learn([keys[i] for i in new], [raw[s:e] for s, e in zip(first.tolist(), last.tolist())],
                        plain & (len(self._line_end) == 1))
            slots = [slot if slot >= 0 else get(key) for slot, key in zip(slots, keys)]
        # Slot 0, the end mark, goes after the last piece of each text.
        order = np.insert(np.array(slots, np.int64)[which], np.searchsorted(starts, text_ends), 0)
        lengths = self._lengths[order]
        before = np.cumsum(lengths) - lengths
        out = self._ids[np.repeat(self._starts[order] - before, lengths) + np.arange(lengths.sum())]
        marks = np.searchsorted(starts, text_ends) + np.arange(len(texts))
        return out, np.diff(np.append(0, before[marks] + 1))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, which keeps its words from task to task."""
    return WordEncoder(path)


# --- shards ------------------------------------------------------------------------------

def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class Shard:
    """One shard, opened for reading by key or from front to end."""

    def __init__(self, path: str):
        files, name = _open(path)
        with files.open_input_file(f"{name}.idx") as f:
            self.index = dict(np.load(io.BytesIO(f.read())))
        self._file = files.open_input_file(f"{name}.ids")
        self._dtype = np.dtype(str(self.index["dtype"]))

    def document(self, row: int) -> np.ndarray:
        """The ids of the document at a position of the shard."""
        start, end = self.index["offsets"][row:row + 2].tolist()
        width = self._dtype.itemsize
        return np.frombuffer(self._file.read_at((end - start) * width, start * width), self._dtype)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The position of the document with each key (its first row, if the key repeats), or -1."""
        keys = keys.astype(np.int64).view(np.uint64)
        numbers = index_numbers(self.index, keys)
        known = np.flatnonzero(numbers >= 0)
        known = known[self.index["fingerprints"][numbers[known]] == _fingerprints(keys[known])]
        out = np.full(len(keys), -1, np.int64)
        out[known] = self.index["rows"][numbers[known]]
        return out

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document with this key (its first row, if the key repeats), or None."""
        place = int(self.places(np.array([key]))[0])
        return None if place < 0 else self.document(place)

    def checksums(self) -> np.ndarray:
        """The crc32 of each document's ids as 32-bit numbers, by position. The file is read in large pieces."""
        offsets, width, out = self.index["offsets"].astype(np.int64), self._dtype.itemsize, []
        while len(out) < len(offsets) - 1:
            first = len(out)
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_IDS, "right")) - 1)
            bounds = offsets[first:last + 1] - offsets[first]
            ids = np.frombuffer(self._file.read_at(int(bounds[-1]) * width, int(offsets[first]) * width), self._dtype).astype("<u4")
            out += [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return np.array(out, np.int64)


def _write_index(files: fs.FileSystem, name: str, keys: np.ndarray, known: np.ndarray,
                 lengths: np.ndarray, dtype: np.dtype) -> None:
    distinct, rows = np.unique(keys[known].view(np.uint64), return_index=True)
    rows = np.flatnonzero(known)[rows]
    index = build_index(distinct)
    order = index_numbers(index, distinct)
    fingerprints, by_number = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    fingerprints[order], by_number[order] = _fingerprints(distinct), rows
    buffer = io.BytesIO()
    np.savez(buffer, keys=keys, known=known, offsets=np.append(0, np.cumsum(lengths)).astype("<u8"),
             dtype=np.array(dtype.str), fingerprints=fingerprints, rows=by_number, **index)
    with files.open_output_stream(f"{name}.idx") as f:
        f.write(buffer.getvalue())


def write_shards(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode the texts of ``docs`` and write them under ``folder``, in ascending ``doc_id`` order.

    Returns a row for each shard: ``shard``, ``path``, ``docs``, ``ids`` and ``start`` (ids in the
    shards before it). ``tokenizer`` is a byte-level BPE file that every worker can read. Null
    texts count as empty and have the end id alone. Rows with a null id come first and have no
    key; rows that share an id lie side by side. Each attempt of a task writes files of its own,
    and only those of the attempt that succeeded are listed.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder, files = word_encoder(tokenizer), None
        keys, known, lengths = [], [], []
        for batch in batches:
            if files is None:
                path = f"{folder}/shard-{task.partitionId():06d}-{task.taskAttemptId()}"
                files, name = _open(path)
                files.create_dir(os.path.dirname(name), recursive=True)
                payload = files.open_output_stream(f"{name}.ids")
            column = batch.column(0)
            known.append(~np.asarray(column.is_null()))
            keys.append(np.asarray(column.fill_null(0)).astype(np.int64))
            texts = [text or b"" for text in batch.column(1).cast(pa.binary()).to_pylist()]
            for part in blocks(texts):
                ids, n = encoder.encode(texts[part])
                payload.write(ids.tobytes())
                lengths.append(n)
        if files is not None:
            payload.close()
            counts = np.concatenate(lengths)
            _write_index(files, name, np.concatenate(keys), np.concatenate(known), counts, encoder.dtype)
            yield pa.RecordBatch.from_pydict({"shard": pa.array([task.partitionId()], pa.int32()), "path": [path],
                                              "docs": [len(counts)], "ids": [int(counts.sum())]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text")))
    shards = cut_lineage(ordered.mapInArrow(write, "shard int, path string, docs long, ids long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_shards(shards: DataFrame) -> DataFrame:
    """Each document of the shards that :func:`write_shards` lists, read from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as 32-bit numbers. Documents are looked up by key;
    rows without a key, and further rows with the same one, by their position. A key that the
    index doesn't find is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["path"])
                offsets, keys, known = (shard.index[k] for k in ("offsets", "keys", "known"))
                first = known.copy()
                first[1:] &= (keys[1:] != keys[:-1]) | ~known[:-1]
                places = np.arange(len(keys))
                places[first] = shard.places(keys[first])
                if (places < 0).any():
                    raise ValueError(f"the index of {row['path']} lacks keys of its documents")
                starts = offsets.astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(keys, mask=~known), "start": starts[places] + row["start"],
                    "n_tokens": np.diff(starts)[places], "ids_crc32": shard.checksums()[places]})

    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = shards.select("path", "start", "shard").repartition(tasks, "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token shards and return what the shards hold for each.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{work_dir(spark, 'token_shards')}/{uuid.uuid4().hex}"
    return read_shards(write_shards(spark.read.parquet(f"{base}/documents.parquet"), folder, path))
