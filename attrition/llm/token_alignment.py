"""Which tokens of two tokenizers cover the same bytes of a text, and how often over a corpus.

Both tokenizers see a blank and the text: a byte-level BPE (A) and a SentencePiece BPE (B). Their
tokens are compared by the byte offsets where they end. Two offsets that agree close a group, the
least stretch of text that both tokenizers cut at both sides.

Most groups have one token a side, and such groups come in runs. Along a run the n-th next ends of
both sides agree, so :func:`match_ends` leaps: it compares 1, 2, 4, ... ends at once, halves the
last leap where it failed, and walks end by end only through the group that stopped it.

Words repeat, so each distinct word is encoded once a worker. Texts are cut before single blanks
between two solid characters, where both tokenizers always cut.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from attrition.llm.hashing import blocks
from attrition.session import stored

CACHE_WORDS = 500_000
CACHE_CHARS = 20_000_000
"""What a worker keeps of encoded words, at most; beyond it starts afresh."""
PART_BYTES = 8_000_000
"""Documents of about so many bytes look up their pair counts together."""
ALIGNED = ("part long, doc_id long, n_a long, n_b long, n_groups long, groups string, "
           "links array<long>, times array<int>")

SPACING = re.compile(r"\s\s|^\s|\s$")
CUT = re.compile(r"(?<=\S)(?= \S)")


def match_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two ascending lists of token ends that close with the same end.

    Returns the token numbers of all overlapping pairs, A's and B's, and for each side which
    tokens are the last of their group.
    """
    raw_a, raw_b = a.astype("<i8").tobytes(), b.astype("<i8").tobytes()
    ends_a, ends_b = a.tolist(), b.tolist()
    n, m, i, j = len(ends_a), len(ends_b), 0, 0
    runs_a, runs_b, sizes = [], [], []
    odd_a, odd_b, last_a, last_b = [], [], [], []
    link_a, link_b = odd_a.append, odd_b.append
    while i < n:
        if ends_a[i] == ends_b[j]:
            start, leap = i, 1
            while i + leap <= n and j + leap <= m and raw_a[8 * i:8 * (i + leap)] == raw_b[8 * j:8 * (j + leap)]:
                i, j, leap = i + leap, j + leap, 2 * leap
            while leap > 1:
                leap //= 2
                if i + leap <= n and j + leap <= m and raw_a[8 * i:8 * (i + leap)] == raw_b[8 * j:8 * (j + leap)]:
                    i, j = i + leap, j + leap
            runs_a.append(start)
            runs_b.append(j - i + start)
            sizes.append(i - start)
            if i == n:
                break
        x, y = ends_a[i], ends_b[j]
        while x != y:
            link_a(i)
            link_b(j)
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
        link_a(i)
        link_b(j)
        last_a.append(i)
        last_b.append(j)
        i, j = i + 1, j + 1
    sizes = np.array(sizes, np.int64)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    run_a, run_b = (np.repeat(np.array(starts, np.int64), sizes) + within for starts in (runs_a, runs_b))
    closes_a, closes_b = np.zeros(n, bool), np.zeros(m, bool)
    closes_a[run_a] = closes_b[run_b] = True
    closes_a[last_a] = closes_b[last_b] = True
    return np.append(run_a, odd_a).astype(np.int64), np.append(run_b, odd_b).astype(np.int64), closes_a, closes_b


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Side:
    """One tokenizer's ids of all known words, end to end."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = token_bytes
        self.widths = np.array([len(b) for b in token_bytes], np.int64)
        self.forget()

    def forget(self) -> None:
        self._ids, self._starts, self.lengths = (np.zeros(n, np.int64) for n in (0, 1, 1))

    def renders(self, words: list[list[int]], wholes: list[bytes]) -> np.ndarray:
        """Which words their tokens give byte for byte."""
        render = self.token_bytes.__getitem__
        return np.fromiter((b"".join(map(render, ids)) == whole for ids, whole in zip(words, wholes)), bool, len(words))

    def learn(self, words: list[list[int]]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self._ids = np.append(self._ids, np.fromiter(chain.from_iterable(words), np.int64))

    def ids(self, slots: np.ndarray) -> np.ndarray:
        lengths = self.lengths[slots]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return self._ids[np.repeat(self._starts[slots], lengths) + within]


class TokenizerPair:
    """Both tokenizers, with a memory of the words they have encoded."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a, self._b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self._a.encode_special_tokens = True
        special = {token.content for token in self._a.get_added_tokens_decoder().values()}
        letters, vocabulary = _byte_letters(), self._a.get_vocab()
        entries = [b""] * (max(vocabulary.values()) + 1)
        for entry, number in vocabulary.items():
            entries[number] = entry.encode() if entry in special else bytes(map(letters.__getitem__, entry))
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{pieces} has pieces that reach over a blank")
        self.a = _Side(entries)
        self.b = _Side([bytes([int(name[1:-1], 16)]) if self._b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)])
        self._print = [f"{i}{mark}" for side in (self.a, self.b) for i in range(len(side.widths))
                       for mark in (",|" if side is self.a else ",;")]
        self._slots: dict[str, int] = {}
        self._chars = 0

    def _learn(self, words: list[str]) -> None:
        wholes = [(" " + word).encode() for word in words]
        ids = ([e.ids for e in self._a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)],
               self._b.encode(words, num_threads=1))
        exact = np.logical_and(*(side.renders(of_side, wholes) for side, of_side in zip((self.a, self.b), ids)))
        slots = np.where(exact, len(self.a.lengths) + np.cumsum(exact) - 1, 0)
        self._slots.update(zip(words, slots.tolist()))
        for side, of_side in zip((self.a, self.b), ids):
            side.learn(of_side if exact.all() else list(compress(of_side, exact)))
        self._chars += sum(map(len, words))

    def _slots_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The slots of all words, and how many each text has; slot 0 is a word that one tokenizer alters."""
        words = [(text.split(" ") if not SPACING.search(text) else [w[1:] for w in CUT.split(" " + text)])
                 if text else [] for text in texts]
        if len(self._slots) > CACHE_WORDS or self._chars > CACHE_CHARS:
            self._slots, self._chars = {}, 0
            self.a.forget()
            self.b.forget()
        if new := list(dict.fromkeys(filterfalse(self._slots.__contains__, chain.from_iterable(words)))):
            self._learn(new)
        counts = np.array([len(w) for w in words], np.int64)
        return np.fromiter(map(self._slots.__getitem__, chain.from_iterable(words)), np.int64, counts.sum()), counts

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """The columns n_a to times of :func:`align_documents` for some texts."""
        slots, counts = self._slots_of(texts)
        text_of = np.repeat(np.arange(len(texts)), counts)
        altered = np.bincount(text_of[slots == 0], minlength=len(texts)) > 0
        slots, text_of = slots[~altered[text_of]], text_of[~altered[text_of]]
        n_a, n_b = (np.bincount(text_of, side.lengths[slots], len(texts)).astype(np.int64) for side in (self.a, self.b))
        ids_a, ids_b = self.a.ids(slots), self.b.ids(slots)
        links_a, links_b, last_a, last_b = match_ends(np.cumsum(self.a.widths[ids_a]), np.cumsum(self.b.widths[ids_b]))

        # A group is written as its A tokens and then its B tokens.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.append(0, np.flatnonzero(last_b) + 1)[group_a]] = 2 * ids_a + last_a
        order[np.arange(len(ids_b)) + (np.flatnonzero(last_a) + 1)[group_b]] = 2 * (len(self.a.widths) + ids_b) + last_b
        printed = list(map(self._print.__getitem__, order.tolist()))
        stops = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(printed[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]

        text_a = np.repeat(np.arange(len(texts)), n_a)
        span_a, span_b = len(self.a.widths), len(self.b.widths)
        keys = np.sort((text_a[links_a] * span_a + ids_a[links_a]) * span_b + ids_b[links_b])
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        pairs, owner = keys[first] % (span_a * span_b), keys[first] // (span_a * span_b)
        offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b),
            "n_groups": pa.array(np.bincount(text_a[last_a], minlength=len(texts)), pa.int64()),
            "groups": pa.array(groups, pa.string()),
            "links": pa.ListArray.from_arrays(offsets, pa.array(pairs // span_b << 32 | pairs % span_b)),
            "times": pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.append(first, len(keys))), pa.int32())),
        }


@lru_cache(maxsize=1)
def _worker_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """The tokenizers of this worker, which keep their words from task to task."""
    return TokenizerPair(byte_level, pieces)


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The tokens of each document in both tokenizers, grouped where they cover the same bytes.

    ``byte_level`` is a byte-level BPE file of the tokenizers library, ``pieces`` a SentencePiece BPE
    model without normalisation; every worker can read both. Returns a row for each row of ``docs``:
    ``doc_id``, ``n_a``, ``n_b`` and ``n_groups``; ``groups``, as in ``a1,a2|b1;a3|b2,b3``; ``links``,
    the distinct pairs of overlapping tokens with A's id in the upper 32 bits, and ``times``, how often
    the document has each. ``part`` names some documents that lie together.

    Null and empty texts have no tokens, and neither have texts that a tokenizer doesn't render byte
    for byte. Strings of special tokens are plain text. Ids may be null or repeat.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, done = _worker_pair(byte_level, pieces), 0
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for block in blocks(texts):
                part = TaskContext.get().partitionId() << 32 | done // PART_BYTES
                yield pa.RecordBatch.from_pydict({"part": pa.repeat(part, block.stop - block.start),
                                                  "doc_id": batch.column(0)[block], **pair.align(texts[block])})
                done += sum(map(len, texts[block]))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(aligned, ALIGNED)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """How common the links of each document are over all of them.

    ``aligned`` has the columns of :func:`align_documents` but for ``groups``, and must not change when
    it is read again. A pair counts once for each document that has it. Adds ``n_links``; ``n_best``,
    the links whose pair is the most common one of its A token, or ties with it; and ``count_sum``, the
    counts of all links added up.

    Counts reach the documents part by part, so neither a common pair nor the number of distinct pairs
    has to fit one task.
    """
    held = aligned.select("part", F.explode("links").alias("link")).groupBy("part", "link").agg(
        F.count(F.lit(1)).alias("docs"))
    totals = held.groupBy("link").agg(F.sum("docs").alias("count"))
    of_token = Window.partitionBy(F.shiftright("link", 32))
    totals = totals.withColumn("best", F.col("count") == F.max("count").over(of_token))
    counts = held.select(F.col("part").alias("of_part"), "link").join(totals, "link")
    keep = [c for c in aligned.columns if c not in ("links", "times")]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in keep)

    def weighed(docs: pa.Table, known: pa.Table) -> pa.Table:
        docs, known = docs.combine_chunks(), known.sort_by("link")
        links, times = (docs[c].combine_chunks() for c in ("links", "times"))
        at = np.searchsorted(known["link"].to_numpy(), links.flatten().to_numpy())
        times, owner = times.flatten().to_numpy().astype(np.int64), links.value_parent_indices().to_numpy()
        out = docs.select(keep)
        for name, values in (("n_links", times), ("n_best", times * known["best"].to_numpy()[at]),
                             ("count_sum", times * known["count"].to_numpy()[at])):
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, owner, values)
            out = out.append_column(name, pa.array(sums))
        return out

    return aligned.groupBy("part").cogroup(counts.groupBy("of_part")).applyInArrow(
        weighed, f"{schema}, n_links long, n_best long, count_sum long")


def document_alignment(spark: SparkSession, base: str, byte_level: str | None = None,
                       pieces: str | None = None) -> DataFrame:
    """All documents aligned between two tokenizers, with a digest of their groups.

    The tokenizers default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    byte_level = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_documents(spark.read.parquet(f"{base}/documents.parquet"), byte_level, pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return weigh_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"))).drop("part")
