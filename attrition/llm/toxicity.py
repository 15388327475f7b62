"""Toxic documents, found by which dictionary compresses their text better.

Two zstandard dictionaries are trained on labelled texts: one on ordinary texts, one on toxic
texts without the words that ordinary texts use as well. A window of words that shrinks more when
the second stands in front of the first speaks for toxicity. How strongly each difference in
length speaks is calibrated on labelled texts that the dictionaries were not trained on, as the
log ratio of its frequency in toxic and in ordinary windows; a document's score is the
probability that the sum over all its windows gives.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

FIT_ORDINARY, FIT_TOXIC = 4000, 2000
"""Bounds of the labelled sample that the model is fitted on: documents of either label."""

WORD = re.compile(r"[^\W\d_]+")
WINDOW_WORDS = 8
BEGINNING = 6
"""Letters at the start of a word that stand for it; shorter words stand for themselves."""
FOLDS = 4
LEVEL = 9
DICTIONARY_BYTES = 32_768
LEAST, MOST = -3, 8
"""Differences in length beyond these count as these."""


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _first_of_alike(texts: Iterable[list[str]]) -> list[list[str]]:
    """The texts without near copies of earlier ones, which share the least hash of their shingles."""
    kept, seen = [], set()
    for words in texts:
        shingles = [" ".join(words[i:i + 3]).encode() for i in range(max(1, len(words) - 2))]
        least = {(seed, min(zlib.crc32(s, seed) for s in shingles)) for seed in (1, 2)}
        if not least & seen:
            kept.append(words)
        seen |= least
    return kept


def _beginning(word: str) -> str:
    """What a word has in common with its inflected forms."""
    return word[:BEGINNING] if len(word) >= BEGINNING else f"{word} "


def telling_words(toxic: list[list[str]], ordinary: list[list[str]]) -> list[list[str]]:
    """The toxic texts, reduced to words whose beginning is common there and rare elsewhere.

    The beginning is in at least 2 percent of the toxic texts, at least three, and 30 times as frequent
    among their words as among those of ordinary texts. Words count rather than texts, so beginnings that
    only toxic texts repeat tell in languages with few labels.
    """
    among, elsewhere = (Counter(_beginning(word) for words in texts for word in words) for texts in (toxic, ordinary))
    texts_with = Counter(start for words in toxic for start in set(map(_beginning, words)))
    n_toxic, n_ordinary = (sum(map(len, texts)) for texts in (toxic, ordinary))
    marks = {start for start, n in texts_with.items() if n >= max(3, 0.02 * len(toxic))
             and among[start] * n_ordinary >= 30 * elsewhere[start] * n_toxic}
    reduced = ([word for word in words if _beginning(word) in marks] for words in toxic)
    return [words for words in reduced if words]


def _dictionary(texts: list[list[str]], segment: int, run: int) -> bytes:
    """A dictionary of segments with frequent runs of bytes, or the texts where they are too few."""
    samples = [f" {' '.join(words)} ".encode() for words in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=segment, d=run).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass
class ToxicityModel:
    """Both dictionaries, the evidence of each length difference, and the log odds without any."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray
    prior: float

    def __getstate__(self) -> dict:
        return {name: self.__dict__[name] for name in ("ordinary", "toxic", "evidence", "prior")}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.toxic):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                                write_dict_id=False, write_checksum=False))
        return out

    def differences(self, words: list[str]) -> np.ndarray:
        """How many windows have each length difference, from LEAST to MOST."""
        plain, toxic = (c.compress for c in self._compressors)
        windows = (f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode() for i in range(0, len(words), WINDOW_WORDS))
        found = np.fromiter((len(plain(w)) - len(toxic(w)) for w in windows), np.int64)
        return np.bincount(np.clip(found, LEAST, MOST) - LEAST, minlength=MOST - LEAST + 1)

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic; the share of toxic texts, if it has no words."""
        odds = self.prior + float(self.differences(_words(text)) @ self.evidence)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def _train(toxic: list[list[str]], ordinary: list[list[str]], prior: float) -> ToxicityModel:
    """Both dictionaries, still without evidence."""
    base = _dictionary(ordinary, segment=200, run=8) or b" "
    front = _dictionary(telling_words(toxic, ordinary), segment=50, run=6)
    return ToxicityModel(base, front + base, np.zeros(MOST - LEAST + 1), prior)


def fit(toxic_texts: Iterable[str | None], ordinary_texts: Iterable[str | None]) -> ToxicityModel:
    """A model of labelled texts. Without toxic or without ordinary texts, all scores are near 0 or 1.

    The evidence comes from FOLDS trials, each with dictionaries of the other folds' texts.
    """
    toxic, ordinary = [[_words(text) for text in texts] for texts in (toxic_texts, ordinary_texts)]
    prior = math.log((len(toxic) + 0.5) / (len(ordinary) + 0.5))
    toxic, ordinary = _first_of_alike(toxic), _first_of_alike(ordinary)
    counts = np.full((2, MOST - LEAST + 1), 0.5)
    for fold in range(FOLDS):
        trial = _train(*([words for i, words in enumerate(texts) if i % FOLDS != fold] for texts in (toxic, ordinary)), prior)
        # No more texts are compressed here than settle a dozen frequencies.
        for count, texts in zip(counts, (toxic, ordinary)):
            for words in texts[fold:FIT_TOXIC:FOLDS]:
                count += trial.differences(words)
    model = _train(toxic, ordinary, prior)
    share = counts / counts.sum(axis=1, keepdims=True)
    model.evidence = np.log(share[0] / share[1])
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Fit on the texts of labelled documents: a sample bounded by the FIT_ constants.

    ``labels`` has doc_id and toxic (0 or 1; others are left out), ``usable`` limits its rows.
    """
    known = labels if usable is None else labels.where(usable)
    samples = []
    for toxic, most in ((1, FIT_TOXIC), (0, FIT_ORDINARY)):
        ids = known.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = docs.select("doc_id", "text").join(ids, "doc_id").select(
            F.lit(toxic).alias("toxic"), F.xxhash64("doc_id", "text").alias("order"), "text")
        samples.append(rows.orderBy("order").limit(most))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["order"])
        model = fit(*([row["text"] for row in rows if row["toxic"] == toxic] for toxic in (1, 0)))
        yield pa.RecordBatch.from_pylist([model.__getstate__() | {"evidence": model.evidence.tolist()}])

    # The sample meets in one task; only the model comes back.
    found = samples[0].unionByName(samples[1]).coalesce(1).mapInArrow(
        fitted, "ordinary binary, toxic binary, evidence array<double>, prior double").collect()
    if not found:
        return fit([], [])
    model = found[0]
    return ToxicityModel(bytes(model.ordinary), bytes(model.toxic), np.array(model.evidence), model.prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text in ``column``, which replaces one of that name."""
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(text.as_py()) for text in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, column])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(column, DoubleType())]))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learnt without the fifth of the labels that is held out."""
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_on_labels(docs, labels, ~held_out)
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
