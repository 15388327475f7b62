"""Texts to token ids and back, by a byte-level BPE in a local file of ranks.

The tiktoken library does the encoding. Long texts reach it in pieces, which are cut where a match of
the split pattern always ends: before a blank that follows a solid character. Decoding joins the bytes
of the tokens, so it also restores texts whose characters are spread over several tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
BATCH_BYTES = 8_000_000
BOUNDARY = re.compile(r"(?<=\S) ")


def load_encoding(ranks: str, pattern: str = SPLIT_PATTERN) -> Encoding:
    """The encoding of a rank file: a line for each token, its bytes in base64 and its rank.

    No match of ``pattern`` may reach from a solid character over a blank.
    """
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Encoding(os.path.basename(ranks), pat_str=pattern, mergeable_ranks=table, special_tokens={})


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of at least PIECE_CHARS characters that encode on their own."""
    start = 0
    while len(text) - start > PIECE_CHARS and (cut := BOUNDARY.search(text, start + PIECE_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: Encoding, text: str) -> np.ndarray:
    """The ids of one text; strings of special tokens are plain text."""
    return np.concatenate([np.array(encoding.encode_ordinary(piece), "<u4") for piece in pieces(text)])


def _with_binary(rows: DataFrame, keep: list[str], source: str, target: str, ranks: str, pattern: str,
                 convert: Callable[[Encoding, object], bytes]) -> DataFrame:
    """The columns ``keep`` and a binary column ``target``, made from each value of ``source``."""
    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks, pattern)
        for batch in batches:
            start, size, out = 0, 0, []
            for n, value in enumerate(batch.column(source), 1):
                out.append(convert(encoding, value.as_py()))
                size += len(out[-1])
                if size > BATCH_BYTES or n == len(batch):
                    part = batch.slice(start, n - start)
                    yield pa.RecordBatch.from_pydict({**{name: part.column(name) for name in keep},
                                                      target: pa.array(out, pa.binary())})
                    start, size, out = n, 0, []

    fields = [f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in keep]
    return rows.mapInArrow(converted, ", ".join([*fields, f"`{target}` binary"]))


def encode_texts(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` of each row, the ids as little-endian unsigned 32-bit numbers.

    ``ranks`` is a rank file that every worker can read. Null and empty texts have no ids. Doc ids are
    kept as they are, also where they are null or repeat.
    """
    return _with_binary(docs.select("doc_id", "text"), ["doc_id"], "text", "ids", ranks, pattern,
                        lambda encoding, text: encode(encoding, text or "").tobytes())


def decode_ids(encoded: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the tokens in ``ids`` stand for; none for null ids."""
    return _with_binary(encoded, ["doc_id", "ids"], "ids", "decoded", ranks, pattern,
                        lambda encoding, ids: encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()))


def document_round_trip(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """The number of tokens of every document, with digests of its ids and of the text decoded from them.

    ``ranks`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{base}/documents.parquet"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
