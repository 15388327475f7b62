import os

import numpy as np
import pytest

from attrition.llm import bpe_text
from attrition.llm.bpe_text import decode_ids, encode_texts, load_encoding

ODD = [None, "", " ", "a  b \n\n c\t", "it's <|endoftext|> x", "é 日本語 🙂🏽 é", "a\x1c b\x85 c 　 d", "x " * 3000, "  y  z" * 500, "w" * 5000,
       "no. cut, here! 12 345\n next\r\n line "]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_round_trip_and_same_as_whole_texts(spark, make_docs, sf_small, ranks, monkeypatch):
    monkeypatch.setattr(bpe_text, "PIECE_CHARS", 50)
    monkeypatch.setattr(bpe_text, "BATCH_BYTES", 10_000)
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    rows = decode_ids(encode_texts(make_docs(list(enumerate(texts))), ranks), ranks).collect()
    encoding = load_encoding(ranks)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert bytes(row.decoded) == text.encode()
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(text), repr(text[:60])


def test_keys_stay_as_they_are(spark, make_docs, ranks):
    rows = encode_texts(make_docs([(1, "a"), (1, "b"), (None, "c")]), ranks).collect()
    assert sorted((r.doc_id or 0, len(r.ids)) for r in rows) == [(0, 4), (1, 4), (1, 4)]
    assert decode_ids(encode_texts(make_docs([]), ranks), ranks).count() == 0
    null_ids = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert bytes(decode_ids(null_ids, ranks).first().decoded) == b""
