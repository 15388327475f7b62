import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from attrition.llm.token_shards import (Shard, WordEncoder, build_index, index_numbers, read_shards, word_encoder,
                                         write_shards)

ODD = ["", None, " ", "a  b", "a \n b\n\nc\td ", "x y   z  w", "it's, don't! 'tis", "\n", "a\nb", "end  ", "  start",
       "see <|endoftext|> and x<|endoftext|>. y", "é ñ, “q” ß.", "1,234.5 a.b", "!", "a\x1c b\x85 c", "word\n  next"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_encode_as_whole_texts(path, spark, sf_small):
    texts = [t or "" for t in ODD] + [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    tokenizer, encoder = Tokenizer.from_file(path), WordEncoder(path)
    for _ in range(2):
        ids, counts = encoder.encode([t.encode() for t in texts])
        for text, got in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
            assert got.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0], repr(text[:60])


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    keys = np.unique(keys)
    index = build_index(keys)
    assert sorted(index_numbers(index, keys)) == list(range(len(keys)))
    assert index["bits"].nbytes * 8 < 5 * len(keys)


def test_shards_round_trip(path, spark, make_docs, tmp_path):
    docs = make_docs([(3 * i, t) for i, t in enumerate(ODD)] + [(None, "no key"), (6, "again"), (-5, "first")])
    shards = write_shards(docs, str(tmp_path / "shards"), path).orderBy("shard").collect()
    tokenizer = Tokenizer.from_file(path)
    want = {}
    for r in docs.collect():
        want.setdefault(r.doc_id, []).append([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0])
    opened = [Shard(s.path) for s in shards]
    for key, texts in want.items():
        hits = [ids.tolist() for shard in opened if key is not None and (ids := shard.get(key)) is not None]
        assert key is None or hits and all(ids in texts for ids in hits)
    assert all(shard.get(10**6 + 1) is None for shard in opened)
    rows = read_shards(write_shards(docs, str(tmp_path / "again"), path)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda k: (k is not None, k or 0))
    start = 0
    for r in rows:
        assert r.start == start and r.ids_crc32 in [zlib.crc32(np.array(x, "<u4").tobytes()) for x in want[r.doc_id]]
        start += r.n_tokens
    assert read_shards(write_shards(docs.limit(0), str(tmp_path / "none"), path)).count() == 0


def test_documents_are_read_through_the_index(path, spark, make_docs, tmp_path):
    shards = write_shards(make_docs([(n, "word " * (n + 1)) for n in range(40)]), str(tmp_path / "shards"), path)
    right = {r.doc_id: tuple(r) for r in read_shards(shards).collect()}
    for shard in shards.collect():
        name = shard.path.removeprefix("file:") + ".idx"
        index = dict(np.load(name))
        index["rows"] = index["rows"][::-1]
        with open(name, "wb") as f:
            np.savez(f, **index)
    wrong = {r.doc_id: tuple(r) for r in read_shards(shards).collect()}
    assert wrong.keys() == right.keys() and wrong != right


def test_large_pieces_hold_whole_documents(path, spark, make_docs, tmp_path, monkeypatch):
    monkeypatch.setattr("attrition.llm.token_shards.PIECE_IDS", 7)
    shards = write_shards(make_docs([(n, "word " * (n * 5 % 13)) for n in range(30)]), str(tmp_path / "shards"), path)
    for shard in map(Shard, [r.path for r in shards.collect()]):
        want = [zlib.crc32(shard.document(i).astype("<u4").tobytes()) for i in range(len(shard.index["keys"]))]
        assert shard.checksums().tolist() == want


def test_workers_keep_their_words(path, spark, make_docs, tmp_path):
    docs = make_docs([(n, f"word{n} again") for n in range(40)])
    write_shards(docs, str(tmp_path / "shards"), path).collect()

    def loaded(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"encoders": [word_encoder.cache_info().currsize]})

    later = spark.range(0, 8, 1, 4).mapInArrow(loaded, "encoders long").collect()
    assert any(r.encoders for r in later)
