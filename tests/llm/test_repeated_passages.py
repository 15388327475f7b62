import hashlib

import pyarrow as pa

from attrition.llm.repeated_passages import _compared, remove_repeats


def plain(rows):
    seen, out = set(), []
    by_id = {}
    for doc, text in rows:
        by_id.setdefault(doc, []).append((text or "").encode())
    for doc in sorted(by_id, key=lambda d: (d is None, d or 0)):
        for text in by_id[doc]:
            gone = bytearray(len(text))
            for i in range(len(text) - 49):
                if text[i:i + 50] in seen:
                    gone[i:i + 50] = b"\1" * 50
            kept = bytes(b for b, g in zip(text, gone) if not g)
            spans = len([run for run in bytes(gone).split(b"\0") if run])
            out.append((str(doc), len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        for text in by_id[doc]:
            seen.update(text[i:i + 50] for i in range(len(text) - 49))
    return sorted(out)


def test_same_as_comparing_all_strings(spark, sf_small, make_docs):
    passage = "é a passage of exactly so many bytes, told again an"
    odd = [(-3, None), (900, ""), (901, "x" * 49), (902, "x" * 50), (903, "x" * 120), (904, "y" + "x" * 50 + "y"),
           (905, f"one {passage} two"), (906, f"{passage}"), (906, f"three {passage}"), (907, f"{passage[1:]}{passage}"),
           (None, f"four {passage} five"), (None, "a text that only the rows without an id share, twice over and more"),
           (None, "a text that only the rows without an id share, twice over and more")]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").union(make_docs(odd))
    got = remove_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == plain(
        [(r.doc_id, r.text) for r in docs.collect()])
    assert remove_repeats(docs.limit(0)).count() == 0


def test_runs_compared_in_one_pass_however_they_are_cut():
    rows = [(1, 5, 3), (2, 7, 1), (2, 7, 4), (2, 7, 4), (2, 8, 2), (2, 9, 2), (2, 9, 6), (3, 7, 9), (4, 1, 1), (4, 1, 2), (5, 1, 1), (5, 2, 1)]
    expected = {(4, 7, True), (6, 9, True), (2, 1, True), (1, 7, False), (2, 8, False), (2, 9, False), (1, 1, False), (1, 2, False)}
    for size in (1, 2, 3, 5, len(rows)):
        batches = [pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows[i:i + size])], names=["stand_in", "run", "place"])
                   for i in range(0, len(rows), size)]
        got = [tuple(row.values()) for batch in _compared(iter(batches)) for row in batch.to_pylist()]
        assert set(got) == expected and len(got) == len(expected) + 1
    assert not list(_compared(iter([])))
