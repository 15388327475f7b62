import random

from attrition.llm.contamination import contained_items, without_items
from test_near_duplicates import shingles


def plain(docs, items, width=5):
    found = set()
    for doc, text in docs:
        by_width = {k: shingles(text, k) for k in range(1, width + 1)}
        for item, wanted in items:
            want = shingles(wanted, width)
            have = by_width[min(map(len, want), default=width)]
            if want and 100 * len(want & have) >= 80 * len(want):
                found.add((doc, item))
    return found


def test_same_as_looking_for_every_item(spark, sf_mid, make_docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    items = [(n, " ".join(rng.choices(words, k=k))) for n, k in enumerate([3, 5, 6, 12, 13, 20, 45, 90, 400])]
    items += [(20, None), (21, ""), (22, "only four words here"), (3, "a second text with the id of another item")]
    items += [(100 + r.item_id, r.text) for r in spark.read.parquet(f"{sf_mid}/benchmark.parquet").collect()]
    odd = [(5000, None), (5001, ""), (5002, "w1")]
    for n, (_, text) in enumerate(items[:9]):
        filler = rng.choices(words, k=5000)
        odd += [(5010 + n, " ".join([*filler[:rng.randrange(5000)], text.upper(), *filler])), (5030 + n, text)]
    half = items[6][1].split()
    odd += [(5100, " ".join(half[:20])), (5101, " ".join([*half[:40], "x"])), (5101, "the same id, clean"), (None, items[7][1])]
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").union(make_docs(odd))
    table = spark.createDataFrame(items, "item_id long, text string")
    want = plain([(r.doc_id, r.text) for r in docs.collect()], items)
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, table).collect()} == want
    left = without_items(docs, table)
    assert left.columns == docs.columns
    hit = {doc for doc, _ in plain([(r.doc_id, r.text) for r in docs.collect()], [i for i in items if len((i[1] or "").split()) >= 5])}
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(
        [str(r.doc_id) for r in docs.collect() if r.doc_id not in hit] + ["5101"])


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = make_docs([(1, "some words that no item holds at all")])
    assert contained_items(docs, items).count() == 0 and without_items(docs, items).count() == 1
    assert contained_items(docs.limit(0), items).count() == 0


def test_every_very_short_item_is_found(spark, make_docs):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    items = [(n, " ".join(rng.choices(words, k=5 + n % 8))) for n in range(400)]
    docs = make_docs([(n, " ".join([*rng.choices(words, k=40), text, *rng.choices(words, k=40)])) for n, text in items])
    found = contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, n) for n, _ in items}


def test_short_answers_are_found_but_remove_nothing(spark, make_docs):
    items = spark.createDataFrame([(1, "New York City"), (2, "yes"), (3, " "), (4, None)], "item_id long, text string")
    docs = make_docs([(1, "in new york  city today"), (2, "new york, city"), (3, "Yes"), (4, "new york"), (5, ""), (6, None)])
    found = contained_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(1, 1, 1.0), (3, 2, 1.0)]
    assert without_items(docs, items).count() == 6
