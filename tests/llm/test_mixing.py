import re
from collections import defaultdict

from attrition.llm.mixing import copy_documents, mix_sources


def expected_targets(sizes, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    left = sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def test_mix_meets_targets(spark, sf_small, make_docs):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").union(
        make_docs([(900 + i, "w " * (i % 40), None) for i in range(120)] + [(1200, None, "solo"), (5, "tiny one", "zz")]))
    rows = mix_sources(docs).collect()
    texts = {(r.doc_id, r.source): r.text for r in docs.collect()}
    assert len(rows) == docs.count()
    sizes, taken, target, most = defaultdict(int), defaultdict(int), {}, {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id, r.source] or ""))
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        most[r.source] = max(most.get(r.source, 0), r["size"])
    assert all(r.source_size == sizes[r.source] for r in rows)
    want = expected_targets(sizes)
    for source in sizes:
        assert abs(target[source] - want[source]) <= 1e-6 * max(1, want[source])
        assert abs(taken[source] - target[source]) <= max(1, min(0.04 * target[source], most[source] / 2)), source
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_hot_sizes_are_split_evenly(make_docs):
    docs = make_docs([(i, "a b c", "x") for i in range(900)] + [(1000 + i, "a b c", "y") for i in range(3000)])
    taken = defaultdict(int)
    for r in mix_sources(docs).collect():
        taken[r.source] += r.taken
    assert abs(taken["x"] - 8100) <= 6 and abs(taken["y"] - 3600) <= 60


def test_source_that_gives_little(spark):
    docs = spark.range(21_000).selectExpr(
        "id AS doc_id", "if(id < 20000, 'a b c', repeat('w ', 60)) AS text",
        "if(id < 20000, 'b', concat('c', lpad(id, 6, '0'))) AS source")
    docs = docs.union(spark.createDataFrame([(-1, "w " * 60, "a"), (-2, "w " * 60, "a2")], docs.schema))
    target, taken = mix_sources(docs).where("source = 'b'").selectExpr("max(target)", "sum(taken)").first()
    assert 30 < target < 300 and abs(taken - target) <= 3


def test_empty_and_wordless(make_docs):
    assert mix_sources(make_docs([(1, "a")]).limit(0)).count() == 0
    assert [r.taken for r in mix_sources(make_docs([(1, None), (2, " ")])).collect()] == [0, 0]


def test_documents_are_copied_as_planned(make_docs):
    docs = make_docs([(i, "a b c d " * (i % 7 + 1), "x" if i % 3 else "y") for i in range(90)] + [(4, "a b c d " * 5, "x"), (200, None)])
    docs = docs.selectExpr("*", "'mine' AS size", "1 AS row_key")
    planned = sum(r.copies for r in mix_sources(docs).collect())
    copied = copy_documents(docs)
    assert copied.columns == docs.columns and copied.count() == planned
