import random
import re
from itertools import combinations

from attrition.llm import near_duplicates as module
from attrition.llm.near_duplicates import components, near_duplicates, without_near_duplicates

LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain(rows, width):
    sets = [shingles(t, width) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
            root[find(j)] = find(i)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((str(doc), len(sets[i]), str(least.get(find(i)))) for i, (doc, _) in enumerate(rows))


def odd_rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [rng.choice(vocabulary) for _ in range(60)]
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one TWO"), (1005, "one two three"),
            (1006, "É x y z"), (1007, "é x y z"), (None, "one two"), (1003, "another text with this id")]
    for i in range(150):
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(60)] = rng.choice(vocabulary)
        rows.append((2000 + i, " ".join(words)))
    return rows


def test_same_as_all_pairs(spark, sf_small, make_docs):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").union(make_docs(odd_rows()))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = near_duplicates(docs, width=4).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == plain(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def filled_templates(n):
    """Made-up letters of one template, similarity about 0.7; every tenth has a near copy."""
    rng = random.Random(5)
    template = [f"t{i}" for i in range(100)]
    rows = []
    for i in range(n):
        words = template + [f"own{i}x{j}" for j in range(20)]
        rows.append((2 * i, " ".join(words)))
        if i % 10 == 0:
            words[rng.randrange(100)] = "changed"
            rows.append((2 * i + 1, " ".join(words)))
    return rows


def test_crowded_lists_lose_no_link(spark, sf_small, make_docs, monkeypatch):
    monkeypatch.setattr(module, "CROWD", 2)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").union(make_docs(odd_rows() + filled_templates(60)))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = near_duplicates(docs, width=4).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == plain(rows, 4)


def test_templates_meet_in_few_pairs(make_docs, monkeypatch):
    met = []
    by_shingles = module._by_shingles

    def counted(*args):
        pairs = by_shingles(*args)
        met.append(pairs.count())
        return pairs
    monkeypatch.setattr(module, "_by_shingles", counted)
    rows = filled_templates(400)
    groups = {r.doc_id: r.component_id for r in near_duplicates(make_docs(rows), width=4).collect()}
    assert groups == {doc: doc - doc % 2 for doc, _ in rows}
    assert met and met[0] <= len(rows)


def test_one_of_each_group_stays(make_docs):
    docs = make_docs([(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "A b c d e f g"), (3, None), (4, ""), (None, "x y"), (5, "x y")])
    kept = without_near_duplicates(docs.selectExpr("*", "1 AS row_key", "1 AS component"))
    assert kept.columns[-2:] == ["row_key", "component"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 300)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == dict.fromkeys(range(101), 0) | {200: 200, 300: 200}


def test_components_are_stored_in_few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        found = components(spark.createDataFrame([(i, i + 1) for i in range(0, 400, 2)], "a long, b long"))
        assert found.rdd.getNumPartitions() <= 8
        assert {r.node: r.component for r in found.collect()} == {i: i - i % 2 for i in range(400)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
