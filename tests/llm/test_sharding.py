from collections import Counter

from attrition.llm.sharding import assign_shards, fill_table


def test_table_is_full_even_and_steady():
    names = [f"s{i}" for i in range(10)]
    table = fill_table(names, 9973)
    sizes = Counter(table)
    assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    grown = fill_table([*names, "s10"], 9973)
    moved = sum(a != b for a, b in zip(table, grown))
    assert moved < 0.2 * 9973


def test_weights_give_shares():
    sizes = Counter(fill_table({"a": 3, "b": 1}, 9973))
    assert abs(sizes[0] / sizes[1] - 3) < 0.01


def test_rows_are_placed_by_key(spark, make_docs):
    docs = make_docs([(i, f"t{i}") for i in range(500)] + [(7, "again"), (None, "x"), (None, "y"), (None, None)])
    placed = assign_shards(docs.selectExpr("*", "'old' AS shard"), ["a", "b", "c"]).collect()
    assert len(placed) == 504 and {r.shard for r in placed} == {"a", "b", "c"}
    assert len({r.shard for r in placed if r.doc_id == 7}) == 1
    assert assign_shards(docs.limit(0), ["a"]).count() == 0
