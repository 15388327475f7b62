import math

from pyspark.sql import functions as F

from attrition.llm import vector_search


def plain(rows, k=5):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (i, q) in enumerate(good):
        if i % 50 == 0:
            hits = sorted((-sum(a * b for a, b in zip(q, v)), j) for m, (j, v) in enumerate(good) if m != n and len(v) == len(q))
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(hits[:k], 1)]
    return sorted(out)


def test_same_as_all_pairs(spark, sf_small, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_search, "CHUNK_ROWS", 150)
    rows = [(r.vec_id, list(r.embedding)) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()]
    nan, inf = float("nan"), float("inf")
    rows += [(None, rows[0][1]), (5, None), (50, [nan] * 64), (7, [inf] * 64), (8, [None] * 64), (9, []), (100, [1.0, 2.0]),
             (101, [3.0, -2.0]), (100, rows[100][1]), (100, rows[3][1]), rows[4], (-50, rows[5][1]), (150, [0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(table, F.col("vec_id") % 50 == 0).count() == 0
