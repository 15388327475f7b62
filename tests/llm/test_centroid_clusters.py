import hashlib
import math

from attrition.llm import centroid_clusters
from attrition.llm.centroid_clusters import cluster


def plain(rows, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in start[:k]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        nearest = [n for _, n in assign()]
        for n in set(nearest):
            members = [v for (_, v), m in zip(kept, nearest) if m == n]
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return sorted(((i, n, d) for (i, _), (d, n) in zip(kept, assign())), key=str), centroids


def test_same_as_plain_rounds(spark, sf_small, monkeypatch):
    monkeypatch.setattr(centroid_clusters, "CHUNK_ROWS", 60)
    rows = [(r.vec_id, list(r.embedding)) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").limit(300).collect()]
    nan, inf = float("nan"), float("inf")
    rows += [(None, rows[0][1]), (5, None), (50, [nan] * 64), (7, [inf] * 64), (8, [None] * 64), (9, []), (10, [1.0, 2.0]),
             (100, rows[3][1]), rows[4], (-50, rows[5][1])] + [(900 + n, rows[6][1]) for n in range(150)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    want, final = plain(rows, 7, 3)
    found, centroids = cluster(table, k=7)
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert centroids.tolist() == final


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (2, [0.5] * 64)], "vec_id long, embedding array<float>")
    found, centroids = cluster(table)
    assert [r.cluster for r in found.collect()] == [0, 0] and len(centroids) == 2
    assert cluster(table.limit(0))[0].count() == 0
