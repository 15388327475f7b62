"""Text pooling, truncated SVD, split sizes and the ranker on a planted signal."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.operators import embeddings as emb
from attrition.operators.split import in_sample, sample_cut
from attrition.plans.features import FeatureModel


def test_pooling_fixture(spark):
    visits = spark.createDataFrame(
        [(1, "A", "x"), (1, "A", "x"), (1, "B", None), (2, None, "y")],
        "member_id long, title string, description string")
    vectors = spark.createDataFrame(
        [("A x", [1.0, 0.0]), ("B ", [4.0, 3.0]), (" y", [5.0, 5.0])],
        "text string, vector array<float>")
    pooled = emb.pool_vectors(emb.attach_vectors(visits, vectors)).toPandas().set_index("member_id")
    np.testing.assert_allclose(pooled.loc[1, "emb_mean"], [2, 1])
    np.testing.assert_allclose(pooled.loc[1, "emb_std"], [1.732051, 1.732051], atol=1e-6)
    np.testing.assert_allclose(pooled.loc[2, "emb_std"], [0, 0])
    assert pooled.loc[1, "visits"] == 3


def test_svd_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 16)) @ np.diag(np.linspace(3, 0.5, 16))
    df = spark.createDataFrame([(x[i].tolist(),) for i in range(len(x))], "vector array<double>")
    basis = emb.fit_truncated_svd(df, n_components=5)
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    np.testing.assert_allclose(basis.singular_values, s[:5], rtol=1e-8)
    for c in range(5):
        ref = vt[c] * np.sign(vt[c][np.argmax(np.abs(vt[c]))])
        np.testing.assert_allclose(basis.components[c], ref, atol=1e-7)
    assert emb.fit_truncated_svd(df, n_components=16) is None
    proj = df.select(emb.project("vector", basis).alias("p")).toPandas()["p"]
    np.testing.assert_allclose(np.vstack(proj), x @ basis.components.T, atol=1e-9)


def test_gram_matrices_by_group_and_any_width(spark):
    x = np.random.default_rng(4).normal(size=(60, 1536))
    df = spark.createDataFrame([(i % 3, x[i].tolist()) for i in range(60)] + [(1, None)], "g int, vector array<double>")
    sums = emb.gramians(df.repartition(5), "g")
    for g in range(3):
        np.testing.assert_allclose(sums[g][0], x[g::3].T @ x[g::3], atol=1e-9)
        assert sums[g][1] == 20
    basis = emb.fit_truncated_svd(df, n_components=50)
    proj = df.where("vector is not null").select("vector", emb.project("vector", basis).alias("p")).collect()
    for r in proj[:5]:
        np.testing.assert_allclose(r.p, basis.components @ r.vector, atol=1e-9)


def test_sample_is_exact_and_seeded(spark):
    universe = spark.range(1, 1001).select(F.col("id").alias("member_id"))
    cut = sample_cut(universe, 90, 42)
    chosen = universe.where(in_sample(cut, 42))
    assert chosen.count() == 900
    again = universe.repartition(13).where(in_sample(sample_cut(universe.repartition(5), 90, 42), 42))
    assert sorted(r[0] for r in chosen.collect()) == sorted(r[0] for r in again.collect())


def test_feature_model_round_trip(spark, tmp_path):
    basis = emb.TruncatedBasis(np.array([2.0, 1.0]), np.array([[1.0, 0.0, 0.0], [0.0, 1.0, 0.0]]), 3)
    vocabulary = spark.createDataFrame([("title", "A", "title_A_x", 0), ("icd_code", "E11.9", "icd_code_E11_9_x", 1)],
                                       "kind string, value string, column_name string, place int")
    fm = FeatureModel(vocabulary, 2, basis, 3)
    fm.save(spark, str(tmp_path / "m"))
    back = FeatureModel.load(spark, str(tmp_path / "m"))
    assert sorted(back.vocabulary.collect()) == sorted(vocabulary.collect()) and back.size == 2 and back.k == 2
    np.testing.assert_allclose(back.basis.components, basis.components)
    assert back.fixed_columns() == fm.fixed_columns()
