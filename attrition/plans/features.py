"""The member feature table: fitted on training tables, applied unchanged elsewhere.

Fitting produces two pieces of state. The vocabulary is a table of all claim codes and page titles, each
with a safe column name and a place; it stays in Spark, however many titles there are. The truncated SVD
basis of the distinct page-text vectors is small and lives on the driver.

A member's features are one sparse vector. A fixed part comes first: ``visit_emb_<c>_mean`` and
``visit_emb_<c>_std`` interleaved, ``title_count``, ``title_nunique``, six ``visits_gap_*`` and six
``usage_gap_*``. Behind it, each vocabulary entry has its count at its place. Values outside the
vocabulary get no place. The label fields ``signup_date``, ``churn`` and ``outreach`` ride along; they are
never features and never filled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.operators import categories as cat
from attrition.operators import embeddings as emb
from attrition.operators import gaps
from attrition.operators.ranking import global_rank
from attrition.plans.activity import USAGE_STATS, VISIT_STATS, visit_counts_of, vocabularies_of
from attrition.session import cut_lineage, stored
from attrition.sources.tables import MemberTables

LABEL_FIELDS = ("signup_date", "churn", "outreach")
DEFAULT_COMPONENTS = 50
VISIT_SCALARS = ["title_count", "title_nunique"] + VISIT_STATS
FEATURE_GROUPS = ("embeddings", "titles", "visit_gaps", "usage_gaps", "pages", "claims")
"""Pooled text vectors, title counts, visit gaps, session gaps, visits by title, claims by code: in vector order."""


def text_vector_rows(visits: DataFrame, vectors: DataFrame) -> DataFrame:
    """Distinct visit texts that have a stored vector: ``(text, vector)`` as doubles."""
    texts = emb.with_visit_text(visits.select("title", "description")).select("text").distinct()
    return texts.join(vectors.select("text", emb.as_double_array("vector").alias("vector")),
                      "text", "inner")


def projected_texts(vectors: DataFrame, *bases: emb.TruncatedBasis | None) -> DataFrame:
    """``(text, vector)`` with every text of the lookup table projected once, on one basis after the other."""
    known = vectors.where(F.col("vector").isNotNull()).dropDuplicates(["text"])
    return known.select("text", F.concat(*[emb.project("vector", basis) for basis in bases]).alias("vector"))


def category_rows(claims: DataFrame | None, visits: DataFrame) -> DataFrame:
    """``(member_id, kind, value, n)``: how often each member has each code and title."""
    titles = cat.category_counts(visits, "member_id", "title", "n").select(
        "member_id", F.lit("title").alias("kind"), F.col("title").alias("value"), "n")
    if claims is None:
        return titles
    codes = cat.category_counts(claims, "member_id", "icd_code", "n").select(
        "member_id", F.lit("icd_code").alias("kind"), F.col("icd_code").alias("value"), "n")
    return titles.unionByName(codes)


def member_parts(tables: MemberTables, vectors: DataFrame, *bases: emb.TruncatedBasis | None) -> DataFrame:
    """All that a member's row needs but the counts by code and title, with text vectors pooled for all ``bases``."""
    out = visit_parts(tables.web_visits, vectors, *bases).join(
        gaps.gap_statistics(tables.app_usage, prefix="usage"), "member_id", "full")
    out = out.join(tables.claims.select("member_id").distinct(), "member_id", "full")
    return out.join(tables.churn_labels.select("member_id", *LABEL_FIELDS), "member_id", "full")


def visit_parts(visits: DataFrame, vectors: DataFrame, *bases: emb.TruncatedBasis | None) -> DataFrame:
    return (visit_counts_of(visits).join(gaps.gap_statistics(visits, prefix="visits"), "member_id", "full")
            .join(embedding_part(visits, vectors, *bases), "member_id", "full"))


def embedding_part(visits: DataFrame, vectors: DataFrame, *bases: emb.TruncatedBasis | None) -> DataFrame:
    """``(member_id, _emb)``: pooled mean and deviation per component, interleaved."""
    texts = emb.with_visit_text(visits.select("member_id", "title", "description")).select("member_id", "text")
    pooled = emb.pool_vectors(texts.join(projected_texts(vectors, *bases), "text").select("member_id", "vector"))
    pairs = F.zip_with("emb_mean", "emb_std", lambda m, sd: F.array(m, sd))
    return pooled.select("member_id", F.flatten(pairs).alias("_emb"))


def as_vectors(rows: DataFrame, without: tuple[int, int] | None = None) -> DataFrame:
    """Rows of :meth:`FeatureModel.sparse_rows` with ML vectors; the places from ``without`` up to its end are 0."""
    # The struct is laid out as a sparse vector. Written and read again, it becomes one without leaving the JVM.
    fields = [T.StructField("features", VectorUDT()) if f.name == "features" else f for f in rows.schema]
    out = stored(rows, T.StructType(fields))
    return without_places(out, without) if without else out


def without_places(rows: DataFrame, places: tuple[int, int]) -> DataFrame:
    """``rows`` with 0 in their ML vectors from the first of ``places`` up to the second."""
    first = rows.select("features").first()
    if first is None:
        return rows
    kept = np.ones(first.features.size)
    kept[slice(*places)] = 0
    product = ElementwiseProduct(scalingVec=Vectors.dense(kept), inputCol="features", outputCol="_kept")
    return product.transform(rows).withColumn("features", F.col("_kept")).drop("_kept")


@dataclass
class FeatureModel:
    """A frozen vocabulary ``(kind, value, column_name, place)`` of ``size`` entries, and a text basis."""

    vocabulary: DataFrame
    size: int
    basis: emb.TruncatedBasis | None
    width: int

    @property
    def k(self) -> int:
        return self.basis.k if self.basis is not None else self.width

    def embedding_columns(self) -> list[str]:
        return [f"visit_emb_{c}_{what}" for c in range(self.k) for what in ("mean", "std")]

    def fixed_columns(self) -> list[str]:
        """The names of the first features, which don't depend on the vocabulary."""
        return self.embedding_columns() + VISIT_SCALARS + USAGE_STATS

    def _fixed(self, scalars: list[str]) -> Column:
        pooled = F.coalesce("_emb", F.array_repeat(F.lit(0.0), 2 * self.k)).cast("array<double>")
        return F.concat(pooled, F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in scalars]))

    def member_rows(self, parts: DataFrame) -> DataFrame:
        """``(member_id, fixed, signup_date, churn, outreach)`` for every member of :func:`member_parts`."""
        return parts.select("member_id", self._fixed(VISIT_SCALARS + USAGE_STATS).alias("fixed"), *LABEL_FIELDS)

    # -- results -----------------------------------------------------------------------

    def sparse_rows(self, tables: MemberTables, vectors: DataFrame) -> DataFrame:
        """Like :meth:`vectors`, with the parts of each sparse vector in a struct."""
        return self.laid_out(member_parts(tables, vectors, self.basis), category_rows(tables.claims, tables.web_visits))

    def laid_out(self, parts: DataFrame, categories: DataFrame) -> DataFrame:
        """The rows of :meth:`sparse_rows` from :func:`member_parts` and :func:`category_rows`."""
        counts = cat.known_counts(categories, self.vocabulary)
        entries = F.coalesce("counts", F.array().cast("array<struct<place:int,n:bigint>>"))
        first = len(self.fixed_columns())
        layout = F.struct(
            F.lit(0).cast("tinyint").alias("type"), F.lit(first + self.size).alias("size"),
            F.concat(F.array(*map(F.lit, range(first))), F.transform(entries, lambda e: e["place"] + first)).alias("indices"),
            F.concat("fixed", F.transform(entries, lambda e: e["n"].cast("double"))).alias("values"))
        return self.member_rows(parts).join(counts, "member_id", "left").select(
            "member_id", layout.alias("features"), *LABEL_FIELDS)

    def vectors(self, tables: MemberTables, vectors: DataFrame) -> DataFrame:
        """``(member_id, features, signup_date, churn, outreach)`` with one sparse ML vector per member."""
        return as_vectors(self.sparse_rows(tables, vectors))

    def group_places(self) -> dict[str, tuple[int, int]]:
        """The first place of each group of features, and the place after its last."""
        ends = np.cumsum([2 * self.k, 2, len(VISIT_STATS), len(USAGE_STATS), self.vocabulary.where("kind = 'title'").count()]).tolist()
        edges = [0, *ends, len(self.fixed_columns()) + self.size]
        return dict(zip(FEATURE_GROUPS, zip(edges[:-1], edges[1:])))

    def transform(self, tables: MemberTables, vectors: DataFrame) -> DataFrame:
        """A row per member for reading: the fixed part in named columns, the counts as maps.

        ``title_counts`` and ``icd_code_counts`` give the count for each column name of the vocabulary that
        the member has; :func:`attrition.operators.categories.count_columns` turns chosen ones into columns.
        """
        rows = self.member_rows(member_parts(tables, vectors, self.basis))
        return self._named(rows, self.fixed_columns(), category_rows(tables.claims, tables.web_visits),
                           ["title", "icd_code"], list(LABEL_FIELDS))

    def visit_features(self, visits: DataFrame, vectors: DataFrame) -> DataFrame:
        """Embeddings, title counts and visit gap statistics, and ``title_counts`` by column name."""
        rows = visit_parts(visits, vectors, self.basis).select("member_id", self._fixed(VISIT_SCALARS).alias("fixed"))
        return self._named(rows, self.embedding_columns() + VISIT_SCALARS, category_rows(None, visits), ["title"], [])

    def _named(self, rows: DataFrame, names: list[str], counts: DataFrame, kinds: list[str], keep: list[str]) -> DataFrame:
        whole = {"title_count", "title_nunique"}
        fixed = [F.col("fixed")[i].cast("long" if name in whole else "double").alias(name) for i, name in enumerate(names)]
        maps = cat.count_maps(counts, self.vocabulary, kinds)
        none = F.create_map().cast("map<string,bigint>")
        return rows.join(maps, "member_id", "left").select(
            "member_id", *fixed, *[F.coalesce(f"{kind}_counts", none).alias(f"{kind}_counts") for kind in kinds], *keep)

    # -- persistence -------------------------------------------------------------------

    def save(self, spark: SparkSession, path: str) -> str:
        self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        basis_df(spark, self.basis).coalesce(1).write.mode("overwrite").parquet(f"{path}/basis")
        meta = {"size": self.size, "width": self.width, "has_basis": self.basis is not None}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        basis = None
        if meta["has_basis"]:
            rows = spark.read.parquet(f"{path}/basis").collect()
            k = 1 + max(r["component"] for r in rows)
            d = meta["width"]
            comps = np.zeros((k, d))
            sv = np.zeros(k)
            for r in rows:
                comps[r["component"], r["dim"]] = r["loading"]
                sv[r["component"]] = r["singular_value"]
            basis = emb.TruncatedBasis(sv, comps, d)
        return cls(spark.read.parquet(f"{path}/vocabulary"), meta["size"], basis, meta["width"])


def sparse_rows_of(models: Sequence[FeatureModel], tables: MemberTables, vectors: DataFrame) -> list[DataFrame]:
    """:meth:`FeatureModel.sparse_rows` for each of ``models``, with one pass over the events for all of them.

    The models may differ in basis and vocabulary. Gap statistics and counts are the same for all, and texts
    are pooled on all bases at once.
    """
    parts = stored(member_parts(tables, vectors, *[model.basis for model in models]))
    categories = stored(category_rows(tables.claims, tables.web_visits))
    ends = np.cumsum([2 * model.k for model in models]).tolist()
    return [model.laid_out(parts.withColumn("_emb", F.slice("_emb", end - 2 * model.k + 1, 2 * model.k)), categories)
            for model, end in zip(models, ends)]


def basis_df(spark: SparkSession, basis: emb.TruncatedBasis | None) -> DataFrame:
    """The basis as rows ``(component, dim, singular_value, loading)``."""
    rows = []
    if basis is not None:
        for c in range(basis.k):
            for d in range(basis.width):
                rows.append((c, d, float(basis.singular_values[c]), float(basis.components[c, d])))
    return spark.createDataFrame(
        rows, "component int, dim int, singular_value double, loading double")


def fit_vocabulary(tables: MemberTables) -> tuple[DataFrame, int]:
    """All codes and titles with their column names and places, and how many they are."""
    entries = vocabularies_of(tables.claims, tables.web_visits)
    ranked = global_rank(entries, [F.col("kind").desc(), F.col("value").asc()], "_rank")
    vocabulary = cut_lineage(ranked.select("kind", "value", "column_name", (F.col("_rank") - 1).cast("int").alias("place")))
    return vocabulary, vocabulary.count()


def vector_width(vectors: DataFrame) -> int:
    return int(vectors.select(F.max(F.size("vector")).alias("d")).first()["d"] or 0)


def fit_basis(visits: DataFrame, vectors: DataFrame,
              n_components: int = DEFAULT_COMPONENTS) -> tuple[emb.TruncatedBasis | None, int]:
    """Truncated SVD of the distinct training visit texts that have a vector."""
    return emb.fit_truncated_svd(text_vector_rows(visits, vectors), n_components), vector_width(vectors)


def fit_features(tables: MemberTables, vectors: DataFrame,
                 n_components: int = DEFAULT_COMPONENTS) -> FeatureModel:
    """Fit the vocabulary and the text basis on training tables only."""
    return FeatureModel(*fit_vocabulary(tables), *fit_basis(tables.web_visits, vectors, n_components))
