"""Page-text vectors: encoding distinct texts, truncated SVD, pooling per member.

Every distinct text is handled once: visits are reduced to distinct texts before
encoding or projecting, and the per-text result is joined back. Spark's planner
chooses between broadcast and shuffle for those joins from measured sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions.columns import visit_text


def with_visit_text(visits: DataFrame, column: str = "text") -> DataFrame:
    return visits.withColumn(column, visit_text("title", "description"))


def distinct_texts(visits: DataFrame, vectors: DataFrame) -> DataFrame:
    """Distinct visit texts with their visit counts and whether a vector is stored."""
    counts = with_visit_text(visits).groupBy("text").agg(F.count(F.lit(1)).alias("visits"))
    known = vectors.select("text", F.lit(True).alias("_known")).distinct()
    return counts.join(known, "text", "left").select(
        "text", F.col("visits").cast("long"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("has_vector"))


def as_double_array(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(T.ArrayType(T.DoubleType()))


def attach_vectors(visits: DataFrame, vectors: DataFrame, key: str = "member_id",
                   vector_col: str = "vector") -> DataFrame:
    """``(key, vector)`` per visit whose text has a stored vector; others drop out."""
    texts = with_visit_text(visits.select(key, "title", "description")).select(key, "text")
    return texts.join(vectors.select("text", as_double_array(vector_col).alias("vector")),
                      "text", "inner").select(key, "vector")


def pool_vectors(rows: DataFrame, key: str = "member_id", vector_col: str = "vector") -> DataFrame:
    """Per key: number of rows, mean and sample standard deviation of every entry.

    One vector aggregate per key (partial aggregation before the shuffle); the
    deviation of a single row is 0.
    """
    vec = array_to_vector(F.col(vector_col))
    summary = rows.groupBy(key).agg(
        Summarizer.metrics("count", "mean", "variance").summary(vec).alias("_s"))
    return summary.select(
        key, F.col("_s.count").cast("long").alias("visits"),
        vector_to_array(F.col("_s.mean")).alias("emb_mean"),
        F.transform(vector_to_array(F.col("_s.variance")),
                    lambda v: F.sqrt(F.greatest(v, F.lit(0.0)))).alias("emb_std"))


def pooled_long(pooled: DataFrame, key: str = "member_id", index_col: str = "dim") -> DataFrame:
    """One row per key and vector position from :func:`pool_vectors` output."""
    zipped = F.arrays_zip(F.col("emb_mean").alias("m"), F.col("emb_std").alias("s"))
    return pooled.select(key, "visits", F.posexplode(zipped).alias(index_col, "_e")).select(
        key, F.col(index_col).cast("int"), "visits",
        F.col("_e.m").alias("emb_mean"), F.col("_e.s").alias("emb_std"))


@dataclass
class TruncatedBasis:
    """Right singular vectors of the (uncentred) text matrix; rows are components."""

    singular_values: np.ndarray
    components: np.ndarray
    width: int

    @property
    def k(self) -> int:
        return int(self.components.shape[0])


def gramians(vectors: DataFrame, by: str, vector_col: str = "vector") -> dict[int, tuple[np.ndarray, int]]:
    """For each whole number in column ``by``: X^T X of its vectors, and how many they are.

    Every task adds up matrices of its own, whose rows Spark then sums, so that a matrix for each value of
    ``by`` is all that reaches the driver. All vectors have the same width; null ones are left out.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        counts: dict[int, int] = {}
        for batch in batches:
            groups, values = np.asarray(batch.column(0)), batch.column(1)
            if not len(groups):
                continue
            x = np.asarray(values.flatten()).reshape(len(groups), -1)
            for group in np.unique(groups).tolist():
                mine = x[groups == group]
                sums[group] = sums.get(group, 0) + mine.T @ mine
                counts[group] = counts.get(group, 0) + len(mine)
        for group, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "group": pa.repeat(group, len(total)), "place": pa.array(range(len(total)), pa.int32()),
                "part": list(total), "n": pa.repeat(counts[group], len(total))})

    rows = vectors.where(F.col(vector_col).isNotNull()).select(
        F.col(by).cast("long"), as_double_array(vector_col).alias("v"))
    parts = rows.mapInArrow(summed, "group long, place int, part array<double>, n long")
    totals = parts.groupBy("group", "place").agg(
        Summarizer.sum(array_to_vector("part")).alias("total"), F.sum("n").alias("n")).collect()
    out = {}
    for group in {row.group for row in totals}:
        mine = sorted((row.place, row.total.toArray(), row.n) for row in totals if row.group == group)
        out[group] = np.stack([total for _, total, _ in mine]), mine[0][2]
    return out


def truncated_basis(gram: np.ndarray, n: int, n_components: int = 50) -> TruncatedBasis | None:
    """The truncated SVD (not centred) of ``n`` rows X, from X^T X, or None.

    None means no reduction: ``n_components`` is not below the vector width. Keeps
    k = min(n_components, rows, width) components, each signed so that its entry of
    largest magnitude is positive.
    """
    d = gram.shape[0]
    if d == 0 or n_components >= d:
        return None
    k = min(n_components, n, d)
    evals, evecs = np.linalg.eigh(gram)
    order = np.argsort(evals)[::-1][:k]
    sv = np.sqrt(np.clip(evals[order], 0.0, None))
    comps = evecs[:, order].T.copy()
    for i in range(k):
        j = int(np.argmax(np.abs(comps[i])))
        if comps[i, j] < 0:
            comps[i] = -comps[i]
    return TruncatedBasis(sv, comps, d)


def fit_truncated_svd(vectors: DataFrame, n_components: int = 50,
                      vector_col: str = "vector") -> TruncatedBasis | None:
    """Truncated SVD of the rows of ``vectors``; see :func:`truncated_basis`."""
    sums = gramians(vectors.select(vector_col, F.lit(0).alias("_all")), "_all", vector_col)
    return truncated_basis(*sums[0], n_components) if sums else None


def project(vector: str | Column, basis: TruncatedBasis | None) -> Column:
    """The vector's coordinates on the basis components (identity without a basis)."""
    v = as_double_array(vector)
    if basis is None:
        return v
    rows = F.array(*[F.lit(comp) for comp in basis.components])
    return F.transform(rows, lambda comp: F.aggregate(
        F.zip_with(v, comp, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x))


def hashed_token_encoder(width: int = 64) -> Callable[[DataFrame, str, str], DataFrame]:
    """Default offline encoder: L2-normalised hashed token counts (lexical, not semantic).

    Runs entirely in the JVM with MLlib feature transformers.
    """
    def encode(texts: DataFrame, text_col: str, out_col: str) -> DataFrame:
        tok = RegexTokenizer(inputCol=text_col, outputCol="_tok", pattern="\\W+",
                             toLowercase=True, minTokenLength=1)
        tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=width)
        norm = Normalizer(inputCol="_tf", outputCol="_n", p=2.0)
        out = norm.transform(tf.transform(tok.transform(texts)))
        return out.withColumn(out_col, vector_to_array("_n", "float32")).drop("_tok", "_tf", "_n")
    return encode


def batch_model_encoder(make_encode: Callable[[], Callable[[np.ndarray], np.ndarray]],
                        width: int, batch_size: int = 256) -> Callable[[DataFrame, str, str], DataFrame]:
    """Wrap a caller's model: ``make_encode()`` is called once per Python worker and
    returns a function from an array of texts to a (rows, width) float matrix.

    Uses Arrow batches via ``predict_batch_udf``.
    """
    from pyspark.ml.functions import predict_batch_udf

    udf = predict_batch_udf(make_encode, return_type=T.ArrayType(T.FloatType()),
                            batch_size=batch_size, input_tensor_shapes=[[]])

    def encode(texts: DataFrame, text_col: str, out_col: str) -> DataFrame:
        return texts.withColumn(out_col, udf(F.col(text_col)))
    encode.width = width
    return encode


def embed_distinct_texts(visits: DataFrame, encoder=None, text_col: str = "text") -> DataFrame:
    """Encode every distinct visit text once: ``(text, visits, vector)``."""
    encoder = encoder or hashed_token_encoder()
    texts = with_visit_text(visits, text_col).groupBy(text_col).agg(
        F.count(F.lit(1)).cast("long").alias("visits"))
    return encoder(texts, text_col, "vector").select(text_col, "visits", "vector")
