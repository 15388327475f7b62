"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def visit_text(title: str | Column = "title", description: str | Column = "description") -> Column:
    """Title, one blank, description; a null part is the empty string, the blank stays."""
    t = F.col(title) if isinstance(title, str) else title
    d = F.col(description) if isinstance(description, str) else description
    return F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(d, F.lit("")))


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end`` at microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is zero or null."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


def zero_div(num: Column, den: Column) -> Column:
    """``num / den``, 0 when the denominator is zero (report convention)."""
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(
        num.cast("double") / den.cast("double"))


# Abramowitz and Stegun 7.1.26 coefficients (p, a1..a5); absolute error below 1.5e-7.
_AS_P = 0.3275911
_AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc_abs(x: Column) -> Column:
    """erfc(|x|) as a column expression (Spark SQL has no error function)."""
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * ax)
    poly = F.lit(_AS_A[4])
    for a in reversed(_AS_A[:4]):
        poly = poly * t + F.lit(a)
    return poly * t * F.exp(-(ax * ax))


def two_sided_p(z: Column) -> Column:
    """Two-sided normal p-value erfc(|z| / sqrt 2)."""
    return erfc_abs(z / F.lit(math.sqrt(2.0)))


def bias_corrected_skew(g1: Column, n: Column) -> Column:
    """Sample skewness from the population skewness g1 of n values; 0 below 3 values."""
    nd = n.cast("double")
    return F.when(n >= 3, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2)).otherwise(F.lit(0.0))


def bias_corrected_kurt(g2: Column, n: Column) -> Column:
    """Sample excess kurtosis from the population excess kurtosis g2; 0 below 4 values."""
    nd = n.cast("double")
    return F.when(n >= 4, ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3))).otherwise(
        F.lit(0.0))


def seeded_hash_hex(key: str | Column, seed: int) -> Column:
    """md5 of '<seed>:<key>' as hex; the same in Spark and DuckDB."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def seeded_uniform(key: str | Column, seed: int) -> Column:
    """A repeatable uniform draw in [0, 1) from the first 52 bits of the seeded md5."""
    h = seeded_hash_hex(key, seed)
    bits = F.conv(F.substring(h, 1, 13), 16, 10).cast("decimal(20,0)").cast("double")
    return bits / F.lit(float(2 ** 52))


def feature_name(kind: str | Column, value: str | Column) -> Column:
    """A column name for a category value: ASCII letters, digits and underscores only.

    The readable part keeps the value's letters and digits; the md5 suffix keeps
    names apart when only case, blanks or punctuation differ.
    """
    k = F.col(kind) if isinstance(kind, str) else kind
    v = F.col(value) if isinstance(value, str) else value
    slug = F.regexp_replace(F.regexp_replace(v, "[^A-Za-z0-9]+", "_"), "^_+|_+$", "")
    slug = F.substring(slug, 1, 40)
    return F.concat_ws("_", k, F.when(slug == "", F.lit("x")).otherwise(slug),
                       F.md5(v))
