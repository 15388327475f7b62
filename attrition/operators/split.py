"""Member-level holdout: an exact-size seeded sample, and row splits by member.

The sample orders the member universe by md5('<seed>:<member_id>') (the same in
Spark and DuckDB) and keeps the first floor(share * M) members, so its size is
exact and it does not depend on row order or partitioning. The cut is one key
(the last sampled member's hash and id), held as a scalar subquery; splitting an
event table is then a per-row predicate with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions.columns import seeded_hash_hex
from attrition.operators.ranking import fraction_count, global_rank
from attrition.session import cut_lineage


def sample_cut(universe: DataFrame, percent: int = 90, seed: int = 42,
               key: str = "member_id") -> tuple[Column, Column]:
    """Scalar columns (hash, id) of the last sampled member; null when none is sampled."""
    keyed = universe.select(key, seeded_hash_hex(key, seed).alias("_h"))
    ranked = global_rank(keyed, [F.col("_h").asc(), F.col(key).asc()], "_rank")
    k = ranked.agg(fraction_count(F.count(F.lit(1)), percent)).scalar()
    # Every plan that splits a table reads this row, so it must not lead back to the event tables.
    last = cut_lineage(ranked.where(F.col("_rank") == k).select("_h", key))
    return last.select("_h").scalar(), last.select(key).scalar()


def in_sample(cut: tuple[Column, Column], seed: int = 42, key: str = "member_id") -> Column:
    """True for members at or before the cut in the seeded hash order."""
    h_cut, id_cut = cut
    h = seeded_hash_hex(key, seed)
    return F.coalesce((h < h_cut) | ((h == h_cut) & (F.col(key) <= id_cut)), F.lit(False))


def side(cut: tuple[Column, Column], seed: int = 42, key: str = "member_id",
         universe_flag: Column | None = None) -> Column:
    """'train' for sampled members, else 'validation'.

    ``universe_flag`` marks rows whose member is in the universe; rows of members
    outside it (labels without activity) always go to validation.
    """
    chosen = in_sample(cut, seed, key)
    if universe_flag is not None:
        chosen = chosen & universe_flag
    return F.when(chosen, F.lit("train")).otherwise(F.lit("validation"))
