"""Consistent placement of documents on shards through a filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table. The
shards take turns, and each claims the first slot of its order that is still free, until
the table is full. Shards then own equal shares of the slots, to within one, and adding or
removing a shard moves little more than its own share of the keys. The table has a fixed
number of slots whatever the data, so it is broadcast, and placing a row is one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537
"""Size of the lookup table: a prime, and far above any sensible number of shards."""


def _draw(name: str, purpose: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{purpose}:{name}".encode(), digest_size=8).digest(), "big")


def fill_table(shards: Sequence[str] | Mapping[str, int], slots: int = SLOTS) -> list[int]:
    """The shard number that owns each slot.

    ``shards`` are names, or names with whole-number weights: a shard of weight 2 claims two
    slots a turn. ``slots`` must be a prime, so that every step size visits all slots.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or len(weights) > slots or min(weights.values()) < 1:
        raise ValueError("name between one shard and one shard per slot, with weights from 1")
    position = [_draw(name, "offset") % slots for name in weights]
    step = [_draw(name, "step") % (slots - 1) + 1 for name in weights]
    turns = [shard for shard, weight in enumerate(weights.values()) for _ in range(weight)]
    owner = [-1] * slots
    free = slots
    while free:
        for shard in turns[:free]:
            while owner[position[shard]] >= 0:
                position[shard] = (position[shard] + step[shard]) % slots
            owner[position[shard]] = shard
            free -= 1
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str] | Mapping[str, int], key: str = "doc_id",
                  spread: str = "text", slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard`` (the name), replacing any of those names.

    Rows with the same key share a shard. Rows without a key are spread by the hash of
    ``spread``; where that is null too, they share one slot. No row is shuffled or dropped.
    """
    names = list(shards)
    table = docs.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")).alias("slot", "_shard"))
    table = table.select("slot", F.element_at(F.array(*map(F.lit, names)), F.col("_shard").cast("int") + 1)
                         .alias("shard"))
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(spread))
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot", "left").select(*placed.columns, "shard")


def document_shards(spark: SparkSession, base: str, shards: int = 64) -> DataFrame:
    """The shard of every document: ``doc_id``, ``slot``, ``shard``."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, [f"shard-{n:05d}" for n in range(shards)]).select("doc_id", "slot", "shard")
