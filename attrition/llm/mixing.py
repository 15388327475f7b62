"""Mixing sources to target weights by entropy balancing.

The mix keeps, per word, as close to the given corpus as the targets allow: it minimises the
relative entropy of the document rates, weighted by words, subject to one constraint a
source, "the words taken equal the target". The convex dual has one variable a source, and a
document's rate is the exponential of its source's variable. Newton's method finds the
variables from the sums of each source. Rates are then rounded into whole copies so that the
error of large documents is made good by smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.operators.ranking import global_rank
from attrition.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 64
CELL_DIGITS = 10
"""Binary digits that tell document sizes apart, which bounds the sizes of a source."""
SPLIT_ROWS = 200
"""Documents of one source and size are dealt out in parts of about so many."""


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources in code-point order, null last, take the weights in turn and share the sum of all
    sizes. A target stops at ``max_copies`` times its source's size, and the rest is shared
    again by weight. Targets are then min(limit, weight * level), where the level is found
    from sums over the sources.
    """
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], "_rank")
    turn = F.array(*map(F.lit, weights))
    table = cut_lineage(ranked.select(
        "source", "source_size", (F.col("source_size") * F.lit(max_copies)).cast("double").alias("_limit"),
        F.element_at(turn, (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
        .cast("double").alias("_weight")))
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_limit = F.col("_limit") <= F.col("_weight") * F.lit(level)
        n, taken, open_weight = table.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, F.col("_limit"))),
            F.sum(F.when(~at_limit, F.col("_weight")))).first()
        if n == full or not open_weight:
            break
        full, level = n, (total - (taken or 0.0)) / open_weight
    return table.select("source", "source_size", F.least("_limit", F.col("_weight") * F.lit(level)).alias("target"))


def newton_rate(size: Column, target: Column) -> Column:
    """exp(x) where x minimises the source's dual, size * exp(x) - target * x, from x = 0."""
    def step(x: Column, _: Column) -> Column:
        mass = size * F.exp(x)
        return x - (mass - target) / mass

    steps = F.sequence(F.lit(1), F.lit(NEWTON_STEPS))
    return F.when(target > 0, F.exp(F.aggregate(steps, F.lit(0.0), step))).otherwise(F.lit(0.0))


def _copies_by_cell(cells: DataFrame, rates: DataFrame, max_copies: int) -> DataFrame:
    """Whole copies for each (source, cell), from the largest sizes down.

    What rounding one cell leaves over or short goes to the next smaller size. A source has a
    few thousand cells at most, as sizes are told apart to CELL_DIGITS binary digits.
    """
    def deal(state: Column, cell: Column) -> Column:
        n, mean, rate = cell["n"], cell["words"] / cell["n"], cell["rate"]
        wanted = cell["words"] * rate + state["carry"]
        copies = F.when(mean > 0, F.round(wanted / mean)).otherwise(n)
        copies = F.greatest(F.lit(0), F.least(copies, F.lit(max_copies) * n)).cast("long")
        return F.struct((wanted - copies * mean).alias("carry"), F.concat(
            state["out"], F.array(F.struct(cell["cell"].alias("cell"), n.alias("n"), copies.alias("copies")))).alias("out"))

    start = F.struct(F.lit(0.0).alias("carry"),
                     F.array().cast("array<struct<cell:bigint,n:bigint,copies:bigint>>").alias("out"))
    per_source = (cells.join(rates, cells["source"].eqNullSafe(rates["source"])).drop(rates["source"])
                  .groupBy("source", "source_size", "target")
                  .agg(F.sort_array(F.collect_list(F.struct("cell", "n", "words", "rate")), asc=False).alias("_cells")))
    return per_source.select("source", "source_size", "target",
                             F.inline(F.aggregate("_cells", start, deal, lambda s: s["out"])))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc_id``, ``size`` (words; null texts have 0), ``source_size``, ``target`` and
    ``taken`` (words, copies counted) of each row of ``docs``, with its ``source`` and
    ``copies`` (0 to ``max_copies``). Which documents of a size get the further copy depends on
    a hash of their ids alone, so reruns agree. Rows with a null source are a source of their
    own. Rows without words are kept once and weigh nothing. ``row_key`` is a hash of id and text.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = cut_lineage(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("row_key")))
    step = F.pow(F.lit(2.0), F.greatest(F.length(F.bin("size")) - CELL_DIGITS, F.lit(0)))
    celled = sized.withColumn("cell", (F.floor(F.col("size") / step) * step).cast("long"))
    cells = celled.groupBy("source", "cell").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    sources = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_copies)
    rates = sources.withColumn("rate", newton_rate(F.col("source_size").cast("double"), F.col("target")))
    plan = _copies_by_cell(cells, rates, max_copies).withColumnRenamed("source", "_source").withColumnRenamed("cell", "_cell")

    joined = celled.join(plan, celled["source"].eqNullSafe(plan["_source"]) & (celled["cell"] == plan["_cell"]))
    parts = F.ceil(F.col("n") / F.lit(SPLIT_ROWS)).cast("long")
    joined = joined.withColumn("_parts", parts).withColumn("_part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("_parts")))
    # All rows of a cell have ``each`` copies. The rarer of having one more and not having it is dealt out:
    # a part gets the difference of two running totals, so that the parts add up to the cell's number.
    dealt = (joined.withColumn("_each", F.expr("copies div n")).withColumn("_more", F.expr("copies - _each * n"))
             .withColumn("_rare", F.least("_more", F.col("n") - F.col("_more")))
             .withColumn("_quota", F.expr("(_part + 1) * _rare div _parts - _part * _rare div _parts")))
    order = Window.partitionBy("source", "cell", "_part").orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id", "size")
    picked = F.row_number().over(order) <= F.col("_quota")
    dealt = dealt.withColumn("_picked", picked)
    copies = (F.col("_each") + (F.col("_picked") == (F.col("_more") == F.col("_rare"))).cast("int")).cast("int")
    return dealt.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).cast("long").alias("taken"),
                        "source", copies.alias("copies"), "row_key")


def copy_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """``docs`` with each row as often as the mix takes it: its columns and no others.

    Rows with the same id and text share their copies evenly. The mix is rounded to whole
    documents, so a row may be left out altogether.
    """
    taken = mix_sources(docs, weights, max_copies).groupBy(F.col("row_key").alias("_row_key")).agg(
        F.sum("copies").alias("_all"), F.count(F.lit(1)).alias("_rows"))
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(taken, "_row_key")
    place = F.row_number().over(Window.partitionBy("_row_key").orderBy(F.lit(0)))
    copies = F.floor(F.col("_all") / F.col("_rows")) + (F.col("_place") <= F.pmod("_all", "_rows")).cast("int")
    counted = keyed.withColumn("_place", place).withColumn("_copies", copies.cast("int")).where("_copies > 0")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The share of every document in the mix of all sources."""
    return mix_sources(spark.read.parquet(f"{base}/documents.parquet"))
