"""Near duplicates by MinHash: documents whose sets of word shingles overlap enough.

Documents with the same shingle set form a class, and classes are compared by signatures. Each
signature coordinate and its value is a posting key. Two sets that agree in at least MATCHES of the
COORDINATES must share one of their COORDINATES - MATCHES + 1 rarest keys, so only those are posted,
and the common keys of boilerplate are skipped. Pairs that meet have their collisions counted over
the whole signature, and pairs with enough are confirmed on the full sets. A bitmap of each set rules
out most other pairs before that: two sets differ in at least as many shingles as their bitmaps in bits.

A group of many near copies would meet in all its pairs. So each posting list first links its
classes to the one most like the others; only classes which that leaves in different components are then compared
with each other. Documents that fill in one template, but differ too much to be duplicates, still crowd the same
lists. The classes of such lists meet by their rarest shingles instead, which similar sets must share.
Nothing that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm.hashing import blocks, mixed, shingle_hashes, word_hashes
from attrition.session import stored

COORDINATES = 64
MATCHES = 38
"""A pair of similarity 0.8 agrees in fewer coordinates about once in twenty thousand pairs."""
PREFIX = COORDINATES - MATCHES + 1
CELLS = 1 << 18
"""Cells that count posting keys to tell common from rare ones. Their number is fixed, and what
they count only orders the keys: it can't change which pairs are found."""
BITS = 1024
"""Bits of a set's bitmap; each says whether an odd number of its shingles fall on it."""
ROW_CELLS = 1 << 19
"""Cells of row keys that say which texts may be wanted; at most so many numbers are broadcast."""
CROWD = 100
"""A posting list with more classes outside its largest component is crowded."""

SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = shingle_hashes(*word_hashes(texts), width)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of COORDINATES 32-bit values for each non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(flat * seed, starts).astype(np.uint32).view(np.int32) for seed in SEEDS], 1)


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of BITS / 64 numbers for each set."""
    odd = [np.bincount((s % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1 for s in sets]
    return np.packbits(np.array(odd, np.uint8), 1).view(np.int64)


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, row_key, n_shingles, node (a hash of the shingle set), signature and bits of each row."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(2).cast(pa.binary()).to_pylist()]
            for part in blocks(texts):
                sets = shingle_sets(texts[part], width)
                sizes = np.array([len(s) for s in sets])
                some = sizes > 0
                nodes = np.zeros(len(sets), np.uint64)
                marks = np.full((len(sets), COORDINATES), 0, np.int32)
                bits = np.zeros((len(sets), BITS // 64), np.int64)
                if some.any():
                    full = [s for s in sets if len(s)]
                    nodes[some] = [mixed(s + np.uint64(len(s))).sum() for s in full]
                    marks[some] = signatures(full)
                    bits[some] = bitmaps(full)
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), rows.column(1), pa.array(sizes, pa.int64()), pa.array(nodes.view(np.int64), mask=~some),
                    *(pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel()) for x in (marks, bits))],
                    names=["doc_id", "row_key", "n_shingles", "node", "signature", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(
        sketch, f"doc_id {kind}, row_key long, n_shingles long, node long, signature array<int>, bits array<long>")


def _postings(classes: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``weight``: each class under its PREFIX rarest coordinate values.

    The weight is how common all its values are: the original of many near copies has the most.
    """
    keys = F.transform("sketch.signature", lambda value, i: F.xxhash64(i, value))
    keyed = classes.select("node", keys.alias("keys"))
    counted = (keyed.select(F.explode("keys").alias("key")).groupBy(F.pmod("key", F.lit(CELLS)).alias("cell")).count())
    table = counted.toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[np.asarray(table["cell"])] = np.asarray(table["count"])

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = np.asarray(batch.column(1).flatten()).reshape(-1, COORDINATES)
                common = counts[keys % CELLS]
                order = np.lexsort((keys, common), 1)[:, :PREFIX]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.take_along_axis(keys, order, 1).ravel()),
                    pa.array(np.repeat(np.asarray(batch.column(0)), PREFIX)), pa.array(np.repeat(common.sum(1), PREFIX))],
                    names=["key", "node", "weight"])

    return keyed.mapInArrow(rarest, "key long, node long, weight long")


def _alike(x: str, y: str, percent: int) -> Column:
    """Whether two sketches may belong to sets with a similarity of at least ``percent``."""
    a, b = F.col(x), F.col(y)
    differing = sum((F.bit_count(a.bits[i].bitwiseXOR(b.bits[i])) for i in range(BITS // 64)), F.lit(0))
    hits = F.zip_with(a.signature, b.signature, lambda v, w: (v == w).cast("int"))
    return ((100 + percent) * differing <= (100 - percent) * (a.n_shingles + b.n_shingles)) & (
        F.aggregate(hits, F.lit(0), lambda n, hit: n + hit) >= MATCHES)


def _agreeing(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches are alike."""
    left, right = (classes.select(F.col("node").alias(side), F.col("sketch").alias(f"_{side}")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").where(_alike("_a", "_b", percent)).select("a", "b")


def _texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the wanted rows (node, row_key). Most other texts aren't shuffled."""
    cells = wanted.select(F.pmod("row_key", F.lit(ROW_CELLS)).alias("cell")).distinct()
    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("row_key"))
    likely = keyed.withColumn("cell", F.pmod("row_key", F.lit(ROW_CELLS))).join(F.broadcast(cells), "cell", "left_semi")
    return likely.dropDuplicates(["row_key"]).join(wanted, "row_key").select("node", "text")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have a similarity of at least ``percent``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            both = [batch.column(i).cast(pa.binary()).to_pylist() for i in (2, 3)]
            keep = []
            for part in blocks([a + b for a, b in zip(*both)]):
                for a, b in zip(*(shingle_sets(side[part], width) for side in both)):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep))

    left, right = (texts.select(F.col("node").alias(side), F.col("text").alias(f"_{side}")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "_a", "_b").mapInArrow(check, "a long, b long")


def _packed(df: DataFrame) -> DataFrame:
    """``df``, stored in fewer partitions.

    For tables that are much smaller than the documents: starting their many small tasks would take
    longer than the work. The partitions still grow in number with those of the session.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, partitions // 8)))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with over any path.

    Each step takes the least component among the neighbours and then that component's own
    component, which halves the distances. Nodes without links are not listed.
    """
    both = _packed(links.union(links.select("b", "a")).distinct())
    known = _packed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_near"))
                    .select("node", F.least("node", "_near").alias("component")))
    while True:
        near = (both.join(known.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("_near")))
        closer = known.join(near, "node").select("node", F.col("component").alias("_old"), F.least("component", "_near").alias("_via"))
        via = known.select(F.col("node").alias("_via"), F.col("component").alias("_next"))
        moved = _packed(closer.join(via, "_via").select("node", "_old", F.least("_via", "_next").alias("component")))
        known = moved.select("node", "component")
        if moved.where("component < _old").isEmpty():
            return known


def _labelled(postings: DataFrame, known: DataFrame | None) -> DataFrame:
    """Postings with each class's ``component`` so far."""
    if known is None:
        return postings.withColumn("component", F.col("node"))
    return postings.join(known, "node", "left").select("key", "node", "weight", F.coalesce("component", "node").alias("component"))


def _to_leaders(labelled: DataFrame) -> DataFrame:
    """From each list with several components: its classes, paired with the one of most weight."""
    leaders = (labelled.groupBy("key").agg(F.max(F.struct("weight", "node", "component")).alias("_lead"),
                                           F.min("component").alias("_low"), F.max("component").alias("_high"))
               .where("_low < _high"))
    return _pairs(labelled.join(leaders, "key").where(F.col("component") != F.col("_lead.component")),
                  F.col("node"), F.col("_lead.node"))


def _open(labelled: DataFrame) -> DataFrame:
    """The postings of lists with several components, each with its list's largest component
    (``main``) and how many classes are outside it (``outside``)."""
    sizes = labelled.groupBy("key", "component").count()
    lists = sizes.groupBy("key").agg(F.max(F.struct("count", "component")).alias("_most"), F.sum("count").alias("_all")).select(
        "key", F.col("_most.component").alias("main"), (F.col("_all") - F.col("_most.count")).alias("outside"))
    return labelled.join(lists.where("outside > 0"), "key")


def _across(postings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """From each open list: the pairs of classes in different components that agree enough.

    The classes outside the list's largest component meet all others, so that no time goes into
    pairs within it. Sketches are compared as the classes meet.
    """
    open_ = postings.join(classes.select("node", "sketch"), "node")
    few = open_.where("component != main").select(
        F.col("key").alias("_key"), F.col("node").alias("_x"), F.col("component").alias("_cx"), F.col("sketch").alias("_sx"))
    meet = (F.col("key") == F.col("_key")) & (F.col("_cx") != F.col("component")) & _alike("_sx", "sketch", percent)
    return _pairs(few.join(open_, meet), F.col("_x"), F.col("node"))


def _rarest_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``node``, ``n`` (the size of its set), ``shingle``, ``rank`` and ``first`` for the rarest shingles of each text.

    Take two sets with a similarity of at least ``percent``, and one order of all shingles. Then one of
    the rows marked ``first`` of the smaller set has the same shingle as some row of the larger.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for part in blocks(texts):
                sets = shingle_sets(texts[part], width)
                nodes = np.repeat(np.asarray(batch.column(0))[part], [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(sets).view(np.int64))], names=["node", "shingle"])

    found = texts.select("node", "text").mapInArrow(shingles, "node long, shingle long")
    counted = found.join(found.groupBy("shingle").count(), "shingle")
    own = Window.partitionBy("node")
    ranked = counted.select("node", "shingle", F.count(F.lit(1)).over(own).alias("n"),
                            F.row_number().over(own.orderBy("count", "shingle")).alias("rank"))
    in_larger = F.expr(f"n - ({percent} * n + 99) div 100 + 1")
    in_smaller = F.expr(f"n - ({2 * percent} * n + {99 + percent}) div {100 + percent} + 1")
    return ranked.where(F.col("rank") <= in_larger).select("node", "n", "shingle", "rank", (F.col("rank") <= in_smaller).alias("first"))


def _by_shingles(crowded: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of crowded classes (node, component, outer) in different components that may be similar.

    One of each pair is ``outer``: outside the largest component of some list. The first shingle that two sets
    share says how many they can share at most: those that follow it in the set with fewer left.
    """
    rows = _packed(_rarest_shingles(texts, width, percent).join(crowded, "node"))
    larger = rows.select("shingle", *(F.col(c).alias(f"_{c}") for c in ("node", "n", "rank", "component", "outer")))
    most = F.least(F.col("n") - F.col("rank"), F.col("_n") - F.col("_rank")) + 1
    meet = ((F.struct("n", "node") < F.struct("_n", "_node")) & (F.col("component") != F.col("_component"))
            & ((100 + percent) * most >= percent * (F.col("n") + F.col("_n"))))
    smaller = rows.where("first")
    met = [x.join(y, "shingle").where(meet) for x, y in (
        (smaller.where("outer"), larger), (smaller.where("not outer"), larger.where("_outer")))]
    return _pairs(met[0].union(met[1]), F.col("node"), F.col("_node"))


def _pairs(rows: DataFrame, x: Column, y: Column) -> DataFrame:
    return rows.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of each row of ``docs``.

    Documents are linked when the sets of their ``width``-word shingles, A-Z lowered, have a
    Jaccard similarity of at least ``percent``. A text with fewer words has all its words as one
    shingle; a text without words, or null, is linked with nothing. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the least doc_id that links reach, its own included),
    ``kept`` (whether that is its own), ``row_key`` (a hash of doc_id and text) and ``component``.
    """
    sketches = stored(_sketched(docs, width))
    classes = stored(sketches.where("node is not null").dropDuplicates(["node"])
                     .select("node", "row_key", F.struct("n_shingles", "signature", "bits").alias("sketch")))
    postings = _postings(classes)
    shared = postings.groupBy("key").count().where("count > 1").select("key")
    postings = stored(postings.join(shared, "key"))

    def texts(nodes: DataFrame) -> DataFrame:
        return _texts_of(_packed(classes.join(nodes, "node").select("node", "row_key")), docs)

    def linked(pairs: DataFrame) -> DataFrame:
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return _packed(_confirmed(pairs, texts(nodes), width, percent))

    met = _packed(_agreeing(_to_leaders(_labelled(postings, None)), classes, percent))
    links = linked(met)
    left = stored(_open(_labelled(postings, components(links))))
    rest = _across(left.where(F.col("outside") <= CROWD), classes, percent)
    crowded = _packed(left.where(F.col("outside") > CROWD).groupBy("node", "component").agg(
        F.max(F.col("component") != F.col("main")).alias("outer")))
    if not crowded.isEmpty():
        alike = _agreeing(_by_shingles(crowded, _packed(texts(crowded.select("node"))), width, percent), classes, percent)
        rest = rest.union(alike).distinct()
    known = components(links.union(linked(_packed(rest.join(met, ["a", "b"], "left_anti")))))

    grouped = sketches.drop("signature", "bits").join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("_least"))
    out = grouped.join(least, "component", "left").withColumn("component_id", F.coalesce("_least", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                      "row_key", "component")


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the least doc_id.

    Rows that are linked with nothing stay, texts without words included.
    """
    groups = near_duplicates(docs, width, percent)
    alone = groups.where("component is null").select("row_key", F.lit(False).alias("_group"))
    first = groups.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("row_key"))
    chosen = alone.union(first.select("row_key", F.lit(True))).distinct().withColumnRenamed("row_key", "_row_key")
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(chosen, "_row_key")
    copy = F.row_number().over(Window.partitionBy("_row_key").orderBy(F.lit(0)))
    return keyed.withColumn("_copy", copy).where("_copy = 1 or not _group").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among all documents, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), width=4)
