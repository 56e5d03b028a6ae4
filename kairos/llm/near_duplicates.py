"""Near-duplicate documents: MinHash bands propose links, full shingle sets confirm them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from kairos.llm.annotate import annotate
from kairos.llm.components import connected_components
from kairos.llm.minhash import alike, first_links, sketch_texts
from kairos.llm.tables import keep, write_table
from kairos.llm.text import blocks

# Buckets with more members left than this after the first comparison are compared in blocks.
LARGE_BUCKET = 16
# Documents, and shingles in all, on each side of a block.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 2_000_000
# So many blocks may all meet; more are first divided into families without a bucket in common.
FEW_BLOCKS = 8

# The bitmap that spares unlinked documents the shuffle of their texts: 256 parts of 4 KB, whatever the input.
PARTS, PART_BITS = 256, 32768


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(PARTS * PART_BITS))


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents in ``ids``, and of few others, found without a shuffle."""
    slots = ids.select(_slot("doc_id").alias("slot")).groupBy(F.floor(F.col("slot") / PART_BITS).alias("part"))
    bits = np.zeros((PARTS, PART_BITS // 8), np.uint8)
    for part, own in slots.agg(F.bitmap_construct_agg(F.col("slot") % PART_BITS)).collect():
        bits[part] = np.frombuffer(own, np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(wanted.value, bitorder="little").view(bool)
        for batch in batches:
            yield batch.filter(pa.array(flags[batch.column("slot").to_numpy()])).select(["doc_id", "text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).dropna()
    return rows.withColumn("slot", _slot("doc_id")).mapInArrow(choose, "doc_id long, text string")


def confirmed_links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose shingle sets have at least ``percent`` of their union in common."""
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text_a"):
            yield batch.filter(pa.array(alike(batch.column("text_a"), batch.column("text_b"), words, percent))).select(["a", "b"])

    return (pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(confirm, "a long, b long"))


def _shared_buckets(classes: DataFrame, percent: int) -> DataFrame:
    """Members (``a``, ``size_a``) of every band bucket, ``key``, that has several.

    Where sizes are too far apart for some members to be linked, the bucket is
    cut into overlapping ranges of sizes; sizes that fit have a range in common.
    """
    members = classes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("a"), F.col("n_shingles").alias("size_a"))
    wide = F.min("size_a") * 100 < F.max("size_a") * percent
    shared = members.groupBy("band").agg(F.count("*").alias("members"), wide.alias("wide")).where("members > 1")
    # Fitting sizes are at most one step apart; a little more than that leaves room for rounding.
    step = F.floor(F.log("size_a") / (max(math.log(100 / percent), 0.01) * 1.000001))
    ranges = F.explode(F.when(F.col("wide"), F.array(step, step + 1)).otherwise(F.array(F.lit(-1).cast("long"))))
    return members.join(shared, "band").withColumn("range", ranges).select(F.xxhash64("band", "range").alias("key"), "a", "size_a")


def _block_links(docs: DataFrame, buckets: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members of large buckets, enough to connect all that are linked.

    Members are dealt to blocks of bounded size, and any two blocks meet in one
    task, which compares full shingle sets and returns links alone.  Where there
    are many blocks, only those of one family meet: members that are connected
    through buckets.
    """
    members = keep(buckets.select("a", "size_a", "label").distinct())
    count = F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size_a") / BLOCK_SHINGLES)).alias("blocks")
    if members.agg(count).first().blocks <= FEW_BLOCKS:
        members = members.withColumn("family", F.lit(0).cast("long"))
    else:
        families = connected_components(buckets.select("a", "least_a").distinct(), "a", "least_a")
        members = members.join(families.toDF("a", "family"), "a")
    blocks_of = members.groupBy("family").agg(count)
    placed = members.join(blocks_of, "family").withColumn("own", F.pmod(F.xxhash64("a"), F.col("blocks")))
    texts = _texts_of(docs, placed.select(F.col("a").alias("doc_id"))).toDF("a", "text")
    rows = keep(placed.join(texts, "a").select("family", "blocks", "own", "a", "label", "text"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = rows.select("family", "own", "a", "label", "text", other).select(
        "family", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "own", "a", "label", "text")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, labels = group["a"].to_numpy(), group["label"].to_numpy()
        left, right = first_links(group["text"].combine_chunks(), labels, (group["own"].to_numpy() == group["second"].to_numpy()), words, percent)
        return pa.table({"a": np.maximum(ids[left], ids[right]), "b": np.minimum(ids[left], ids[right])})

    return met.groupBy("family", "first", "second").applyInArrow(compare, "a long, b long")


def _unconnected(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """The members of all buckets that ``links`` leave unconnected; equal ``label``s are connected.

    ``least_a`` is the smallest member of a bucket, ``members`` how many there are.
    """
    labels = connected_components(links, passes=1)
    named = buckets.join(labels.toDF("a", "label"), "a", "left").withColumn("label", F.coalesce("label", "a"))
    open_ = named.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.min("a").alias("least_a"),
                                     F.count("*").alias("members")).where("least <> most")
    return keep(named.join(open_.select("key", "least_a", "members"), "key"))


def linked_classes(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Components over the links between ``classes`` (``doc_id``, ``n_shingles``, ``bands``), as ``vertex`` and ``component``.

    In every band bucket all members are first compared with one of them, the
    hub, which connects most near copies with one pair each.  Members left
    unconnected are compared with each other: pair by pair in small buckets,
    block by block in large ones.  So every two members whose sizes fit are
    compared or connected otherwise, and pairs are at most a fixed multiple of
    the members.
    """
    buckets = keep(_shared_buckets(classes, percent))
    # One order for all buckets, so that those with members in common choose the same hub.
    hubs = buckets.groupBy("key").agg(F.min(F.struct(F.xxhash64("a"), F.col("a").alias("b"), F.col("size_a").alias("size_b"))).alias("hub"))
    fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    pairs = keep(buckets.join(hubs.select("key", "hub.b", "hub.size_b"), "key").where(fits & (F.col("a") != F.col("b"))).select(*pair).distinct())
    links = keep(confirmed_links(docs, pairs, words, percent))
    buckets = _unconnected(buckets, links)
    large = buckets.where(F.col("members") > LARGE_BUCKET)
    small = buckets.where(F.col("members") <= LARGE_BUCKET).select("key", "a", "size_a", "label")
    left = small.join(small.toDF("key", "b", "size_b", "label_b"), "key").where(fits & (F.col("a") > F.col("b")) & (F.col("label") != F.col("label_b")))
    more = keep(confirmed_links(docs, keep(left.select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti")), words, percent))
    if not large.isEmpty():
        more = more.unionByName(keep(_block_links(docs, large, words, percent)))
    return connected_components(links.unionByName(more))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have ``percent`` of their union in common.

    Reads ``doc_id`` and ``text`` and returns per row ``doc_id``, ``n_shingles``
    (size of the set), ``component_id`` (smallest id reachable over links) and
    ``kept`` (whether that is the row's own id).  Documents with fewer words are
    one shingle.  Null texts and texts without words have size 0 and no links; a
    row without an id is kept and has no component.  Rows that share an id but not
    their text get the component of their own text.  Documents with equal sets
    are one class, which costs one row wherever documents are compared.
    """
    judged = annotate(docs, lambda texts: sketch_texts(texts, words),
                      "n_shingles long, digest_a long, digest_b long, bands array<long>", ("doc_id",))
    sets = write_table(judged.select(F.col("row.doc_id").cast("long").alias("doc_id"), "result.*"), "sketches")
    same = ["n_shingles", "digest_a", "digest_b"]
    classes = keep(sets.where("doc_id is not null and n_shingles > 0").groupBy(*same)
                   .agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(*same, "first.*"))
    labels = linked_classes(docs, classes, words, percent).toDF("doc_id", "component_id")
    groups = classes.join(labels, "doc_id", "left").select(*same, F.coalesce("component_id", "doc_id").alias("component_id"))
    found = sets.select("doc_id", *same).join(groups, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, with all their columns, without all but the first of each group; equal rows stay once."""
    other = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    others = near_duplicates(docs, words, percent).where("not kept").select(F.col("doc_id").alias(other)).distinct()
    return docs.join(others, F.col("doc_id") == F.col(other), "left_anti").dropDuplicates(["doc_id", "text"])
