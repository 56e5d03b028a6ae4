"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget in proportion to its weight.  Whole passes
(epochs) over the source come first; what is left of the budget is filled with
single documents in the order of Efraimidis-Spirakis keys, so that documents of
higher quality are likelier to get the extra copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from kairos.llm.tables import keep

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
WORD = "[^\\x20\\x09-\\x0D]+"
# Parts of the key range in which sizes are summed before any rows are sorted.
KEY_PARTS = 1024


def word_count(text: Column) -> Column:
    """Number of words, that is, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for ordinary prose, halved for under 50 words and for a mean word length outside 3 to 10."""
    mean = F.char_length(text) / F.greatest(size, F.lit(1))
    return (F.when(size < 50, 0.5).otherwise(1.0)
            * F.when(mean.between(3, 11), 1.0).otherwise(0.5))


def sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """Exponential variate divided by the quality weight: the smallest keys are drawn first.

    The variate is a hash of the id and the seed, so that reruns draw the same documents.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / quality


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Share the words of all sources among them by weight.

    ``sizes`` has one row per source with ``source`` and ``source_size``.
    Sources in code point order, null last, take the weights in turn.  No
    target exceeds ``most_epochs`` times the source's size; the excess goes to
    the others by weight.  Sorted by the level at which each source is full,
    the full ones come first, so running sums find the common level at once.
    """
    listed = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    listed = listed.select("*", weight.cast("double").alias("_weight"),
                           (F.col("source_size") * most_epochs).cast("double").alias("_most"))
    by_level = Window.orderBy(F.col("_most") / F.col("_weight"), "_rank")
    ahead, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(ahead), F.lit(0.0))) / F.sum("_weight").over(rest)
    listed = listed.withColumn("_level", level)
    common = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))).over(every)
    target = F.least(F.col("_most"), F.coalesce(common, F.lit(float("inf"))) * F.col("_weight"))
    return listed.select("source", "source_size", target.alias("target"))


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Per source: its target, the complete epochs, and the largest key that gets one more copy.

    ``sized`` has ``source``, ``size`` and ``key``.  The words of each source
    are summed in 1,024 parts of its key range first, so only the one part in
    which the budget ends is sorted, however large the source is.  A document
    is drawn while at least half of it fits the budget.
    """
    part = F.floor((1 - F.exp(-F.col("key"))) * KEY_PARTS)
    sized = sized.select("source", "size", "key", part.alias("part"))
    parts = keep(sized.groupBy("source", "part").agg(F.sum("size").alias("words")))
    plan = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = keep(plan.withColumn("epochs", epochs.cast("long"))
                .withColumn("extra", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0))))
    in_order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
    last = (before.join(plan.select(F.col("source").alias("_source"), "extra"), F.col("source").eqNullSafe(F.col("_source")))
            .where("before < extra").groupBy("source").agg(F.max_by(F.struct("part", "before", "extra"), "part").alias("last"))
            .select(F.col("source").alias("_source"), "last.*").withColumnRenamed("part", "_part"))
    edge = sized.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    by_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(by_key), F.lit(0)) + F.col("size") / 2
    drawn = (edge.withColumn("middle", middle).groupBy("source", "_part")
             .agg(F.max(F.when(F.col("middle") <= F.col("extra"), F.col("key"))).alias("drawn")))
    # Without a drawn document in the last part, the draw ends with the part before it.
    cut = F.coalesce("drawn", -F.log(1 - F.col("_part") / KEY_PARTS))
    cuts = drawn.select(F.col("source").alias("_source"), cut.alias("cut"))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1.0)).alias("cut")))


def size_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and sampling ``key`` of every document."""
    sized = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    quality = F.coalesce(quality_weight(F.col("text"), F.col("size")), F.lit(0.5))
    return sized.select("doc_id", "source", "size", sampling_key(F.col("doc_id"), quality, seed).alias("key"))


def _copies() -> Column:
    return F.col("epochs") + F.when(F.col("key") <= F.col("cut"), 1).otherwise(0)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``source`` and ``text`` and returns, per row, ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted from
    the source), ``copies`` and ``taken`` (``copies * size``).  A null text has
    size 0, a null source is a source of its own, and other columns are ignored.
    Rows with equal ids and texts share one decision.  An empty table gives no rows.
    """
    sized = keep(size_documents(docs, seed))
    plan = mixing_plan(sized, weights).withColumnRenamed("source", "_source")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", _copies())
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as it is taken.

    Keys depend only on the row, so the texts are never shuffled: each row is
    compared with the small plan of its source.
    """
    plan = keep(mixing_plan(keep(size_documents(docs, seed)), weights)).withColumnRenamed("source", "_source")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("_own"), "doc_id", "text")
    rows = rows.withColumn("size", word_count(F.col("text")))
    quality = F.coalesce(quality_weight(F.col("text"), F.col("size")), F.lit(0.5))
    rows = rows.select("row", "_own", sampling_key(F.col("doc_id"), quality, seed).alias("key"))
    return (rows.join(plan, F.col("_own").eqNullSafe(F.col("_source")))
            .withColumn("copies", _copies()).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).select("row.*"))
