"""Order MinHash fingerprints of texts, built from SQL functions alone.

Plain MinHash sees a text as a set of k-mers, so it can't tell a text from its
own paragraphs in another order.  Here each part of a fingerprint is drawn from
two k-mers in the order in which they stand in the text, which makes the share
of equal parts follow the edit distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

# A symbol is a word, or a piece of a long one; a k-mer is two symbols in a row.
SYMBOL = r"[^\x20\x09-\x0D]{1,8}"
# Low bits of a packed k-mer hold its place in the text, the highest six its part of the fingerprint.
PLACE_BITS, PART_SHIFT = 28, 58
PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _pack(hash_: Column, place: Column) -> Column:
    return hash_.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long"))


def _hash(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, PLACE_BITS)


def _part(packed: Column) -> Column:
    return F.shiftright(packed, PART_SHIFT)


def _numbered(kmers: Column) -> Column:
    """Hash each sorted k-mer again with its occurrence number, so that repeats differ."""

    def runs(starts: Column) -> Column:
        def run(start: Column, i: Column) -> Column:
            size = F.coalesce(F.get(starts, i + 1), F.size(kmers) + 1) - start
            return F.transform(F.slice(kmers, start, size), lambda x, n: _pack(F.xxhash64(_hash(x), n), x.bitwiseAND(F.lit(PLACE))))

        return F.flatten(F.transform(starts, run))

    begins = F.filter(F.sequence(F.lit(1), F.size(kmers)), lambda i: ~_hash(F.get(kmers, i - 1)).eqNullSafe(_hash(F.get(kmers, i - 2))))
    return _let(begins, runs)


def _parts(least: Column) -> Column:
    """Join the two smallest k-mers of each part in text order, as the part's number and 26 bits of hash."""

    def joined(x: Column, i: Column) -> Column:
        y = F.get(least, i + 1)
        pair = (F.when(_part(x) != _part(y), F.xxhash64(_hash(x)))
                .when(x.bitwiseAND(F.lit(PLACE)) > y.bitwiseAND(F.lit(PLACE)), F.xxhash64(_hash(y), _hash(x)))
                .otherwise(F.xxhash64(_hash(x), _hash(y))))
        value = F.shiftleft(_part(x) + 32, 26).bitwiseOR(F.shiftrightunsigned(pair, 38))
        return F.when(~_part(x).eqNullSafe(_part(F.get(least, i - 1))), value)

    return F.array_compact(F.transform(least, joined))


def signature(text: Column) -> Column:
    """Up to 64 numbers below 2**32 for a text, in ascending order; none for a text without words or a null one."""
    symbols = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SYMBOL), F.lit(0))

    def kmers(words: Column) -> Column:
        return F.sort_array(F.transform(words, lambda x, i: _pack(F.xxhash64(x, F.get(words, i + 1)), i)))

    def least(numbered: Column) -> Column:
        return F.filter(numbered, lambda x, i: ~_part(x).eqNullSafe(_part(F.get(numbered, i - 2))))

    found = _let(_let(_let(symbols, kmers), lambda s: F.sort_array(_numbered(s))), lambda s: _let(least(s), _parts))
    return F.when(F.coalesce(text, F.lit("")).rlike(SYMBOL), found).otherwise(F.array().cast("array<bigint>"))


def as_text(parts: Column) -> Column:
    """A signature as hexadecimal digits, eight for each part."""
    return F.array_join(F.transform(parts, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of equal parts of two signatures, 1 for two empty ones."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def with_next(docs: DataFrame, blocks: int) -> tuple[DataFrame, Window]:
    """``doc_id`` and ``text`` of all rows in blocks by ascending id, and the window in which the next row is found.

    The first row of each block stands once more at the end of the block before
    it, with ``extra`` set, and the very first one at the end of the last block.
    Null ids come first; rows of one id are ordered by a hash of their texts.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("place"))
    # Percentiles are ids that exist, so each is the first of its block; there are as many as blocks.
    cuts = rows.agg(F.min("place"), F.percentile_approx("place", [i / blocks for i in range(1, blocks)] or [0.0], 100 * blocks)).first()
    starts = sorted({cuts[0], *(cuts[1] or [])} - {None})
    firsts = F.array(*map(F.lit, starts)).cast("array<bigint>")
    block = F.size(F.filter(firsts, lambda first: first <= F.col("place")))
    before = F.when(F.col("block") == 1, len(starts)).otherwise(F.col("block") - 1)
    own = F.struct("block", F.lit(False).alias("extra"))
    again = F.struct(before.alias("block"), F.lit(True).alias("extra"))
    rows = rows.withColumn("block", block)
    both = F.when(F.array_contains(firsts, F.col("place")), F.array(own, again)).otherwise(F.array(own))
    rows = rows.select("doc_id", "text", "place", F.xxhash64("text").alias("tie"), F.explode(both).alias("at")).select("*", "at.*").drop("at")
    return rows, Window.partitionBy("block").orderBy("extra", "place", "tie")


def edited_fingerprints(docs: DataFrame, blocks: int) -> DataFrame:
    """Fingerprint every text and an edit of it, and compare them.

    The edit replaces the second half of a text by the beginning of the next
    document's.  Returns per row ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    Null texts count as empty ones.  Texts are shuffled once, into ``blocks``
    ranges of ids, and an empty table gives no rows.
    """
    rows, order = with_next(docs, blocks)
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next", F.lit(1), half))
    rows = rows.withColumn("next", F.lead("text").over(order)).withColumn("edited", F.coalesce(edited, "text"))
    rows = rows.select("doc_id", "block", "extra", "place", "tie", F.char_length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), signature(F.col("text")).alias("own"),
                       signature(F.col("edited")).alias("changed"))
    rows = rows.withColumn("following", F.lead("own").over(order)).where("not extra")
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                       as_text(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("own"), F.col("following")).alias("near_next"))
