"""Overlap join of two interval tables that share an owner key, without pair blow-up.

Joining on the owner alone would pair every interval of a busy owner with
every interval of the other side.  Instead both sides are cut into day
buckets and joined on ``(owner, day)``; each overlapping pair is kept only in
the first day both touch, so no pair is emitted twice and no distinct is
needed.  Buckets are clipped to the days the other side can reach (scalar
subqueries over each side's first and last day, planned with the join rather
than collected first), so a far-off end cannot explode a row into years of
days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _day_span(start: Column, reach: Column, lo: Column, hi: Column) -> Column:
    first = F.greatest(F.to_date(start), lo)
    last = F.least(F.to_date(reach), hi)
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    owner: tuple[str, str],
    left_times: tuple[str, str],
    right_times: tuple[str, str],
) -> DataFrame:
    """Pairs of rows with equal owners whose intervals overlap.

    ``left`` interval ``[ls, le)`` and ``right`` interval with start ``a`` and end
    ``b`` overlap when ``ls < max(a, b)`` and ``le > a``; an inverted or empty
    right interval thus still counts at its start.  Both sides' times must be
    non-null.  Column names of the two sides must not clash.
    """
    lo_owner, ro_owner = owner
    ls, le = left_times
    rs, re = right_times
    l_reach = F.greatest(F.col(ls), F.col(le))
    r_reach = F.greatest(F.col(rs), F.col(re))
    l_lo = left.agg(F.min(F.to_date(F.col(ls)))).scalar()
    l_hi = left.agg(F.max(F.to_date(l_reach))).scalar()
    r_lo = right.agg(F.min(F.to_date(F.col(rs)))).scalar()
    r_hi = right.agg(F.max(F.to_date(r_reach))).scalar()
    lb = left.withColumn("_lbucket", F.explode(_day_span(F.col(ls), l_reach, r_lo, r_hi)))
    rb = right.withColumn("_rbucket", F.explode(_day_span(F.col(rs), r_reach, l_lo, l_hi)))
    joined = lb.join(rb, (F.col(lo_owner) == F.col(ro_owner)) & (F.col("_lbucket") == F.col("_rbucket")))
    first_common = F.greatest(F.to_date(F.col(ls)), F.to_date(F.col(rs)))
    keep = (F.col(ls) < r_reach) & (F.col(le) > F.col(rs)) & (F.col("_lbucket") == first_common)
    return joined.where(keep).drop("_lbucket", "_rbucket")


def _merged(spans: DataFrame, part: list[str]) -> DataFrame:
    """Union of the intervals ``[start, end]`` within each part: one row per maximal block."""
    earlier = Window.partitionBy(*part).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*part).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = spans.withColumn("_gap", F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("int"))
    return gap.withColumn("_block", F.sum("_gap").over(upto)).groupBy(*part, "_block").agg(
        F.min("start").alias("start"), F.max("end").alias("end")).drop("_block")


def merge_intervals(spans: DataFrame, owner: str) -> DataFrame:
    """Union of each owner's intervals: ``owner, start, end``, where no two blocks overlap or touch.

    Of intervals that start together only the longest counts, which is found
    before any row is shuffled.  The rest are merged day by day, and only the
    blocks this leaves are merged across days.  So an owner of very many
    intervals is spread over as many tasks as there are days, and the last step
    sees a number of rows that depends on the calendar's length.
    """
    longest = spans.groupBy(owner, "start").agg(F.max("end").alias("end"))
    by_day = _merged(longest.withColumn("_day", F.to_date("start")), [owner, "_day"])
    return _merged(by_day.drop("_day"), [owner])
