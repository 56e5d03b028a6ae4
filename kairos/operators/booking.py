"""Booking rows: the chosen slot, titles and consecutive ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.text import booking_description, booking_title
from kairos.functions.times import add_minutes
from kairos.operators.availability import free_grid_rows, slot_start
from kairos.settings import DEFAULT_GRID, SlotGrid, shared_dir


def highest_id(bookings: DataFrame) -> DataFrame:
    """One row: ``max_id`` (highest non-null id, 0 if none) and ``next_id``."""
    return bookings.agg(F.coalesce(F.max("id"), F.lit(0).cast("long")).alias("max_id")).select(
        "max_id", (F.col("max_id") + 1).alias("next_id")
    )


def highest_id_value(bookings: DataFrame) -> Column:
    """The highest non-null booking id (0 if none) as a scalar subquery.

    Spark evaluates it once per query, not per row.
    """
    return bookings.agg(F.coalesce(F.max("id"), F.lit(0).cast("long"))).scalar()


def chosen_slot(evaluated: DataFrame, grid: SlotGrid = DEFAULT_GRID) -> DataFrame:
    """Add ``start_time`` and ``end_time`` of each request's chosen free slot.

    Only requests whose ``slot_index`` names a free slot keep a row: the
    free positions are expanded in place and the chosen one is kept.
    """
    free = free_grid_rows(evaluated.withColumnRenamed("slot_index", "_chosen"), "busy", grid)
    picked = free.where(F.col("slot_index") == F.col("_chosen")).drop("slot_index").withColumnRenamed(
        "_chosen", "slot_index")
    start = slot_start(F.col("day"), F.col("k"), grid)
    return picked.withColumn("start_time", start).withColumn(
        "end_time", add_minutes(F.col("start_time"), grid.length_minutes)
    ).drop("k")


def titled(requests: DataFrame) -> DataFrame:
    """Add the booking ``name`` and ``description`` built from the request."""
    return requests.withColumn(
        "name", booking_title(F.col("meeting_name"), F.col("player1"), F.col("player2"))
    ).withColumn("description", booking_description(F.col("meeting_description")))


def number_consecutively(
    df: DataFrame, order_col: str, base: Column, id_col: str = "id", materialize: bool = True,
    move_rows: bool = True,
) -> DataFrame:
    """Give rows ids ``base + 1, base + 2, ...`` in ``order_col`` order, distributed.

    A global ``row_number`` would pull every row into one task.  Instead the
    rows are range-partitioned and sorted on ``order_col``; each row's place
    within its partition comes from ``monotonically_increasing_id`` (partition
    number in the upper 31 bits, position in the lower 33 bits), and each
    partition's offset is the running total of the partition sizes, a table
    with one row per partition that is small enough to broadcast.

    ``order_col`` must be unique.  With ``materialize`` the numbered rows are
    checkpointed to the session's checkpoint folder, so a lost executor
    cannot renumber rows between the counting and the use.

    With ``move_rows`` off the rows are checkpointed where they are, only
    ``order_col`` is range-partitioned, and the ids are joined to the rows.  That
    moves less when users of the result seldom read the rows' wide columns, and
    is no gain when they always do.
    """
    low_bits = (1 << 33) - 1
    keys = df
    if not move_rows:
        shared_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
        keys = df.select(order_col)
    ranged = (
        keys.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(low_bits)))
        .drop("_mid")
    )
    if materialize:
        shared_dir(df.sparkSession)
        ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), ["_part"])
    numbered = numbered.withColumn(id_col, base + F.col("_offset") + F.col("_pos") + 1).drop(
        "_part", "_pos", "_offset"
    )
    if move_rows:
        return numbered
    ids = numbered.withColumnRenamed(order_col, "_key")
    return df.join(ids, F.col(order_col).eqNullSafe(F.col("_key"))).drop("_key")


def book_rows(evaluated: DataFrame, grid: SlotGrid = DEFAULT_GRID) -> DataFrame:
    """Booking fields for each request: chosen slot, players, title and text."""
    return titled(chosen_slot(evaluated, grid))
