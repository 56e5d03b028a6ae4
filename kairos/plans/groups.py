"""Group scheduling: one common free slot for any number of invitees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.operators.availability import (
    calendar_days, day_masks, effective_busy, expand_free_slots, first_free_position, free_positions, slot_start)
from kairos.operators.requests import clean_group_requests, evaluate_requests, group_invitees, search_reason
from kairos.plans.scheduling import DEFAULT_OPTIONS, SearchOptions, busy_source
from kairos.functions.times import add_minutes
from kairos.sources.raw import read_raw


def evaluated_groups(spark: SparkSession, tables_dir: str, options: SearchOptions = DEFAULT_OPTIONS,
                     groups: DataFrame | None = None) -> DataFrame:
    """Group requests with every invitee's busy slots combined.

    Each distinct invitee is one equi-join row, so a group of any size costs
    one row per invitee and never pairs invitees with each other.
    """
    raw = groups if groups is not None else read_raw(spark, tables_dir, "group_requests")
    g = clean_group_requests(raw)
    ev = evaluate_requests(
        g, group_invitees(g), busy_source(spark, tables_dir, options), options.grid,
        options.include_overnight, options.check_last_slot,
    )
    return ev.withColumn("reason", search_reason())


def group_free_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every free slot of each accepted group request, numbered in time order."""
    ev = evaluated_groups(spark, tables_dir).where(F.col("reason").isNull())
    return expand_free_slots(ev.select("request_id", "day", "busy"))


def group_request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group requests that get no slots: ``bad_date`` or ``bad_calendar_row``."""
    ev = evaluated_groups(spark, tables_dir)
    return ev.where(F.col("reason").isNotNull()).select("request_id", "reason")


def best_slots(ev: DataFrame, options: SearchOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Earliest common free slot of each accepted group request."""
    grid = options.grid
    first = slot_start(F.col("day"), first_free_position(F.col("busy"), grid, options.check_last_slot), grid)
    return ev.where(F.col("reason").isNull()).select(
        "request_id",
        first.alias("slot_start"),
        add_minutes(first, grid.length_minutes).alias("slot_end"),
        F.col("invitee_count").cast("int").alias("invitee_count"),
    ).where(F.col("slot_start").isNotNull())


def group_best_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most suitable time for each group: its earliest common free slot."""
    return best_slots(evaluated_groups(spark, tables_dir))


def group_weekly_slots(spark: SparkSession, tables_dir: str, weeks: int = 4) -> DataFrame:
    """Slots that suit a whole group at the same time of day on ``weeks`` weeks in a row.

    A request's busy slots are combined over all its days just as over its
    invitees, and an unusable entry that matters on any of the days rejects it.
    Columns: ``request_id, slot_index, first_start, last_start``.
    """
    g = clean_group_requests(read_raw(spark, tables_dir, "group_requests"))
    later = F.explode(F.sequence(F.lit(0), F.lit(7 * (weeks - 1)), F.lit(7))).alias("later")
    invitees = group_invitees(g).select("request_id", "day", "user_name", later).withColumn("day", F.date_add("day", "later")).drop("later")
    ev = evaluate_requests(g, invitees, busy_source(spark, tables_dir, DEFAULT_OPTIONS))
    slots = expand_free_slots(ev.where(search_reason().isNull()).select("request_id", "day", "busy"))
    return slots.select("request_id", "slot_index", F.col("slot_start").alias("first_start"),
                        add_minutes("slot_start", 7 * 24 * 60 * (weeks - 1)).alias("last_start"))


def group_best_slot_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every common free slot of a group, those first where most invitees also have a free slot next to it.

    Each invitee is one row with a bit per slot; the bits are summed per group,
    so there is no row per invitee and slot.
    Columns: ``request_id, rank, slot_start, slot_end, room_count``.
    """
    grid = DEFAULT_OPTIONS.grid
    g = clean_group_requests(read_raw(spark, tables_dir, "group_requests"))
    calendar = busy_source(spark, tables_dir, DEFAULT_OPTIONS)
    days = calendar_days(calendar, grid)
    ev = evaluate_requests(g, group_invitees(g), calendar, grid, days=days).where(search_reason().isNull())
    free = F.bitwise_not(effective_busy(F.coalesce("mask", F.lit(0).cast("long")), grid)).bitwiseAND(F.lit(grid.full_mask))
    own = group_invitees(g).join(day_masks(days), ["user_name", "day"], "left").select(
        "request_id", F.shiftleft(free, 1).bitwiseOR(F.shiftright(free, 1)).alias("room"))
    rooms = own.groupBy("request_id").agg(F.array(
        *(F.sum(F.shiftright("room", k).bitwiseAND(F.lit(1))).cast("int") for k in range(grid.count))).alias("rooms"))
    room = lambda k: F.coalesce(F.get("rooms", k), F.lit(0))
    order = F.array_sort(F.transform(free_positions("busy", grid), lambda k: F.struct((-room(k)).alias("less"), k.alias("k"))))
    ranked = ev.join(rooms, ["request_id"], "left").select("request_id", "day", F.posexplode(order).alias("place", "slot"))
    start = slot_start("day", F.col("slot.k"), grid)
    return ranked.select("request_id", (F.col("place") + 1).alias("rank"), start.alias("slot_start"),
                         add_minutes(start, grid.length_minutes).alias("slot_end"), (-F.col("slot.less")).alias("room_count"))
