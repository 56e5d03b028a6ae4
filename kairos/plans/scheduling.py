"""Availability search and booking jobs over a folder of raw tables.

Each job reads the raw tables it needs with their declared schemas, runs as
one lazy plan, and returns the result without collecting it.  Jobs that
write (bookings, rejects) do so in separate functions, so a result can be
inspected or tested without side effects.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.functions.names import with_canonical_names
from kairos.functions.text import clock_label, menu_line
from kairos.functions.times import parse_day, parse_wallclock
from kairos.operators.availability import (
    bit,
    expand_free_slots,
    first_free_position,
    free_count,
    free_grid_rows,
    slot_start,
    testable_bits,
)
from kairos.operators.booking import book_rows, highest_id, highest_id_value, number_consecutively
from kairos.operators.requests import (
    booking_reason,
    distinct_requests,
    evaluate_requests,
    pair_invitees,
    search_reason,
)
from kairos.settings import DEFAULT_GRID, SlotGrid
from kairos.sources.loaders import load_bookings, load_calendar_entries
from kairos.sources.raw import read_raw

Source = Mapping[str, DataFrame]


def raw_table(spark: SparkSession, tables_dir: str, table: str, source: Source | None = None) -> DataFrame:
    """A raw table from the folder, or its replacement from ``source``.

    Replacements let the same job run over altered or restricted inputs,
    as the leak audit and the purpose-limited views do.
    """
    if source is not None and table in source:
        return source[table]
    return read_raw(spark, tables_dir, table)


@dataclass(frozen=True)
class SearchOptions:
    """How free time is searched.

    The defaults give the standard answer:
    ``check_last_slot`` off (the last slot of the day is always offered),
    ``include_overnight`` off (only entries starting on the day block) and
    ``include_bookings`` off (earlier bookings do not block).
    """

    grid: SlotGrid = DEFAULT_GRID
    check_last_slot: bool = False
    include_overnight: bool = False
    include_bookings: bool = False


DEFAULT_OPTIONS = SearchOptions()
STRICT_OPTIONS = SearchOptions(check_last_slot=True, include_overnight=True)


def calendar_times(spark: SparkSession, tables_dir: str, source: Source | None = None) -> DataFrame:
    """Calendar entries reduced to what scheduling reads: owner and parsed times.

    Titles and descriptions are never selected, so the scan reads neither.
    """
    raw = raw_table(spark, tables_dir, "calendar_entries", source)
    return raw.select(
        "user_name",
        parse_wallclock("start_time").alias("start_ts"),
        parse_wallclock("end_time").alias("end_ts"),
    )


def bookings_as_busy(spark: SparkSession, tables_dir: str, source: Source | None = None) -> DataFrame:
    """Earlier bookings as busy time of both players (readable times only).

    Exact repeats block the same slots, so they are not removed here; the
    mask OR makes them count once.
    """
    b = load_bookings(raw_table(spark, tables_dir, "bookings", source)).where(F.col("reason").isNull())
    return b.select(
        F.explode(F.array_distinct(F.array("player1", "player2"))).alias("user_name"),
        "start_ts",
        "end_ts",
    ).where(F.col("user_name").isNotNull())


def busy_source(spark: SparkSession, tables_dir: str, options: SearchOptions,
                source: Source | None = None) -> DataFrame:
    """Busy intervals the search honours: calendar entries, and bookings if asked."""
    cal = calendar_times(spark, tables_dir, source)
    if options.include_bookings:
        cal = cal.unionByName(bookings_as_busy(spark, tables_dir, source))
    return cal


def evaluated_requests(
    spark: SparkSession, tables_dir: str, options: SearchOptions = DEFAULT_OPTIONS, source: Source | None = None
) -> DataFrame:
    """Distinct meeting requests with their busy mask, health and free count.

    Only the request rows are de-duplicated.  Invitees are taken from the raw
    log: a resubmitted copy names the same people on the same day, and every
    per-request aggregate downstream (OR, max, min) ignores repeats, so the
    log is shuffled for de-duplication once, not twice.
    """
    raw = raw_table(spark, tables_dir, "meeting_requests", source)
    requests = distinct_requests(raw)
    return evaluate_requests(
        requests,
        pair_invitees(raw.withColumn("day", parse_day("meeting_date"))),
        busy_source(spark, tables_dir, options, source),
        options.grid,
        options.include_overnight,
        options.check_last_slot,
    )


def free_slots_and_rejects(
    spark: SparkSession, tables_dir: str, options: SearchOptions = DEFAULT_OPTIONS, source: Source | None = None
) -> tuple[DataFrame, DataFrame]:
    """Free slots of every accepted request, and the rejected requests with a reason."""
    ev = evaluated_requests(spark, tables_dir, options, source).withColumn("reason", search_reason())
    accepted = ev.where(F.col("reason").isNull()).select("request_id", "day", "busy")
    slots = expand_free_slots(accepted, options.grid, options.check_last_slot)
    rejects = ev.where(F.col("reason").isNotNull()).select("request_id", "reason")
    return slots, rejects


def free_slots(
    spark: SparkSession, tables_dir: str, options: SearchOptions = DEFAULT_OPTIONS, source: Source | None = None
) -> DataFrame:
    """For every two-person request, the grid slots on its date when neither
    invitee has a calendar entry, numbered 1, 2, ... in time order.

    Columns: ``request_id, slot_index, slot_start, slot_end``.
    """
    return free_slots_and_rejects(spark, tables_dir, options, source)[0]


def free_slots_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free slots where the last slot can be busy and overnight entries block."""
    return free_slots(spark, tables_dir, STRICT_OPTIONS)


def free_slots_with_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free slots where earlier bookings also count as busy time of both players."""
    return free_slots(spark, tables_dir, SearchOptions(include_bookings=True))


def free_slots_case_insensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free slots where all spellings of a name are one person (see :func:`any_spelling`)."""
    return free_slots(spark, tables_dir, source=any_spelling(spark, tables_dir))


def any_spelling(spark: SparkSession, tables_dir: str) -> Source:
    """The calendar and the request log with names in canonical form: NFC, trimmed, lower case.

    As a ``source`` it makes any job treat spellings that differ only in that as one
    person, :func:`free_slots_and_rejects` included.
    """
    return {"calendar_entries": with_canonical_names(read_raw(spark, tables_dir, "calendar_entries"), ("user_name",)),
            "meeting_requests": with_canonical_names(read_raw(spark, tables_dir, "meeting_requests"), ("player1", "player2"))}


def search_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that get no free slots: ``request_id, reason``."""
    return free_slots_and_rejects(spark, tables_dir)[1]


def request_outcomes(
    spark: SparkSession, tables_dir: str, options: SearchOptions = DEFAULT_OPTIONS, source: Source | None = None
) -> DataFrame:
    """Every distinct request with its booking ``reason`` (null when it can be booked).

    Only calendar entries make a player known, also where bookings count as busy time.
    """
    found = evaluated_requests(spark, tables_dir, options, source)
    if options.include_bookings:
        log = raw_table(spark, tables_dir, "meeting_requests", source).withColumn("day", parse_day("meeting_date"))
        owners = calendar_times(spark, tables_dir, source).select("user_name").distinct()
        unknown = pair_invitees(log).join(owners, ["user_name"], "left_anti").select("request_id").distinct()
        found = found.join(unknown.withColumn("_unknown", F.lit(True)), ["request_id"], "left").withColumn(
            "all_known", F.col("all_known") & F.col("_unknown").isNull()).drop("_unknown")
    return found.withColumn("reason", booking_reason())


def request_rejects(spark: SparkSession, tables_dir: str, source: Source | None = None) -> DataFrame:
    """Every request that cannot be booked, with the first failing check:
    ``bad_date``, ``bad_calendar_row``, ``bad_slot_index`` or ``unknown_player``."""
    return (
        request_outcomes(spark, tables_dir, source=source)
        .where(F.col("reason").isNotNull())
        .select("request_id", "reason")
    )


BOOKING_COLUMNS = ["id", "player1", "player2", "name", "description", "start_time", "end_time"]


def book_requested_slots(
    spark: SparkSession,
    tables_dir: str,
    options: SearchOptions = DEFAULT_OPTIONS,
    materialize: bool = True,
    source: Source | None = None,
    move_rows: bool = True,
) -> DataFrame:
    """New booking rows for every request that passes all checks.

    Each gets the chosen free slot, the title and description the scheduler
    builds, and id ``M + k``: ``M`` is the highest existing booking id (0 if
    none), ``k`` ranks the booked requests by ``request_id`` from 1.
    ``move_rows`` is that of :func:`number_consecutively`.
    Columns: ``request_id`` and the seven booking columns.
    """
    outcomes = request_outcomes(spark, tables_dir, options, source).where(F.col("reason").isNull())
    rows = book_rows(outcomes, options.grid).select(
        "request_id", "player1", "player2", "name", "description", "start_time", "end_time"
    )
    base = highest_id_value(raw_table(spark, tables_dir, "bookings", source))
    numbered = number_consecutively(rows, "request_id", base, materialize=materialize, move_rows=move_rows)
    return numbered.select("request_id", *BOOKING_COLUMNS)


def next_booking_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the highest booking id (0 if none) and the next id."""
    return highest_id(read_raw(spark, tables_dir, "bookings"))


def slot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every free slot with its clock text and menu line, such as ``[3] 12:00 PM``."""
    slots = free_slots(spark, tables_dir)
    clock = clock_label(F.col("slot_start"))
    return slots.select(
        "request_id", "slot_index", clock.alias("clock"), menu_line(F.col("slot_index"), clock).alias("line")
    )


def availability_menu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's free slots as one menu text, lines in slot order.

    The menu is assembled on each request's row: one optional line per grid
    position, present when that slot is free, joined with newlines
    (``concat_ws`` skips the absent ones).  A slot's clock text is the same
    on every day, so it is a constant of the plan.  No explode, no grouping.
    """
    grid = DEFAULT_GRID
    ev = evaluated_requests(spark, tables_dir).where(search_reason().isNull())
    eff = F.col("busy").bitwiseAND(F.lit(testable_bits(grid)))
    lines = []
    for k in range(grid.count):
        clock = clock_label(slot_start(F.lit(datetime.date(2000, 1, 1)), F.lit(k), grid))
        index = F.lit(k + 1) - F.bit_count(eff.bitwiseAND(F.lit((1 << k) - 1)))
        free = eff.bitwiseAND(F.lit(1 << k)) == 0
        lines.append(F.when(free, menu_line(index, clock)))
    return ev.select(
        "request_id",
        free_count(F.col("busy"), grid).alias("slot_count"),
        F.concat_ws("\n", *lines).alias("menu"),
    )


def free_slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted request: free and blocked slot counts and the first free start."""
    ev = evaluated_requests(spark, tables_dir).where(search_reason().isNull())
    first = slot_start(F.col("day"), first_free_position(F.col("busy")), DEFAULT_GRID)
    return ev.select(
        "request_id",
        F.col("free_count").cast("int").alias("free_count"),
        (F.lit(DEFAULT_GRID.count) - F.col("free_count")).cast("int").alias("blocked_count"),
        first.alias("first_free"),
    )


def free_slot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where neighbouring free slots of a request are more than one step apart.

    Each free slot is paired with the next free position of the same mask:
    the lowest clear bit above it.  All of it is bit arithmetic on the
    request's row, with no window or shuffle.
    """
    grid = DEFAULT_GRID
    ev = evaluated_requests(spark, tables_dir).where(search_reason().isNull()).select("request_id", "day", "busy")
    rows = free_grid_rows(ev, "busy", grid)
    eff = F.col("busy").bitwiseAND(F.lit(testable_bits(grid)))
    # Treat the slot itself and everything below it as taken, then find the lowest free bit.
    above = eff.bitwiseOR(bit(F.col("k") + 1) - 1)
    lowest = F.bitwise_not(above).bitwiseAND(above + 1)
    next_k = F.bit_count(lowest - 1)
    gaps = rows.withColumn("next_k", next_k).where(F.col("next_k") <= grid.last_index)
    gap = ((F.col("next_k") - F.col("k")) * grid.step_minutes).cast("long")
    return gaps.select(
        "request_id",
        "slot_index",
        slot_start(F.col("day"), F.col("next_k"), grid).alias("next_start"),
        gap.alias("gap_minutes"),
        (gap > grid.length_minutes).alias("is_gap"),
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable rows of every raw table counted by reason."""
    cal = load_calendar_entries(read_raw(spark, tables_dir, "calendar_entries")).select(
        F.lit("calendar_entries").alias("source"), "reason")
    book = load_bookings(read_raw(spark, tables_dir, "bookings")).select(
        F.lit("bookings").alias("source"), "reason")
    req = request_rejects(spark, tables_dir).select(F.lit("meeting_requests").alias("source"), "reason")
    return (
        cal.unionByName(book).unionByName(req)
        .where(F.col("reason").isNotNull())
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
