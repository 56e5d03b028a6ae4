"""Free-time search as equi-joins over per-person day masks.

A day's candidate slots form a fixed grid (09:00 to 23:00 every 30 minutes by
default).  Instead of testing every slot of every request against every busy
entry, each calendar entry is turned once into the set of grid slots it
blocks, kept as the bits of a 64-bit integer, and those bits are OR-ed per
(person, day).  A request then needs one equi-join per invitee on
``(user_name, day)`` and an OR of at most a few integers.  There is no
interval join, no nested loop and no per-request fan-out over entries, and
the calendar side is reduced map-side before it is shuffled, which also
absorbs heavily skewed names such as a shared desk account.

Blocking rule for a slot starting at ``s`` and an entry with start ``a`` and
end ``b``: blocked when ``s < max(a, b)`` and ``s + length > a``.  So touching
ends do not conflict, and an empty or inverted entry blocks only the slot
strictly containing its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kairos.functions.times import (
    MICROS_PER_MINUTE,
    add_minutes,
    ceil_div,
    day_start,
    floor_div,
    micros_between,
    micros_of_day,
)
from kairos.settings import DEFAULT_GRID, SlotGrid


def slot_start(day: Column | str, k: Column | str, grid: SlotGrid = DEFAULT_GRID) -> Column:
    """Start of grid slot ``k`` (zero-based) on ``day``."""
    k = F.col(k) if isinstance(k, str) else k
    return add_minutes(day_start(day), F.lit(grid.first_minute) + k * F.lit(grid.step_minutes))


def bit(n: Column) -> Column:
    """``1 << n`` as a long, for a column ``n``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), n.cast("int"))


def blocked_range(start_us: Column, reach_us: Column, grid: SlotGrid = DEFAULT_GRID) -> tuple[Column, Column]:
    """First and last grid positions blocked by one entry (empty when first > last).

    ``start_us`` and ``reach_us`` are the entry's start and ``max(start, end)``
    in microseconds from the day's midnight.  Slot ``k`` starts at
    ``F + k*P`` and is blocked when ``F + k*P < reach`` and
    ``F + k*P + L > start``, i.e. for ``k_lo <= k <= k_hi`` with
    ``k_lo = floor((start - F - L) / P) + 1`` and
    ``k_hi = ceil((reach - F) / P) - 1``, clamped to the grid.
    """
    first = grid.first_minute * MICROS_PER_MINUTE
    step = grid.step_minutes * MICROS_PER_MINUTE
    length = grid.length_minutes * MICROS_PER_MINUTE
    k_lo = F.greatest(floor_div(start_us - F.lit(first + length), step) + 1, F.lit(0).cast("long"))
    k_hi = F.least(ceil_div(reach_us - F.lit(first), step) - 1, F.lit(grid.last_index).cast("long"))
    return k_lo, k_hi


def range_bits(k_lo: Column, k_hi: Column) -> Column:
    """Bits ``k_lo..k_hi`` of a long, or 0 when the range is empty.

    The top bit is added last, so that position 62 doesn't overflow.
    """
    return F.when(k_lo <= k_hi, bit(k_hi) - bit(k_lo) + bit(k_hi)).otherwise(F.lit(0).cast("long"))


def block_mask(start_us: Column, reach_us: Column, grid: SlotGrid = DEFAULT_GRID) -> Column:
    """Bits of the grid slots blocked by one entry (see :func:`blocked_range`)."""
    return range_bits(*blocked_range(start_us, reach_us, grid))


def entry_spans(calendar: DataFrame) -> DataFrame:
    """Per loaded calendar row: owner, day of start, and validity flags.

    Input columns: ``user_name``, ``start_ts``, ``end_ts`` (parsed times,
    null when the text was invalid).  Rows with a null owner can never match
    an invitee and are dropped here.
    """
    return calendar.where(F.col("user_name").isNotNull()).select(
        "user_name",
        "start_ts",
        "end_ts",
        F.to_date("start_ts").alias("day"),
    )


def calendar_days(calendar: DataFrame, grid: SlotGrid = DEFAULT_GRID) -> DataFrame:
    """Busy slots and calendar health per (user_name, day of start).

    Returns ``user_name, day, mask, bad_end``.  ``mask`` ORs the slots blocked
    by the person's entries starting that day (00:00 inclusive to the next
    00:00 exclusive); ``bad_end`` is true when one of them has an unreadable
    end.  Entries whose start cannot be read are kept under a null ``day``, so
    that one aggregation of the calendar serves both :func:`day_masks` and
    :func:`person_flags`; the aggregation is partial on the map side, so a
    person with a huge calendar costs one row per day per task.

    The arithmetic is staged over a few projections so that each generated
    method stays small enough for the JIT compiler.
    """
    usable = F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    staged = entry_spans(calendar).select(
        "user_name",
        "day",
        usable.alias("_ok"),
        (F.col("start_ts").isNotNull() & F.col("end_ts").isNull()).alias("bad_end"),
        micros_of_day(F.col("start_ts")).alias("_a"),
        micros_between(F.col("day"), F.greatest(F.col("start_ts"), F.col("end_ts"))).alias("_r"),
    )
    k_lo, k_hi = blocked_range(F.col("_a"), F.col("_r"), grid)
    ranged = staged.select("user_name", "day", "_ok", "bad_end", k_lo.alias("_lo"), k_hi.alias("_hi"))
    mask = F.when(F.col("_ok"), range_bits(F.col("_lo"), F.col("_hi"))).otherwise(F.lit(0).cast("long"))
    return (
        ranged.select("user_name", "day", mask.alias("mask"), "bad_end")
        .groupBy("user_name", "day")
        .agg(F.bit_or("mask").alias("mask"), F.max("bad_end").alias("bad_end"))
    )


def day_masks(days: DataFrame) -> DataFrame:
    """Rows of :func:`calendar_days` for readable starts: ``user_name, day, mask, bad_end``."""
    return days.where(F.col("day").isNotNull())


def person_flags(days: DataFrame) -> DataFrame:
    """One row per person name that owns at least one entry.

    ``days`` holds rows of :func:`calendar_days`, or ``user_name, day, bad_end`` of
    single entries (repeats don't matter).

    ``bad_start`` is true when any of the person's entries, on any date, has
    an unreadable start; ``first_bad_end_day`` is the earliest start day of an
    entry with a readable start and an unreadable end.
    """
    return days.groupBy("user_name").agg(
        F.max(F.col("day").isNull()).alias("bad_start"),
        F.min(F.when(F.col("bad_end"), F.col("day"))).alias("first_bad_end_day"),
    )


def carried_reach(calendar: DataFrame, wanted: DataFrame) -> DataFrame:
    """Latest reach of entries that began before each wanted (user_name, day).

    ``wanted`` holds distinct ``user_name, day`` pairs.  For those that an entry of
    an earlier day reaches into, returns ``carry_us``: the latest end of such an
    entry, in microseconds from the wanted day's midnight.  The entry started
    before every slot of the day, so it blocks exactly the slots that start before
    its end.  Entries that end on the day they start reach no later one, so only
    the others are moved.

    This is an as-of lookup done with one window per person over distinct
    days only (entry days and wanted days), so its size is bounded by the
    calendar's date range and not by the number of entries or requests.
    """
    reach = (
        entry_spans(calendar)
        .where(F.to_date("end_ts") > F.col("day"))
        .groupBy("user_name", "day")
        .agg(F.max("end_ts").alias("reach"))
    )
    both = reach.select("user_name", "day", "reach", F.lit(False).alias("is_wanted")).unionByName(
        wanted.select("user_name", "day", F.lit(None).cast("timestamp_ntz").alias("reach"),
                      F.lit(True).alias("is_wanted"))
    )
    # A wanted day sorts before entries of the same day, so only earlier days count.
    before = Window.partitionBy("user_name").orderBy("day", F.col("is_wanted").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = both.withColumn("carried", F.max("reach").over(before))
    return (
        carried.where(F.col("is_wanted") & (F.col("carried") > day_start("day")))
        .select("user_name", "day", micros_between(F.col("day"), F.col("carried")).alias("carry_us"))
    )


def carry_mask(carry_us: Column, grid: SlotGrid = DEFAULT_GRID) -> Column:
    """Bits of the slots starting before ``carry_us`` (null gives no bits)."""
    first = grid.first_minute * MICROS_PER_MINUTE
    step = grid.step_minutes * MICROS_PER_MINUTE
    k_hi = F.least(ceil_div(carry_us - F.lit(first), step) - 1, F.lit(grid.last_index).cast("long"))
    bits = bit(k_hi + 1) - 1
    return F.when(carry_us.isNotNull() & (k_hi >= 0), bits).otherwise(F.lit(0).cast("long"))


def invitee_status(
    invitees: DataFrame,
    calendar: DataFrame,
    grid: SlotGrid = DEFAULT_GRID,
    include_overnight: bool = False,
    days: DataFrame | None = None,
) -> DataFrame:
    """Combine every invitee's busy slots and calendar health per request.

    ``invitees`` holds ``request_id, day, user_name`` rows with a valid day
    and a non-null name; repeated rows are harmless, since every aggregate
    here (OR, max, min) ignores repeats.  Returns one row per request that has
    invitees: ``busy`` (OR of the invitees' masks), ``bad_calendar`` (an
    invitee's calendar has an unreadable start anywhere, or an unreadable end
    on an entry that can reach the day) and ``all_known`` (every invitee owns
    at least one entry).

    With ``include_overnight`` entries that began on earlier days also block,
    and an unreadable end on any entry starting on or before the day rejects.
    ``days`` may pass in :func:`calendar_days` computed once for many batches.
    """
    days = days if days is not None else calendar_days(calendar, grid)
    masks = day_masks(days)
    if include_overnight:
        # Unreadable ends of any day count here. Straight from the entries, a task sends
        # one row per person instead of one per person and day.
        entries = entry_spans(calendar)
        flags = person_flags(entries.withColumn("bad_end", F.col("day").isNotNull() & F.col("end_ts").isNull()))
    else:
        flags = person_flags(days)
    joined = invitees.join(masks, ["user_name", "day"], "left").join(flags, ["user_name"], "left")
    mask = F.coalesce(F.col("mask"), F.lit(0).cast("long"))
    bad = F.coalesce(F.col("bad_start"), F.lit(False)) | F.coalesce(F.col("bad_end"), F.lit(False))
    if include_overnight:
        wanted = invitees.select("user_name", "day").distinct()
        carry = carried_reach(calendar, wanted)
        joined = joined.join(carry, ["user_name", "day"], "left")
        mask = mask.bitwiseOR(carry_mask(F.col("carry_us"), grid))
        bad = bad | F.coalesce(F.col("first_bad_end_day") <= F.col("day"), F.lit(False))
    return joined.groupBy("request_id").agg(
        F.bit_or(mask).alias("busy"),
        F.max(bad).alias("bad_calendar"),
        F.min(F.col("bad_start").isNotNull()).alias("all_known"),
    )


def testable_bits(grid: SlotGrid = DEFAULT_GRID, check_last_slot: bool = False) -> int:
    """Grid bits a busy entry may clear; the last slot is always offered by default."""
    return grid.full_mask if check_last_slot else grid.full_mask & ~(1 << grid.last_index)


def free_count(busy: Column, grid: SlotGrid = DEFAULT_GRID, check_last_slot: bool = False) -> Column:
    """Number of free slots left by a busy mask."""
    effective = busy.bitwiseAND(F.lit(testable_bits(grid, check_last_slot)))
    return (F.lit(grid.count) - F.bit_count(effective)).cast("int")


def effective_busy(busy: Column, grid: SlotGrid = DEFAULT_GRID, check_last_slot: bool = False) -> Column:
    """Busy bits the search honours."""
    return busy.bitwiseAND(F.lit(testable_bits(grid, check_last_slot)))


def first_free_position(busy: Column, grid: SlotGrid = DEFAULT_GRID, check_last_slot: bool = False) -> Column:
    """Zero-based position of the earliest free slot, null when none is free.

    The lowest clear bit of the mask is the lowest set bit of its complement;
    counting the bits below it gives its position.
    """
    eff = effective_busy(busy, grid, check_last_slot)
    lowest = F.bitwise_not(eff).bitwiseAND(eff + 1)
    k = F.bit_count(lowest - 1)
    return F.when(k <= grid.last_index, k)


def free_positions(busy: str = "busy", grid: SlotGrid = DEFAULT_GRID, check_last_slot: bool = False) -> Column:
    """Array of the free grid positions a busy mask leaves, in time order."""
    eff = effective_busy(F.col(busy), grid, check_last_slot)
    return F.filter(F.sequence(F.lit(0), F.lit(grid.last_index)), lambda k: eff.bitwiseAND(bit(k)) == 0)


def free_grid_rows(df: DataFrame, busy: str = "busy", grid: SlotGrid = DEFAULT_GRID,
                   check_last_slot: bool = False) -> DataFrame:
    """One row per free grid position of each input row, with ``k`` and ``slot_index``.

    ``slot_index`` (from 1) counts the free slots up to and including ``k``,
    i.e. ``k + 1`` minus the busy bits below ``k``.  Explode, filter and
    bit counting all run in generated code; no shuffle, no window.
    """
    eff = effective_busy(F.col(busy), grid, check_last_slot)
    rows = df.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(grid.last_index))))
    below = eff.bitwiseAND(bit(F.col("k")) - 1)
    return rows.where(F.call_function("shiftright", eff, F.col("k")).bitwiseAND(F.lit(1)) == 0).withColumn(
        "slot_index", (F.col("k") + 1 - F.bit_count(below)).cast("int")
    )


def expand_free_slots(
    accepted: DataFrame, grid: SlotGrid = DEFAULT_GRID, check_last_slot: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per free slot of each accepted request, numbered in time order.

    ``accepted`` holds ``request_id, day, busy``.  The expansion is a narrow
    explode of at most ``grid.count`` positions per request: no shuffle
    and no window.
    """
    rows = free_grid_rows(accepted.select("request_id", "day", "busy", *keep), "busy", grid, check_last_slot)
    start = slot_start(F.col("day"), F.col("k"), grid)
    return rows.select(
        "request_id",
        "slot_index",
        start.alias("slot_start"),
        add_minutes(start, grid.length_minutes).alias("slot_end"),
        *keep,
    )
