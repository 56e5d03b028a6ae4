"""Lookups and checks over the raw tables: entries, names, requests and bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kairos.functions.names import canonical_name
from kairos.functions.text import booking_description, booking_title
from kairos.functions.times import (
    MICROS_PER_MINUTE,
    add_minutes,
    epoch_millis,
    floor_div,
    micros_between,
    micros_of_day,
    parse_wallclock,
)
from kairos.operators.availability import blocked_range, calendar_days, first_free_position, free_count, slot_start
from kairos.operators.intervals import overlap_join
from kairos.operators.policy import attach_labels, label_map, resolve_labels, table_columns
from kairos.operators.requests import (
    clean_group_requests,
    distinct_requests,
    group_invitees,
    pair_invitees,
)
from kairos.settings import DEFAULT_GRID, LABEL_ANY, LABEL_SECRET
from kairos.sources.loaders import (
    load_bookings as parse_bookings,
    load_calendar_entries as parse_calendar_entries,
    load_group_requests as parse_group_requests,
    load_meeting_requests as parse_meeting_requests,
)
from kairos.sources.raw import read_raw

# Keyword of the follow-on example: the slot right after someone's lecture.
DEFAULT_KEYWORD = "lecture"
# Most pairs of a request and an entry that one part of a person's day makes, about.
PAIRS_PER_PART = 4_000_000


def load_calendar_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar entry with parsed times and a reason when unusable."""
    return parse_calendar_entries(read_raw(spark, tables_dir, "calendar_entries"))


def load_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored booking with parsed times and a reason when unreadable.

    Each column carries its privacy label; parsed times have those of their texts.
    """
    raw = read_raw(spark, tables_dir, "bookings")
    columns = table_columns(spark, {"bookings": raw.columns})
    labels = label_map(resolve_labels(columns, read_raw(spark, tables_dir, "column_labels")), "bookings")
    times = {"start_ts": labels["start_time"], "end_ts": labels["end_time"]}
    worst = LABEL_SECRET if LABEL_SECRET in times.values() else LABEL_ANY
    return attach_labels(parse_bookings(raw), labels | times | {"reason": worst})


def load_meeting_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per meeting request with its wanted day parsed."""
    return parse_meeting_requests(read_raw(spark, tables_dir, "meeting_requests"))


def load_group_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group requests with the day parsed and the invitee list cleaned."""
    return parse_group_requests(read_raw(spark, tables_dir, "group_requests"))


def _calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "calendar_entries")


def busiest_person(calendar: DataFrame) -> Column:
    """Name with the most entries (ties by name), as a scalar subquery."""
    top = (
        calendar.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .count()
        .orderBy(F.desc("count"), "user_name")
        .limit(1)
        .select("user_name")
    )
    return top.scalar()


def busiest_day(calendar: DataFrame) -> Column:
    """Day on which the most entries start (ties by date), as a scalar subquery."""
    top = (
        calendar.select(F.to_date(parse_wallclock("start_time")).alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .count()
        .orderBy(F.desc("count"), "day")
        .limit(1)
        .select("day")
    )
    return top.scalar()


def _param(value, default: Column) -> Column:
    return F.lit(value) if value is not None else default


def person_entries(spark: SparkSession, tables_dir: str, person: str | None = None) -> DataFrame:
    """All entries of one person, by exact name, on any date, without titles.

    Without ``person`` the person with the most entries is shown.
    """
    cal = _calendar(spark, tables_dir)
    who = _param(person, busiest_person(cal))
    return cal.where(F.col("user_name") == who).select(
        "id",
        "user_id",
        "user_name",
        parse_wallclock("start_time").alias("start_ts"),
        parse_wallclock("end_time").alias("end_ts"),
    )


def day_entries(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Entries whose readable start falls on ``day`` (the busiest day by default).

    Uses a range on the parsed start so entries running past midnight are
    included and entries that began earlier are not.  A given day is also
    compared with the raw text, which lets the scan skip other days.
    """
    cal = _calendar(spark, tables_dir)
    d = F.lit(day).cast("date") if day is not None else busiest_day(cal)
    if day is not None:
        cal = cal.where(F.col("start_time").startswith(d.cast("string")))
    start = parse_wallclock("start_time")
    midnight = d.cast("timestamp_ntz")
    return cal.where((start >= midnight) & (start < add_minutes(midnight, 24 * 60))).select(
        "id", "user_name", start.alias("start_ts"), parse_wallclock("end_time").alias("end_ts")
    )


def _keyword_person(cal: DataFrame, keyword: str) -> Column:
    """Name with the most entries whose title holds ``keyword``, as a scalar subquery."""
    top = (
        cal.where(F.col("user_name").isNotNull() & F.col("name").contains(keyword))
        .groupBy("user_name")
        .count()
        .orderBy(F.desc("count"), "user_name")
        .limit(1)
        .select("user_name")
    )
    return top.scalar()


def keyword_entries(
    spark: SparkSession, tables_dir: str, person: str | None = None, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """One person's entries whose title contains ``keyword``, case-sensitively.

    The result reads confidential titles and is itself confidential.  Without
    ``person`` the person with the most matching entries is used.
    """
    cal = _calendar(spark, tables_dir)
    who = _param(person, _keyword_person(cal, keyword))
    return cal.where((F.col("user_name") == who) & F.col("name").contains(keyword)).select(
        "id",
        "name",
        parse_wallclock("start_time").alias("start_ts"),
        parse_wallclock("end_time").alias("end_ts"),
    )


def follow_on_slots(calendar: DataFrame, keyword: str = DEFAULT_KEYWORD, length_minutes: int = 30) -> DataFrame:
    """Per person: the slot right after their lowest-id entry whose title holds
    ``keyword`` and whose end is readable, with no conflict check.

    ``calendar`` is raw calendar text.  The aggregation is partial on the map
    side, so a person with many entries costs one row per task.
    """
    cand = calendar.where(
        F.col("user_name").isNotNull() & F.col("name").contains(keyword)
    ).select("user_name", "id", parse_wallclock("end_time").alias("end_ts")).where(F.col("end_ts").isNotNull())
    first = cand.groupBy("user_name").agg(F.min_by("end_ts", "id").alias("slot_start"))
    return first.select(
        "user_name",
        "slot_start",
        add_minutes(F.col("slot_start"), length_minutes).alias("slot_end"),
        F.lit(LABEL_SECRET).alias("label"),
    )


def follow_on_slot(
    spark: SparkSession, tables_dir: str, person: str | None = None, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """The 30 minutes after a person's first entry whose title holds ``keyword``.

    Labelled ``secret``: which row is chosen depends on a confidential title.
    """
    cal = _calendar(spark, tables_dir)
    who = _param(person, _keyword_person(cal, keyword))
    return follow_on_slots(cal.where(F.col("user_name") == who), keyword)


def person_first_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per exact person name: the one with the lowest id, as stored."""
    cal = _calendar(spark, tables_dir).where(F.col("user_name").isNotNull())
    cols = ["id", "user_id", "name", "description", "start_time", "end_time"]
    first = cal.groupBy("user_name").agg(F.min_by(F.struct(*cols), "id").alias("e"))
    return first.select("user_name", *[F.col("e")[c].alias(c) for c in cols])


def known_names(calendar: DataFrame) -> DataFrame:
    """Distinct non-null names owning at least one entry."""
    return calendar.where(F.col("user_name").isNotNull()).select("user_name").distinct()


def player_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: whether each player owns at least one entry, by exact name."""
    req = distinct_requests(read_raw(spark, tables_dir, "meeting_requests"))
    names = known_names(_calendar(spark, tables_dir))
    k1 = names.select(F.col("user_name").alias("player1"), F.lit(True).alias("player1_known"))
    k2 = names.select(F.col("user_name").alias("player2"), F.lit(True).alias("player2_known"))
    out = req.join(k1, ["player1"], "left").join(k2, ["player2"], "left")
    return out.select(
        "request_id",
        F.coalesce("player1_known", F.lit(False)).alias("player1_known"),
        F.coalesce("player2_known", F.lit(False)).alias("player2_known"),
    )


def booking_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking title and description of every request, before any validation."""
    req = distinct_requests(read_raw(spark, tables_dir, "meeting_requests"))
    return req.select(
        "request_id",
        booking_title(F.col("meeting_name"), F.col("player1"), F.col("player2")).alias("name"),
        booking_description(F.col("meeting_description")).alias("description"),
    )


def duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries repeating another entry's full content under a different id.

    Only rows whose content hash occurs twice or more are shuffled with
    their text; the rest move as (hash, count) pairs.  Groups are then formed
    on the exact content, nulls equal to nulls.
    """
    cal = _calendar(spark, tables_dir)
    content = ["user_id", "user_name", "name", "description", "start_time", "end_time"]
    hashed = cal.withColumn("_h", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in content],
                                             *[F.col(c).isNull() for c in content]))
    repeated = hashed.groupBy("_h").count().where(F.col("count") >= 2).select("_h")
    cand = hashed.join(repeated, ["_h"], "left_semi")
    groups = cand.groupBy("_h", *content).agg(
        F.min("id").alias("keep_id"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return groups.where(F.size("ids") >= 2).select(
        "keep_id",
        (F.size("ids") - 1).cast("int").alias("dup_count"),
        F.slice("ids", 2, F.size("ids")).alias("dup_ids"),
    )


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only in case, surrounding spaces or Unicode form.

    Spellings are counted per exact text first (calendar rows, distinct
    requests), so the Python normalisation runs once per distinct spelling.
    """
    cal = _calendar(spark, tables_dir).where(F.col("user_name").isNotNull())
    entry_counts = cal.groupBy(F.col("user_name").alias("spelling")).agg(F.count(F.lit(1)).alias("entry_rows"))
    req = read_raw(spark, tables_dir, "meeting_requests")
    named = req.select(
        "request_id", F.explode(F.array_distinct(F.array("player1", "player2"))).alias("spelling")
    ).where(F.col("spelling").isNotNull())
    request_counts = named.distinct().groupBy("spelling").agg(F.count(F.lit(1)).alias("request_rows"))
    spellings = entry_counts.join(request_counts, ["spelling"], "full").select(
        "spelling",
        F.coalesce("entry_rows", F.lit(0)).cast("long").alias("entry_rows"),
        F.coalesce("request_rows", F.lit(0)).cast("long").alias("request_rows"),
    ).withColumn("canonical", canonical_name(F.col("spelling")))
    per_canonical = Window.partitionBy("canonical")
    return (
        spellings.withColumn("_n", F.count(F.lit(1)).over(per_canonical))
        .where(F.col("_n") >= 2)
        .select("canonical", "spelling", "entry_rows", "request_rows")
    )


def entry_time_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day text, epoch milliseconds and whole-minute duration of each entry.

    Each output is null only when a time that it is made from can't be read.
    """
    cal = _calendar(spark, tables_dir)
    s = parse_wallclock("start_time")
    e = parse_wallclock("end_time")
    diff = micros_between(F.to_date(s), e) - micros_of_day(s)
    minutes = F.signum(diff).cast("long") * floor_div(F.abs(diff), MICROS_PER_MINUTE)
    return cal.select(
        "id",
        F.to_date(s).cast("string").alias("start_day"),
        epoch_millis(s).alias("start_ms"),
        epoch_millis(e).alias("end_ms"),
        minutes.alias("duration_min"),
    )


def request_invitees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid request: its day and each distinct invitee name."""
    req = distinct_requests(read_raw(spark, tables_dir, "meeting_requests"))
    return pair_invitees(req).select("request_id", "day", "user_name")


def group_request_invitees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invitees of every group request, with day, place in the list
    and whether the invitee is the organizer.  Computed within each row."""
    g = clean_group_requests(read_raw(spark, tables_dir, "group_requests"))
    placed = F.transform("people", lambda p: F.struct(p.alias("user_name"),
                                                     F.array_position("invitees", p).cast("int").alias("position")))
    return g.select("request_id", "day", "organizer", F.explode(placed).alias("p")).select(
        "request_id",
        F.col("p.user_name").alias("user_name"),
        "day",
        F.col("p.position").alias("position"),
        F.coalesce(F.col("p.user_name") == F.col("organizer"), F.lit(False)).alias("is_organizer"),
    )


def busy_entries(invitees: DataFrame, calendar: DataFrame) -> DataFrame:
    """Invitee entries starting on a requested day, each with the ``requests`` it matters to.

    Requests are listed once per person and day, so the join makes a row per
    entry, not per pair; ``F.inline("requests")`` then gives the pairs, with
    those of one entry in a row, which stores them in little space.  A shared
    account can have thousands of requests and entries on one day: the entries
    of such a day are dealt over several parts, each with a copy of the list.
    """
    key = ["user_name", "day"]
    entries = calendar.select(
        F.col("id").alias("entry_id"),
        "user_name",
        parse_wallclock("start_time").alias("start_ts"),
        parse_wallclock("end_time").alias("end_ts"),
    ).where(F.col("start_ts").isNotNull() & F.col("user_name").isNotNull())
    entries = entries.withColumn("day", F.to_date("start_ts"))
    wanted = invitees.groupBy(*key).agg(F.collect_list(F.struct("request_id")).alias("requests"))
    counts = entries.groupBy(*key).agg(F.count(F.lit(1)).alias("entries"))
    sized = wanted.join(counts, key).select(
        *key, "requests", F.ceil(F.size("requests") * F.col("entries") / PAIRS_PER_PART).alias("parts"))
    crowded = sized.where(F.col("parts") > 1).select(*key, "parts")
    dealt = entries.join(F.broadcast(crowded), key, "left").select(
        *entries.columns, F.pmod(F.xxhash64("entry_id", "start_ts"), F.coalesce("parts", F.lit(1))).alias("part"))
    copied = sized.select(*key, "requests", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return dealt.join(copied, [*key, "part"]).select("day", "entry_id", "user_name", "start_ts", "end_ts", "requests")


def request_busy_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request paired with every invitee entry starting on its day."""
    req = distinct_requests(read_raw(spark, tables_dir, "meeting_requests"))
    found = busy_entries(pair_invitees(req), _calendar(spark, tables_dir))
    return found.select(F.inline("requests"), "entry_id", "user_name", "start_ts", "end_ts")


def slot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All candidate slots of every request with a valid day."""
    req = distinct_requests(read_raw(spark, tables_dir, "meeting_requests")).where(F.col("day").isNotNull())
    grid = DEFAULT_GRID
    g = req.select("request_id", "day", F.explode(F.sequence(F.lit(0), F.lit(grid.last_index))).alias("k"))
    start = slot_start(F.col("day"), F.col("k"), grid)
    return g.select(
        "request_id",
        (F.col("k") + 1).cast("int").alias("grid_index"),
        start.alias("slot_start"),
        add_minutes(start, grid.length_minutes).alias("slot_end"),
    )


def slot_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate slot an invitee entry blocks, with the blocking entry.

    Each entry's blocked slots are a contiguous range of grid positions, so
    they are enumerated directly instead of testing all slots, once for all
    requests that the entry matters to.
    """
    grid = DEFAULT_GRID
    req = distinct_requests(read_raw(spark, tables_dir, "meeting_requests"))
    be = busy_entries(pair_invitees(req), _calendar(spark, tables_dir)).where(F.col("end_ts").isNotNull())
    staged = be.select(
        "requests", "day", "entry_id",
        micros_of_day(F.col("start_ts")).alias("_a"),
        micros_between(F.col("day"), F.greatest("start_ts", "end_ts")).alias("_r"),
    )
    k_lo, k_hi = blocked_range(F.col("_a"), F.col("_r"), grid)
    # The last slot of the day is never blocked.
    ranged = staged.select("requests", "day", "entry_id", k_lo.alias("_lo"),
                           F.least(k_hi, F.lit(grid.last_index - 1).cast("long")).alias("_hi"))
    ks = F.when(F.col("_lo") <= F.col("_hi"), F.sequence("_lo", "_hi")).otherwise(F.array().cast("array<bigint>"))
    slots = ranged.select("requests", "day", "entry_id", F.explode(ks).alias("k"))
    starts = slots.select("requests", slot_start(F.col("day"), F.col("k"), grid).alias("slot_start"), "entry_id")
    return starts.select(F.inline("requests"), "slot_start", "entry_id")


def person_day_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person and day with entries: free slots left and the first free one."""
    grid = DEFAULT_GRID
    cal = _calendar(spark, tables_dir).select(
        "user_name", parse_wallclock("start_time").alias("start_ts"), parse_wallclock("end_time").alias("end_ts")
    )
    days = calendar_days(cal, grid).where(F.col("day").isNotNull())
    first = first_free_position(F.col("mask"), grid)
    return days.select(
        "user_name",
        "day",
        free_count(F.col("mask"), grid).alias("free_count"),
        slot_start(F.col("day"), first, grid).alias("first_free"),
        F.col("bad_end").alias("has_bad_row"),
    )


def _valid_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw(spark, tables_dir, "bookings").dropDuplicates()
    return parse_bookings(raw).where(F.col("reason").isNull())


def double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players held by two or more distinct bookings starting at the same time."""
    b = _valid_bookings(spark, tables_dir)
    per_player = b.select(
        "id", "start_ts", F.explode(F.array_distinct(F.array("player1", "player2"))).alias("player")
    ).where(F.col("player").isNotNull())
    g = per_player.groupBy("player", "start_ts").agg(
        F.count(F.lit(1)).cast("int").alias("booking_count"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    )
    return g.where(F.col("booking_count") >= 2).select("player", "start_ts", "booking_count", "ids")


def booking_calendar_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing bookings that overlap a calendar entry of either player."""
    b = _valid_bookings(spark, tables_dir)
    per_player = b.select(
        F.col("id").alias("booking_id"),
        F.explode(F.array_distinct(F.array("player1", "player2"))).alias("player"),
        F.col("start_ts").alias("booking_start"),
        F.col("end_ts").alias("booking_end"),
    ).where(F.col("player").isNotNull())
    entries = parse_calendar_entries(_calendar(spark, tables_dir)).where(
        F.col("reason").isNull() & F.col("user_name").isNotNull()
    ).select(F.col("id").alias("entry_id"), "user_name", "start_ts", "end_ts")
    pairs = overlap_join(per_player, entries, ("player", "user_name"),
                         ("booking_start", "booking_end"), ("start_ts", "end_ts"))
    return pairs.select("booking_id", "player", "booking_start", "booking_end", "entry_id").distinct()
