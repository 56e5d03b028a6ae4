"""Meeting and group requests: cleaning, invitee lists and the reason a request fails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.functions.times import parse_day
from kairos.operators.availability import free_count, invitee_status
from kairos.settings import DEFAULT_GRID, SlotGrid

# Reasons a request is not answered, in the order they are checked.
BAD_DATE = "bad_date"
BAD_CALENDAR_ROW = "bad_calendar_row"
BAD_SLOT_INDEX = "bad_slot_index"
UNKNOWN_PLAYER = "unknown_player"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` with the parsed ``day``.

    The intake log may hold exact resubmissions of a request; copies are
    identical, so any one stands.  ``day`` is null unless ``meeting_date`` is
    exact ``yyyy-MM-dd`` text of a real day.
    """
    return requests.dropDuplicates(["request_id"]).withColumn("day", parse_day("meeting_date"))


def pair_invitees(requests: DataFrame) -> DataFrame:
    """``request_id, day, user_name`` of requests with a valid day.

    Invitees are the non-null players, kept exactly as written; a request
    naming one person twice gives one row.  Rows are distinct when the
    requests are; repeated copies of a request repeat its rows.
    """
    return (
        requests.where(F.col("day").isNotNull())
        .select(
            "request_id",
            "day",
            F.explode(F.array_distinct(F.array("player1", "player2"))).alias("user_name"),
        )
        .where(F.col("user_name").isNotNull())
    )


def group_people(invitees: str = "invitees"):
    """Invitee list without nulls and later repeats, first-occurrence order kept."""
    return F.array_distinct(F.filter(F.col(invitees), lambda x: x.isNotNull()))


def clean_group_requests(groups: DataFrame) -> DataFrame:
    """Group requests with ``day``, the cleaned ``people`` list and its size."""
    return (
        groups.withColumn("day", parse_day("meeting_date"))
        .withColumn("people", group_people())
        .withColumn("invitee_count", F.size("people").cast("int"))
    )


def group_invitees(groups: DataFrame) -> DataFrame:
    """Distinct ``request_id, day, user_name`` of group requests with a valid day."""
    return (
        groups.where(F.col("day").isNotNull())
        .select("request_id", "day", F.explode("people").alias("user_name"))
    )


def evaluate_requests(
    requests: DataFrame,
    invitees: DataFrame,
    calendar: DataFrame,
    grid: SlotGrid = DEFAULT_GRID,
    include_overnight: bool = False,
    check_last_slot: bool = False,
    days: DataFrame | None = None,
) -> DataFrame:
    """Attach ``busy``, ``bad_calendar``, ``all_known`` and ``free_count`` to requests.

    ``requests`` has one row per ``request_id`` with ``day``.  Requests without
    invitees are free all day and trivially have all invitees known.
    """
    status = invitee_status(invitees, calendar, grid, include_overnight, days)
    out = requests.join(status, ["request_id"], "left")
    return (
        out.withColumn("busy", F.coalesce(F.col("busy"), F.lit(0).cast("long")))
        .withColumn("bad_calendar", F.coalesce(F.col("bad_calendar"), F.lit(False)))
        .withColumn("all_known", F.coalesce(F.col("all_known"), F.lit(True)))
        .withColumn("free_count", free_count(F.col("busy"), grid, check_last_slot))
    )


def search_reason(day_col: str = "day") -> F.Column:
    """Why a request gets no free slots: bad date or unusable calendar, else null."""
    return (
        F.when(F.col(day_col).isNull(), F.lit(BAD_DATE))
        .when(F.col("bad_calendar"), F.lit(BAD_CALENDAR_ROW))
    )


def booking_reason() -> F.Column:
    """Why a two-person request cannot be booked: the first failing check of
    date, calendar rows, chosen index and players, in that order."""
    index_ok = (
        F.col("slot_index").isNotNull()
        & (F.col("slot_index") >= 1)
        & (F.col("slot_index") <= F.col("free_count"))
    )
    players_ok = F.col("player1").isNotNull() & F.col("player2").isNotNull() & F.col("all_known")
    return (
        search_reason()
        .when(~index_ok, F.lit(BAD_SLOT_INDEX))
        .when(~players_ok, F.lit(UNKNOWN_PLAYER))
    )
