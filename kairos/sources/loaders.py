"""Typed views of the raw tables: parsed times and a reason for unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kairos.functions.times import parse_wallclock
from kairos.operators.requests import clean_group_requests, distinct_requests

BAD_START = "bad_start"
BAD_END = "bad_end"


def _time_reason() -> F.Column:
    return (
        F.when(F.col("start_ts").isNull(), F.lit(BAD_START))
        .when(F.col("end_ts").isNull(), F.lit(BAD_END))
    )


def load_calendar_entries(raw: DataFrame) -> DataFrame:
    """Parse both times of every calendar entry and give unusable rows a reason.

    ``reason`` is null for usable rows, ``bad_start`` when the start cannot be
    read, else ``bad_end``.  Zero-length, inverted and multi-day entries are
    usable; a null ``user_id`` is allowed; repeated content stays separate.
    """
    return raw.select(
        "id",
        "user_id",
        "user_name",
        "name",
        "description",
        parse_wallclock("start_time").alias("start_ts"),
        parse_wallclock("end_time").alias("end_ts"),
    ).withColumn("reason", _time_reason())


def load_bookings(raw: DataFrame) -> DataFrame:
    """Parse both times of every booking; ``reason`` flags unreadable times.

    ``id`` is not a key: it may be null or repeated, and exact double appends
    stay as separate rows.
    """
    return raw.select(
        "id",
        "player1",
        "player2",
        "name",
        "description",
        parse_wallclock("start_time").alias("start_ts"),
        parse_wallclock("end_time").alias("end_ts"),
    ).withColumn("reason", _time_reason())


def load_meeting_requests(raw: DataFrame) -> DataFrame:
    """One row per request with the wanted ``day`` parsed; other columns unchanged."""
    return distinct_requests(raw).select(
        "request_id",
        "submitted_at",
        "meeting_date",
        "day",
        "player1",
        "player2",
        "slot_index",
        "meeting_name",
        "meeting_description",
    )


def load_group_requests(raw: DataFrame) -> DataFrame:
    """Group requests with ``day``, the cleaned ``people`` list and its size."""
    return clean_group_requests(raw).select(
        "request_id",
        "submitted_at",
        "meeting_date",
        "day",
        "organizer",
        "people",
        "invitee_count",
        "meeting_name",
    )


def calendar_rejects(entries: DataFrame) -> DataFrame:
    """Rejected calendar rows as ``source, row_id, reason``."""
    return entries.where(F.col("reason").isNotNull()).select(
        F.lit("calendar_entries").alias("source"), F.col("id").alias("row_id"), "reason"
    )
