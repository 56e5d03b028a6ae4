"""Build small raw tables for a test, written as Parquet into a scratch folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from kairos.sources.schemas import RAW_SCHEMAS

LABEL_ROWS = [
    ("calendar_entries", "id", "any"), ("calendar_entries", "user_id", "any"),
    ("calendar_entries", "user_name", "any"), ("calendar_entries", "start_time", "any"),
    ("calendar_entries", "end_time", "any"), ("calendar_entries", "name", "secret"),
    ("calendar_entries", "description", "secret"),
    ("bookings", "id", "any"), ("bookings", "player1", "any"), ("bookings", "player2", "any"),
    ("bookings", "start_time", "any"), ("bookings", "end_time", "any"),
    ("bookings", "name", "secret"), ("bookings", "description", "secret"),
    ("meeting_requests", None, "any"), ("meeting_requests", "meeting_name", "secret"),
    ("meeting_requests", "meeting_description", "secret"),
    ("group_requests", None, "any"), ("group_requests", "meeting_name", "secret"),
]


def entry(i, user, start, end, name="busy", description=None, user_id=1):
    """A calendar row with day-time shorthand ``15T10:00`` expanded to January 2024."""
    return (i, user_id, user, name, description, _ts(start), _ts(end))


def _ts(v):
    if v is None or not isinstance(v, str) or "T" not in v or len(v) != 8:
        return v
    day, hm = v.split("T")
    return f"2024-01-{day} {hm}:00"


def request(i, date, p1, p2, index=1, name="", description="", submitted=None):
    import datetime

    sub = submitted or datetime.datetime(2024, 1, 1, 0, 0) + datetime.timedelta(minutes=i)
    return (i, sub, date, p1, p2, index, name, description)


def booking(i, p1="x", p2="y", start="2024-01-01 09:00:00", end="2024-01-01 09:30:00"):
    return (i, p1, p2, "[Chess-Event] t", "[Chess-Event] ", start, end)


def write_tables(spark: SparkSession, folder: str, calendar=(), requests=(), bookings=(), groups=(),
                 labels=tuple(LABEL_ROWS), cancellations=()) -> str:
    contents = {
        "calendar_entries": calendar, "meeting_requests": requests, "bookings": bookings,
        "group_requests": groups, "column_labels": labels, "cancellations": cancellations,
    }
    for table, rows in contents.items():
        spark.createDataFrame(list(rows), RAW_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{table}.parquet"))
    return folder
