"""Declared schemas of the raw tables and of the typed schedule tables.

Raw tables are read with these schemas, never an inferred one, and columns
are bound by name, so a store whose column order differs still loads.
"""

from __future__ import annotations

from pyspark.sql import types as T

CALENDAR_ENTRIES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])

BOOKINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("player1", T.StringType()),
    T.StructField("player2", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
])

MEETING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("submitted_at", T.TimestampNTZType(), False),
    T.StructField("meeting_date", T.StringType()),
    T.StructField("player1", T.StringType()),
    T.StructField("player2", T.StringType()),
    T.StructField("slot_index", T.IntegerType()),
    T.StructField("meeting_name", T.StringType()),
    T.StructField("meeting_description", T.StringType()),
])

GROUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("submitted_at", T.TimestampNTZType(), False),
    T.StructField("meeting_date", T.StringType()),
    T.StructField("organizer", T.StringType()),
    T.StructField("invitees", T.ArrayType(T.StringType()), False),
    T.StructField("meeting_name", T.StringType()),
])

COLUMN_LABELS = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType()),
    T.StructField("label", T.StringType(), False),
])

CANCELLATIONS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("cancelled_at", T.TimestampNTZType(), False),
])

RAW_SCHEMAS = {
    "calendar_entries": CALENDAR_ENTRIES,
    "bookings": BOOKINGS,
    "meeting_requests": MEETING_REQUESTS,
    "group_requests": GROUP_REQUESTS,
    "column_labels": COLUMN_LABELS,
    "cancellations": CANCELLATIONS,
}

# Typed schedule tables: the calendar and the bookings with parsed times.
CALENDAR = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
])

BOOKING_TABLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("player1", T.StringType()),
    T.StructField("player2", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
])

# The typed tables map onto the raw tables whose labels they carry.
SCHEDULE_TABLES = {
    "calendar": ("calendar_entries", CALENDAR),
    "bookings": ("bookings", BOOKING_TABLE),
}

REJECTS = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("row_id", T.LongType()),
    T.StructField("reason", T.StringType(), False),
])
