"""One request at a time: list its free slots, or book its chosen slot.

Both answer exactly as the batch jobs do for a table holding that one
request, because they are the batch jobs run over a one-row request table.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.plans.scheduling import (
    BOOKING_COLUMNS,
    book_requested_slots,
    free_slots_and_rejects,
    request_rejects,
)
from kairos.sources.ledger import append_run, committed_bookings
from kairos.sources.raw import read_raw

# Columns of a meeting request, as the request log holds them.
REQUEST_DDL = (
    "request_id bigint, submitted_at timestamp_ntz, meeting_date string, player1 string, player2 string, "
    "slot_index int, meeting_name string, meeting_description string"
)


def one_request(
    spark: SparkSession,
    meeting_date: str | None,
    player1: str | None,
    player2: str | None,
    slot_index: int | None = None,
    meeting_name: str | None = "",
    meeting_description: str | None = "",
) -> DataFrame:
    """A request table holding one request, id 0, submitted now."""
    row = (0, None, meeting_date, player1, player2, slot_index, meeting_name, meeting_description)
    df = spark.createDataFrame([row], REQUEST_DDL)
    return df.withColumn("submitted_at", F.localtimestamp())


def earliest_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request that arrived first in the log (ties by id), as a one-row table.

    Used when no request is given, so the entry points answer the oldest
    waiting request.
    """
    log = read_raw(spark, tables_dir, "meeting_requests")
    return log.orderBy("submitted_at", "request_id").limit(1)


# Stands for arguments that were left out; a null argument is a bad request, not a missing one.
NOT_GIVEN: Any = object()


def _source(spark: SparkSession, tables_dir: str, **given) -> dict[str, DataFrame]:
    """The request as a table and, for a given one, only the entries of the people it names."""
    if all(value is NOT_GIVEN for value in given.values()):
        return {"meeting_requests": earliest_request(spark, tables_dir)}
    given = {name: None if value is NOT_GIVEN else value for name, value in given.items()}
    people = [p for p in (given["player1"], given["player2"]) if p is not None]
    return {"meeting_requests": one_request(spark, **given),
            "calendar_entries": read_raw(spark, tables_dir, "calendar_entries").where(F.col("user_name").isin(people))}


def pair_free_slots_with_reason(
    spark: SparkSession, tables_dir: str, meeting_date: str | None = NOT_GIVEN,
    player1: str | None = NOT_GIVEN, player2: str | None = NOT_GIVEN,
) -> tuple[DataFrame, DataFrame]:
    """Common free slots of two people on a date, and why there are none if rejected."""
    source = _source(spark, tables_dir, meeting_date=meeting_date, player1=player1, player2=player2)
    slots, rejects = free_slots_and_rejects(spark, tables_dir, source=source)
    return slots.drop("request_id"), rejects.select("reason")


def pair_free_slots(
    spark: SparkSession, tables_dir: str, meeting_date: str | None = NOT_GIVEN,
    player1: str | None = NOT_GIVEN, player2: str | None = NOT_GIVEN,
) -> DataFrame:
    """Common free half-hour slots of two people on one date.

    Without arguments the oldest request of the log is answered.
    Columns: ``slot_index, slot_start, slot_end``.
    """
    return pair_free_slots_with_reason(spark, tables_dir, meeting_date, player1, player2)[0]


def book_single_request_with_reason(
    spark: SparkSession, tables_dir: str, meeting_date: str | None = NOT_GIVEN, player1: str | None = NOT_GIVEN,
    player2: str | None = NOT_GIVEN, slot_index: int | None = NOT_GIVEN, meeting_name: str | None = NOT_GIVEN,
    meeting_description: str | None = NOT_GIVEN,
) -> tuple[DataFrame, DataFrame]:
    """The booking row for one request, and the reason when it is refused."""
    src = _source(spark, tables_dir, meeting_date=meeting_date, player1=player1, player2=player2, slot_index=slot_index,
                  meeting_name=meeting_name, meeting_description=meeting_description)
    booked = book_requested_slots(spark, tables_dir, source=src, materialize=False).select(*BOOKING_COLUMNS)
    return booked, request_rejects(spark, tables_dir, source=src).select("reason")


def book_single_request(
    spark: SparkSession, tables_dir: str, meeting_date: str | None = NOT_GIVEN, player1: str | None = NOT_GIVEN,
    player2: str | None = NOT_GIVEN, slot_index: int | None = NOT_GIVEN, meeting_name: str | None = NOT_GIVEN,
    meeting_description: str | None = NOT_GIVEN,
) -> DataFrame:
    """Book the chosen free slot of one request; at most one row.

    Without arguments the oldest request of the log is booked.
    """
    return book_single_request_with_reason(
        spark, tables_dir, meeting_date, player1, player2, slot_index, meeting_name, meeting_description)[0]


def append_single_request(
    spark: SparkSession, tables_dir: str, store_dir: str, meeting_date: str | None, player1: str | None, player2: str | None,
    slot_index: int | None, meeting_name: str | None = "", meeting_description: str | None = "",
) -> str | None:
    """Book one chosen slot for two people and append it to ``store_dir``, with the next id after all stored bookings.

    Returns the title of the new booking, or None where the request is refused
    (:func:`book_single_request_with_reason` says why).
    """
    source = _source(spark, tables_dir, meeting_date=meeting_date, player1=player1, player2=player2, slot_index=slot_index,
                     meeting_name=meeting_name, meeting_description=meeting_description)
    ids, done = read_raw(spark, tables_dir, "bookings").select("id"), committed_bookings(spark, store_dir)
    source["bookings"] = ids if done is None else ids.unionByName(done.select("id"))
    booked = book_requested_slots(spark, tables_dir, source=source, materialize=False)
    row = booked.withColumn("request_id", F.lit(None).cast("long")).first()  # it is in no request log
    if row is None:
        return None
    append_run(spark.createDataFrame([row], booked.schema), store_dir)
    return row["name"]
