"""Booking that respects other bookings: requests are served one after another, and cancelled meetings give slots back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.functions.times import add_minutes
from kairos.operators.arrival import allocate_in_order
from kairos.operators.availability import calendar_days, day_masks, effective_busy, slot_start
from kairos.operators.booking import highest_id_value, number_consecutively, titled
from kairos.operators.requests import BAD_SLOT_INDEX, pair_invitees
from kairos.plans.scheduling import BOOKING_COLUMNS, Source, bookings_as_busy, raw_table, request_outcomes
from kairos.settings import DEFAULT_GRID
from kairos.sources.ledger import append_run, committed_bookings

COLUMNS = ["request_id", "player1", "player2", "start_time", "end_time", "cancelled_at"]


def first_cancellations(cancellations: DataFrame) -> DataFrame:
    """When each request was first withdrawn: ``request_id, cancelled_at``."""
    return cancellations.groupBy("request_id").agg(F.min("cancelled_at").alias("cancelled_at"))


def served_requests(spark: SparkSession, tables_dir: str, source: Source | None = None) -> tuple[DataFrame, DataFrame]:
    """Requests that got a slot, with all their columns and ``cancelled_at``, and the others with a ``reason``.

    A request that no order of arrival could serve is turned down before the
    others are put in order.
    """
    outcomes = request_outcomes(spark, tables_dir, source=source)
    hopeful = outcomes.where(F.col("reason").isNull()).drop("reason")
    stored = day_masks(calendar_days(bookings_as_busy(spark, tables_dir, source)))
    held = pair_invitees(hopeful).join(stored, ["user_name", "day"]).groupBy("request_id").agg(F.bit_or("mask").alias("held"))
    cancelled = first_cancellations(raw_table(spark, tables_dir, "cancellations", source))
    rows = hopeful.join(held, ["request_id"], "left").join(cancelled, ["request_id"], "left")
    closed = effective_busy(F.col("busy")).bitwiseOR(F.coalesce("held", F.lit(0).cast("long")))
    placed = allocate_in_order(rows.withColumn("closed", closed))
    start = slot_start("day", "k")
    served = placed.where(F.col("k").isNotNull()).withColumn("start_time", start).withColumn(
        "end_time", add_minutes(start, DEFAULT_GRID.length_minutes))
    full = placed.where(F.col("k").isNull()).select("request_id", F.lit(BAD_SLOT_INDEX).alias("reason"))
    return served, outcomes.where(F.col("reason").isNotNull()).select("request_id", "reason").unionByName(full)


def book_in_arrival_order(spark: SparkSession, tables_dir: str, source: Source | None = None) -> DataFrame:
    """Serve all requests in order of arrival; one row for each that got a slot, cancelled ones included.

    ``slot_index`` counts the slots still open when the request arrived: free in
    both calendars, and not taken by a stored booking or an earlier request of
    either player that wasn't cancelled by then.
    """
    return served_requests(spark, tables_dir, source)[0].select(*COLUMNS)


def append_in_arrival_order(spark: SparkSession, tables_dir: str, store_dir: str) -> int:
    """Serve the requests that no earlier run has booked, and append the meetings that weren't cancelled.

    Bookings of earlier runs hold their slots.  Requests that got none are
    written to ``store_dir/request_rejects`` with a reason.  Returns the number
    of bookings appended.
    """
    bookings = raw_table(spark, tables_dir, "bookings")
    requests = raw_table(spark, tables_dir, "meeting_requests")
    done = committed_bookings(spark, store_dir)
    if done is not None:
        text = [F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) for c in ("start_time", "end_time")]
        bookings = bookings.unionByName(done.select(*BOOKING_COLUMNS[:5], *text))
        requests = requests.join(done.select("request_id"), ["request_id"], "left_anti")
    source = {"bookings": bookings, "meeting_requests": requests}
    served, rejects = served_requests(spark, tables_dir, source)
    rejects.write.mode("overwrite").parquet(os.path.join(store_dir, "request_rejects"))
    rows = titled(served.where(F.col("cancelled_at").isNull())).select("request_id", *BOOKING_COLUMNS[1:])
    return append_run(number_consecutively(rows, "request_id", highest_id_value(bookings)).select("request_id", *BOOKING_COLUMNS), store_dir)
