"""Answer and book requests as they arrive on the request log.

The log is read as a file stream; the calendar is a static table whose day
masks are computed once and checkpointed, then joined to each micro-batch.
A request id is answered once: ``dropDuplicates`` keeps the ids seen so far
in the state store (no watermark, because resubmissions and late rows may
arrive at any distance and none may be dropped).  For a large log configure
the RocksDB state store provider, which keeps that state on disk.

Each micro-batch writes its output under ``batch_id=N`` with overwrite, and
the stream's checkpoint records finished batches, so a restart re-runs an
unfinished batch into the same folder and no row is written twice.

Every stream takes a :class:`~kairos.streaming.pace.Pace`: by default it answers
what has arrived and ends; with an interval it runs until the caller stops the
query that it returns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kairos.functions.times import parse_day
from kairos.operators.availability import calendar_days, expand_free_slots
from kairos.operators.booking import book_rows, number_consecutively
from kairos.operators.requests import (
    booking_reason,
    clean_group_requests,
    evaluate_requests,
    group_invitees,
    pair_invitees,
    search_reason,
)
from kairos.plans.groups import best_slots
from kairos.plans.scheduling import BOOKING_COLUMNS, DEFAULT_OPTIONS, calendar_times
from kairos.settings import shared_dir
from kairos.sources.raw import read_raw, stream_path
from kairos.sources.schemas import GROUP_REQUESTS, MEETING_REQUESTS
from kairos.sources.store import existing
from kairos.streaming.pace import ONCE, Pace


def static_days(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Calendar times and their day masks, the latter materialised once."""
    shared_dir(spark)
    cal = calendar_times(spark, tables_dir)
    days = calendar_days(cal, DEFAULT_OPTIONS.grid).checkpoint(eager=True)
    return cal, days


def _evaluate(batch: DataFrame, invitees: DataFrame, cal: DataFrame, days: DataFrame) -> DataFrame:
    return evaluate_requests(batch, invitees, cal, DEFAULT_OPTIONS.grid, days=days)


def batch_folder(out_dir: str, part: str, batch_id: int) -> str:
    return os.path.join(out_dir, part, f"batch_id={batch_id}")


def meeting_request_stream(spark: SparkSession, log_path: str, pace: Pace = ONCE) -> DataFrame:
    """Distinct meeting requests from the log as a stream, with ``day`` parsed."""
    raw = pace.read(spark, MEETING_REQUESTS, log_path)
    return raw.dropDuplicates(["request_id"]).withColumn("day", parse_day("meeting_date"))


def stream_free_slots(spark: SparkSession, tables_dir: str, log_path: str, out_dir: str, checkpoint: str,
                      pace: Pace = ONCE) -> StreamingQuery:
    """Write free slots and rejects of every request arriving on the log.

    Output folders: ``slots`` and ``rejects`` under ``out_dir``.
    """
    cal, days = static_days(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ev = _evaluate(batch, pair_invitees(batch), cal, days).withColumn("reason", search_reason())
        ev = ev.persist()
        slots = expand_free_slots(ev.where(F.col("reason").isNull()).select("request_id", "day", "busy"))
        slots.write.mode("overwrite").parquet(batch_folder(out_dir, "slots", batch_id))
        ev.where(F.col("reason").isNotNull()).select("request_id", "reason").write.mode("overwrite").parquet(
            batch_folder(out_dir, "rejects", batch_id))
        ev.unpersist()

    return pace.start(meeting_request_stream(spark, log_path, pace), handle, checkpoint)


def _last_id(spark: SparkSession, out_dir: str, batch_id: int) -> int:
    """Highest id given out before a batch; each batch leaves it in a record of one row."""
    if batch_id == 0:
        return 0
    record = existing(spark, batch_folder(out_dir, "last_id", batch_id - 1))
    if record is None:  # written by a run that kept no records
        record = existing(spark, os.path.join(out_dir, "bookings"))
        record = record.where(F.col("batch_id") < batch_id) if record is not None else None
    return (record.agg(F.max("id")).first()[0] or 0) if record is not None else 0


def stream_bookings(spark: SparkSession, tables_dir: str, log_path: str, out_dir: str, checkpoint: str,
                    pace: Pace = ONCE) -> StreamingQuery:
    """Book every request arriving on the log; bookings and rejects go under ``out_dir``.

    Ids start above the highest booking id stored before the stream began
    and above every id this stream already wrote; within a batch they are
    consecutive in request id order.
    """
    cal, days = static_days(spark, tables_dir)
    start_max = read_raw(spark, tables_dir, "bookings").agg(F.max("id")).first()[0] or 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        base = max(start_max, _last_id(spark, out_dir, batch_id))
        ev = _evaluate(batch, pair_invitees(batch), cal, days).withColumn("reason", booking_reason())
        ev = ev.persist()
        rows = book_rows(ev.where(F.col("reason").isNull())).select(
            "request_id", "player1", "player2", "name", "description", "start_time", "end_time")
        booked = number_consecutively(rows, "request_id", F.lit(base).cast("long"))
        folder = batch_folder(out_dir, "bookings", batch_id)
        booked.select("request_id", *BOOKING_COLUMNS).write.mode("overwrite").parquet(folder)
        last = spark.read.schema("id long").parquet(folder).agg(F.coalesce(F.max("id"), F.lit(base).cast("long")).alias("id"))
        last.write.mode("overwrite").parquet(batch_folder(out_dir, "last_id", batch_id))
        ev.where(F.col("reason").isNotNull()).select("request_id", "reason").write.mode("overwrite").parquet(
            batch_folder(out_dir, "rejects", batch_id))
        ev.unpersist()

    return pace.start(meeting_request_stream(spark, log_path, pace), handle, checkpoint)


def stream_group_best_slot(spark: SparkSession, tables_dir: str, log_path: str, out_dir: str,
                           checkpoint: str, pace: Pace = ONCE) -> StreamingQuery:
    """Write the earliest common free slot of every group request arriving on the log."""
    cal, days = static_days(spark, tables_dir)
    stream = pace.read(spark, GROUP_REQUESTS, log_path).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        g = clean_group_requests(batch)
        ev = _evaluate(g, group_invitees(g), cal, days).withColumn("reason", search_reason()).persist()
        best_slots(ev).write.mode("overwrite").parquet(batch_folder(out_dir, "best", batch_id))
        ev.where(F.col("reason").isNotNull()).select("request_id", "reason").write.mode("overwrite").parquet(
            batch_folder(out_dir, "rejects", batch_id))
        ev.unpersist()

    return pace.start(stream, handle, checkpoint)


def fresh_run(spark: SparkSession) -> tuple[str, str]:
    """New output and progress folders below the shared folder."""
    root = os.path.join(shared_dir(spark), f"stream-{uuid.uuid4().hex}")
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def request_stream_free_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free slots of the whole request log, answered as a stream into a fresh folder."""
    out, ck = fresh_run(spark)
    stream_free_slots(spark, tables_dir, stream_path(tables_dir, "meeting_requests"), out, ck)
    return spark.read.parquet(os.path.join(out, "slots")).drop("batch_id")


def request_stream_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings of the whole request log, booked as a stream into a fresh folder."""
    out, ck = fresh_run(spark)
    stream_bookings(spark, tables_dir, stream_path(tables_dir, "meeting_requests"), out, ck)
    return spark.read.parquet(os.path.join(out, "bookings")).drop("batch_id")


def group_stream_best_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best slots of the whole group request log, answered as a stream."""
    out, ck = fresh_run(spark)
    stream_group_best_slot(spark, tables_dir, stream_path(tables_dir, "group_requests"), out, ck)
    return spark.read.parquet(os.path.join(out, "best")).drop("batch_id")
