"""Keep the status of every booked request current while requests and cancellations arrive.

The two logs are read as one stream of facts about requests.  A request row
contributes the time it is booked for, a cancellation row the instant it was
withdrawn, and a streaming aggregation keeps the earliest of each per
``request_id``.  Earliest is the same in whatever order and portions the rows
come, so a cancellation may arrive before its request, and repeated rows change
nothing.

The state holds one small row per request id for good, because a cancellation
may come at any time; for large logs configure the RocksDB state store provider.
Each batch writes the rows it changed under ``batch_id=N`` with overwrite, and a
request's newest row replaces its earlier ones when the folder is read.  A log
row changes at most one request, so this folder never has more rows than the
logs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kairos.functions.times import parse_day
from kairos.operators.availability import day_masks, free_count, person_flags
from kairos.operators.booking import chosen_slot
from kairos.operators.requests import booking_reason
from kairos.sources.raw import stream_path
from kairos.sources.schemas import CANCELLATIONS, MEETING_REQUESTS
from kairos.streaming.pace import ONCE, Pace
from kairos.streaming.requests import batch_folder, fresh_run, static_days


def booked_times(requests: DataFrame, masks: DataFrame, people: DataFrame) -> DataFrame:
    """``request_id, start_time, end_time`` of the requests that can be booked, row by row.

    ``masks`` and ``people`` are :func:`day_masks` and :func:`person_flags` of the
    calendar.  Each player is looked up with a join of its own, so nothing is
    grouped by request and the rows may come from a stream.
    """
    rows = requests.withColumn("day", parse_day("meeting_date"))
    busy, bad, known = F.lit(0).cast("long"), F.lit(False), F.lit(True)
    for player in ("player1", "player2"):
        day = masks.select(F.col("user_name").alias(player), "day", F.col("mask").alias(f"{player}_mask"),
                           F.col("bad_end").alias(f"{player}_bad_end"))
        person = people.select(F.col("user_name").alias(player), F.col("bad_start").alias(f"{player}_bad_start"))
        rows = rows.join(day, [player, "day"], "left").join(person, [player], "left")
        busy = busy.bitwiseOR(F.coalesce(f"{player}_mask", F.lit(0).cast("long")))
        bad = bad | F.coalesce(f"{player}_bad_end", F.lit(False)) | F.coalesce(f"{player}_bad_start", F.lit(False))
        known = known & F.col(f"{player}_bad_start").isNotNull()
    judged = rows.select("request_id", "day", "player1", "player2", "slot_index", busy.alias("busy"),
                         bad.alias("bad_calendar"), known.alias("all_known")).withColumn("free_count", free_count(F.col("busy")))
    return chosen_slot(judged.where(booking_reason().isNull())).select("request_id", "start_time", "end_time")


def stream_booking_statuses(spark: SparkSession, tables_dir: str, requests_log: str, cancellations_log: str, out_dir: str,
                            checkpoint: str, pace: Pace = ONCE) -> StreamingQuery:
    """Follow both logs and write changed statuses to ``out_dir/statuses``; read them with :func:`current_statuses`."""
    _, days = static_days(spark, tables_dir)
    people = person_flags(days).checkpoint(eager=True)
    booked = booked_times(pace.read(spark, MEETING_REQUESTS, requests_log), day_masks(days), people)
    withdrawn = pace.read(spark, CANCELLATIONS, cancellations_log)
    facts = booked.unionByName(withdrawn, allowMissingColumns=True)
    state = facts.groupBy("request_id").agg(*(F.min(c).alias(c) for c in ("start_time", "end_time", "cancelled_at")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Cancellations of requests that aren't booked stay in the state only.
        batch.where(F.col("start_time").isNotNull()).write.mode("overwrite").parquet(batch_folder(out_dir, "statuses", batch_id))

    return pace.start(state, handle, checkpoint, output_mode="update")


def current_statuses(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest row of every booked request: ``request_id, start_time, end_time, status, cancelled_at``."""
    changes = spark.read.parquet(os.path.join(out_dir, "statuses"))
    newest = changes.groupBy("request_id").agg(
        F.max_by(F.struct("start_time", "end_time", "cancelled_at"), "batch_id").alias("now")).select("request_id", "now.*")
    status = F.when(F.col("cancelled_at").isNull(), "booked").otherwise("cancelled")
    return newest.select("request_id", "start_time", "end_time", status.alias("status"), "cancelled_at")


def booking_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses after both whole logs have been followed as a stream into a fresh folder."""
    out, ck = fresh_run(spark)
    stream_booking_statuses(spark, tables_dir, stream_path(tables_dir, "meeting_requests"),
                            stream_path(tables_dir, "cancellations"), out, ck)
    return current_statuses(spark, out)
