"""Request streams: same answers as the batch jobs, each request once, also after a restart."""

import os
import shutil

from pyspark.sql import functions as F

from kairos.plans import scheduling
from kairos.sources.schemas import MEETING_REQUESTS
from kairos.streaming import requests as streams
from tests.tables import entry, request, write_tables

CALENDAR = [entry(1, "alice", "15T10:00", "15T11:00"), entry(2, "bob", "15T10:30", "15T12:00"),
            entry(3, "carol", "16T09:00", "TBD")]


def _log_file(spark, folder, name, rows):
    """Add one Parquet file to the log folder, as the intake service would."""
    staging = os.path.join(folder + "-staging", name)
    spark.createDataFrame(rows, MEETING_REQUESTS).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_stream_matches_batch_and_survives_restart(spark, scratch):
    first = [request(1, "2024-01-15", "alice", "bob", 1), request(2, "2024-01-16", "carol", "bob", 1),
             request(3, "2024-01-15", "alice", "dave", 5), request(4, "bad", "alice", "bob", 1)]
    # A resubmission of request 1 and a late row arrive in a later file.
    second = [request(1, "2024-01-15", "alice", "bob", 1), request(5, "2024-01-15", "bob", "alice", 2),
              request(0, "2024-01-15", "alice", "alice", 3, submitted=first[0][1])]
    tables = write_tables(spark, os.path.join(scratch, "tables"), calendar=CALENDAR, requests=first + second)
    log = os.path.join(scratch, "log")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    bout, bck = os.path.join(scratch, "bout"), os.path.join(scratch, "bck")
    _log_file(spark, log, "part-1", first)
    streams.stream_free_slots(spark, tables, log, out, ck)
    streams.stream_bookings(spark, tables, log, bout, bck)
    _log_file(spark, log, "part-2", second)
    # A restart with the same progress folder answers only what is new.
    streams.stream_free_slots(spark, tables, log, out, ck)
    streams.stream_bookings(spark, tables, log, bout, bck)
    streams.stream_free_slots(spark, tables, log, out, ck)

    got = spark.read.parquet(os.path.join(out, "slots")).drop("batch_id")
    want = scheduling.free_slots(spark, tables)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = {r.request_id: r.reason for r in spark.read.parquet(os.path.join(out, "rejects")).collect()}
    assert rejects == {2: "bad_calendar_row", 4: "bad_date"}

    booked = spark.read.parquet(os.path.join(bout, "bookings")).drop("batch_id")
    batch = scheduling.book_requested_slots(spark, tables)
    assert sorted(r.request_id for r in booked.collect()) == sorted(r.request_id for r in batch.collect())
    ids = [r.id for r in booked.collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 1
    cols = ["request_id", "player1", "player2", "name", "description", "start_time", "end_time"]
    assert booked.select(cols).exceptAll(batch.select(cols)).count() == 0


def test_group_stream(spark, scratch):
    import datetime

    groups = [(10, datetime.datetime(2024, 1, 1), "2024-01-15", "alice", ["alice", "bob", None, "alice"], "x"),
              (11, datetime.datetime(2024, 1, 1), "2024-13-01", "alice", ["alice"], None)]
    tables = write_tables(spark, scratch, calendar=CALENDAR, groups=groups)
    best = streams.group_stream_best_slot(spark, tables).collect()
    assert len(best) == 1
    assert best[0].request_id == 10 and best[0].invitee_count == 2
    assert best[0].slot_start.strftime("%H:%M") == "09:00"
    assert spark.read.parquet(tables + "/group_requests.parquet").where(F.col("request_id") == 11).count() == 1
