"""Statuses kept from two logs: the same table for every order and portion of arrivals, and after a stop."""

import datetime
import os
import random
import shutil
import time

import pytest

from kairos.plans import scheduling
from kairos.sources.schemas import CANCELLATIONS, MEETING_REQUESTS
from kairos.streaming import statuses
from kairos.streaming.pace import Pace
from tests.tables import entry, request, write_tables

NOON = datetime.datetime(2024, 1, 15, 12)
CALENDAR = [entry(1, "alice", "15T10:00", "15T11:00"), entry(2, "bob", "15T10:30", "15T12:00"), entry(3, "carol", "16T09:00", "TBD")]


def _arrive(spark, log, name, rows, schema):
    """Put one file into a log, complete from the start, as the intake service would."""
    staging = f"{log}-staging-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(log, exist_ok=True)
    shutil.copy(os.path.join(staging, part), os.path.join(log, f".{name}"))
    os.rename(os.path.join(log, f".{name}"), os.path.join(log, f"{name}.parquet"))


def _rows():
    requests = [request(i, "2024-01-15", "alice", "bob", i) for i in range(30)]
    requests += [request(40, "2024-01-16", "carol", "bob", 1), request(41, "2024-01-15", "alice", None, 1),
                 request(42, "bad", "alice", "bob", 1), request(43, "2024-01-15", "alice", "guest", 1),
                 request(44, "2024-01-17", "alice", "alice", 29), requests[3], requests[4]]
    hours = [(i, h) for i in (2, 3, 3, 5, 9, 40, 42, 77, 44) for h in (1, -900)] + [(7, 3), (7, 3)]
    return requests, [(i, NOON + datetime.timedelta(hours=h)) for i, h in hours]


def _expected(spark, tables, cancellations):
    first = {}
    for i, at in cancellations:
        first[i] = min(at, first.get(i, at))
    return {(r.request_id, r.start_time, r.end_time, "cancelled" if r.request_id in first else "booked", first.get(r.request_id))
            for r in scheduling.book_requested_slots(spark, tables).collect()}


def _current(spark, out):
    rows = [tuple(r) for r in statuses.current_statuses(spark, out).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_order_and_portions(spark, tmp_path, seed):
    requests, cancellations = _rows()
    tables = write_tables(spark, str(tmp_path / "tables"), calendar=CALENDAR, requests=requests, cancellations=cancellations)
    expected = _expected(spark, tables, cancellations)
    assert {r[3] for r in expected} == {"booked", "cancelled"}
    rng = random.Random(seed)
    rng.shuffle(requests)
    rng.shuffle(cancellations)
    arrivals = [("r", requests[i::3], MEETING_REQUESTS) for i in range(3)] + [("c", cancellations[i::2], CANCELLATIONS) for i in range(2)]
    rng.shuffle(arrivals)
    logs = {"r": str(tmp_path / "requests"), "c": str(tmp_path / "cancellations")}
    for log in logs.values():
        os.makedirs(log)
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    for n, (kind, rows, schema) in enumerate(arrivals):
        _arrive(spark, logs[kind], f"part-{n}", rows, schema)
        if rng.random() < 0.5 or n == len(arrivals) - 1:  # each run resumes where the one before stopped
            statuses.stream_booking_statuses(spark, tables, logs["r"], logs["c"], out, progress, Pace(files_per_batch=1))
    assert _current(spark, out) == expected


def test_a_batch_that_fails_is_repeated(spark, tmp_path, monkeypatch):
    requests, cancellations = _rows()
    tables = write_tables(spark, str(tmp_path / "tables"), calendar=CALENDAR, requests=requests, cancellations=cancellations)
    logs = [str(tmp_path / "requests"), str(tmp_path / "cancellations")]
    _arrive(spark, logs[0], "a", requests, MEETING_REQUESTS)
    _arrive(spark, logs[1], "a", cancellations[:5], CANCELLATIONS)
    run = [spark, tables, *logs, str(tmp_path / "out"), str(tmp_path / "progress")]
    statuses.stream_booking_statuses(*run)
    _arrive(spark, logs[1], "b", cancellations[5:], CANCELLATIONS)
    with monkeypatch.context() as broken:
        broken.setattr(statuses, "batch_folder", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            statuses.stream_booking_statuses(*run)
    statuses.stream_booking_statuses(*run)
    assert _current(spark, run[4]) == _expected(spark, tables, cancellations)


def test_runs_until_stopped(spark, tmp_path):
    requests, _ = _rows()
    tables = write_tables(spark, str(tmp_path / "tables"), calendar=CALENDAR, requests=requests)
    logs = [str(tmp_path / "requests"), str(tmp_path / "cancellations")]
    _arrive(spark, logs[0], "a", requests, MEETING_REQUESTS)
    os.makedirs(logs[1])
    out = str(tmp_path / "out")
    query = statuses.stream_booking_statuses(spark, tables, *logs, out, str(tmp_path / "progress"), Pace("1 second", 1))
    try:
        query.processAllAvailable()
        assert query.isActive and {r[3] for r in _current(spark, out)} == {"booked"}
        _arrive(spark, logs[1], "b", [(1, NOON)], CANCELLATIONS)
        until = time.time() + 60
        while time.time() < until and not any(r[4] == NOON for r in _current(spark, out)):
            time.sleep(1)
        assert {r[0] for r in _current(spark, out) if r[3] == "cancelled"} == {1}
    finally:
        query.stop()
