"""Days on which a shared account has many requests and entries."""

import os

import pytest
from pyspark.sql import functions as F

from kairos.operators.requests import distinct_requests, pair_invitees
from kairos.plans import lookups
from kairos.sources.raw import read_raw
from tests.tables import entry, request, write_tables


@pytest.fixture
def folder(spark, scratch):
    # Made-up tables: five requests with the desk on a day with six desk entries of an hour each.
    calendar = [entry(i, "desk", f"15T{9 + i}:00", f"15T{10 + i}:00") for i in range(1, 7)]
    calendar += [entry(7, "alice", "15T10:00", "15T10:30"), entry(8, "desk", "16T10:00", "16T10:30")]
    requests = [request(i, "2024-01-15", "desk", "alice" if i == 1 else "bob") for i in range(1, 6)]
    return write_tables(spark, os.path.join(scratch, "t"), calendar=calendar, requests=requests)


PAIRS = sorted([(r, e) for r in range(1, 6) for e in range(1, 7)] + [(1, 7)])


def test_the_join_makes_a_row_per_entry(spark, folder):
    invitees = pair_invitees(distinct_requests(read_raw(spark, folder, "meeting_requests")))
    joined = lookups.busy_entries(invitees, read_raw(spark, folder, "calendar_entries"))
    assert sorted(r.entry_id for r in joined.collect()) == [1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("most", [1, 7, 4_000_000])
def test_each_pair_once_however_a_day_is_dealt(spark, folder, monkeypatch, most):
    monkeypatch.setattr(lookups, "PAIRS_PER_PART", most)
    rows = lookups.request_busy_entries(spark, folder).collect()
    assert sorted((r.request_id, r.entry_id) for r in rows) == PAIRS


def test_blocked_slots_are_found_once_for_all_requests(spark, folder, monkeypatch):
    monkeypatch.setattr(lookups, "PAIRS_PER_PART", 7)
    found = lookups.slot_conflicts(spark, folder)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    last, before = [line for line in plan.split("\n") if "Generate " in line][:2]
    assert "inline(" in last and "explode(" in before
    rows = found.select("request_id", F.date_format("slot_start", "HH:mm").alias("at"), "entry_id").collect()
    hours = [(r, f"{9 + e}:{m}", e) for r in range(1, 6) for e in range(1, 7) for m in ("00", "30")]
    assert sorted(map(tuple, rows)) == sorted([*hours, (1, "10:00", 7)])
