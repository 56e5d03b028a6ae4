"""Each job against its SQL statement of the same result, run on DuckDB over the same tables.

The SQL beside each job states the result directly (for free slots: every
grid slot minus the slots some entry blocks, tested slot by slot), so it is
independent of the mask arithmetic the jobs use.
"""

import datetime
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from kairos.plans import calendars, groups, lookups, privacy, scheduling, single
from kairos.streaming import requests as request_streams, statuses

SQL_DIR = os.path.join(os.path.dirname(scheduling.__file__), "sql")
TABLES = ["calendar_entries", "meeting_requests", "bookings", "group_requests", "column_labels", "cancellations"]

JOBS = {
    "free_slots": scheduling.free_slots,
    "free_slots_strict": scheduling.free_slots_strict,
    "free_slots_with_bookings": scheduling.free_slots_with_bookings,
    "request_rejects": scheduling.request_rejects,
    "book_requested_slots": scheduling.book_requested_slots,
    "availability_menu": scheduling.availability_menu,
    "slot_labels": scheduling.slot_labels,
    "free_slot_counts": scheduling.free_slot_counts,
    "free_slot_gaps": scheduling.free_slot_gaps,
    "next_booking_id": scheduling.next_booking_id,
    "reject_summary": scheduling.reject_summary,
    "load_calendar_entries": lookups.load_calendar_entries,
    "load_bookings": lookups.load_bookings,
    "load_meeting_requests": lookups.load_meeting_requests,
    "load_group_requests": lookups.load_group_requests,
    "person_first_entry": lookups.person_first_entry,
    "player_check": lookups.player_check,
    "booking_titles": lookups.booking_titles,
    "duplicate_entries": lookups.duplicate_entries,
    "name_variants": lookups.name_variants,
    "entry_time_fields": lookups.entry_time_fields,
    "request_invitees": lookups.request_invitees,
    "group_request_invitees": lookups.group_request_invitees,
    "request_busy_entries": lookups.request_busy_entries,
    "slot_grid": lookups.slot_grid,
    "slot_conflicts": lookups.slot_conflicts,
    "person_entries": lookups.person_entries,
    "day_entries": lookups.day_entries,
    "keyword_entries": lookups.keyword_entries,
    "follow_on_slot": lookups.follow_on_slot,
    "double_bookings": lookups.double_bookings,
    "booking_calendar_conflicts": lookups.booking_calendar_conflicts,
    "person_day_availability": lookups.person_day_availability,
    "group_free_slots": groups.group_free_slots,
    "group_best_slot": groups.group_best_slot,
    "group_request_rejects": groups.group_request_rejects,
    "busy_blocks": calendars.busy_blocks,
    "clean_calendar": calendars.clean_calendar,
    "free_slots_case_insensitive": scheduling.free_slots_case_insensitive,
    "group_weekly_slots": groups.group_weekly_slots,
    "group_best_slot_ranked": groups.group_best_slot_ranked,
    "column_policy": privacy.column_policy,
    "busy_view": privacy.busy_view,
    "request_view": privacy.request_view,
    "follow_on_bookings": privacy.follow_on_bookings,
    "guarded_booking_append": privacy.guarded_booking_append,
    "leak_audit_free_slots": privacy.leak_audit_free_slots,
    "leak_audit_follow_on": privacy.leak_audit_follow_on,
    "pair_free_slots": single.pair_free_slots,
    "book_single_request": single.book_single_request,
    "request_stream_free_slots": request_streams.request_stream_free_slots,
    "request_stream_bookings": request_streams.request_stream_bookings,
    "group_stream_best_slot": request_streams.group_stream_best_slot,
    "booking_status_stream": statuses.booking_status_stream,
}


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "None"
    if isinstance(v, (list, tuple, np.ndarray)):
        return str(tuple(_value(x) for x in list(v)))
    if isinstance(v, float):
        return "None" if np.isnan(v) else (str(int(v)) if v.is_integer() else repr(round(v, 9)))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, np.integer):
        return str(int(v))
    return str(v)


def _rows(df: pd.DataFrame, columns) -> list:
    return sorted(tuple(_value(v) for v in row) for row in df[columns].astype(object).itertuples(index=False))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        pytest.skip("no SQL statement")
    got = JOBS[name](spark, folder).toPandas()
    with open(path) as f:
        want = con.execute(f.read()).df()
    assert list(want.columns) == list(got.columns)
    assert _rows(got, list(got.columns)) == _rows(want, list(got.columns))
