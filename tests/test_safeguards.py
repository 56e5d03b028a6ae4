"""Null arguments, labels that fail closed, guarded appends and the largest slot grid."""

import pytest
from pyspark.sql import functions as F

from kairos.operators.availability import range_bits
from kairos.operators.policy import column_label, resolve_labels, table_columns
from kairos.plans import lookups, privacy, scheduling, single
from tests.tables import entry, request, write_tables

CALENDAR = [entry(1, "alice", "15T10:00", "15T11:00", name="lecture"), entry(2, "bob", "15T14:00", "15T15:00"),
            entry(3, "carol", "16T09:00", "16T10:00"), entry(4, "carol", "16T09:00", None)]


@pytest.fixture
def folder(spark, scratch):
    return write_tables(spark, scratch, calendar=CALENDAR, requests=[request(1, "2024-01-15", "alice", "bob", 1)])


@pytest.mark.parametrize("given, reason", [
    ((None, None, "bob", 1), "bad_date"), ((None, "alice", "bob", 1), "bad_date"), (("2024-01-15", None, "bob", 1), "unknown_player"),
    (("2024-01-15", "alice", None, 1), "unknown_player"), (("2024-01-15", "alice", "bob", None), "bad_slot_index")])
def test_a_null_argument_is_a_bad_request(spark, folder, given, reason):
    booked, why = single.book_single_request_with_reason(spark, folder, *given)
    assert booked.collect() == [] and [r.reason for r in why.collect()] == [reason]


def test_single_requests_read_only_their_people(spark, folder):
    slots = single.pair_free_slots(spark, folder, "2024-01-15", "alice", "bob")
    assert slots.count() == 25
    assert "In(user_name, [alice,bob])" in slots._jdf.queryExecution().executedPlan().toString()
    assert single.pair_free_slots(spark, folder).count() == 25


def test_a_given_day_reaches_the_scan(spark, folder):
    found = lookups.day_entries(spark, folder, "2024-01-15")
    assert sorted(r.id for r in found.collect()) == [1, 2]
    assert "StringStartsWith(start_time,2024-01-15)" in found._jdf.queryExecution().executedPlan().toString()


def test_a_day_may_lack_leading_zeros(spark, folder):
    assert sorted(r.id for r in lookups.day_entries(spark, folder, "2024-1-15").collect()) == [1, 2]


def test_each_time_field_needs_only_its_own_time(spark, folder):
    found = {r.id: r for r in lookups.entry_time_fields(spark, folder).collect()}
    assert found[4].start_day == "2024-01-16" and found[4].start_ms is not None
    assert found[4].end_ms is None and found[4].duration_min is None


def test_unknown_labels_are_secret(spark, folder):
    labels = spark.createDataFrame([("t", None, "any"), ("t", "a", "Secret"), ("t", "b", "any"), ("t", "c", None)],
                                   "table_name string, column_name string, label string")
    found = resolve_labels(table_columns(spark, {"t": ["a", "b", "c", "d"]}), labels).collect()
    assert {r.column_name: r.label for r in found} == {"a": "secret", "b": "any", "c": "secret", "d": "any"}
    bookings = lookups.load_bookings(spark, folder)
    assert {c: column_label(bookings, c) for c in ("id", "name", "description", "start_ts")} == {
        "id": "any", "name": "secret", "description": "secret", "start_ts": "any"}


def test_guarded_append_keeps_fitting_rows_only(spark, folder, scratch):
    booked = scheduling.book_requested_slots(spark, folder)
    rows = booked.unionByName(booked.withColumn("request_id", F.lit(2).cast("long")))
    found = spark.createDataFrame([(2, "start_time", "secret", "any")], "request_id long, column_name string, label string, allowed string")
    store = scratch + "/store"
    assert privacy.append_guarded(rows, found, store) == 1 and privacy.append_guarded(rows, found, store) == 0
    assert [r.request_id for r in spark.read.parquet(store + "/bookings").collect()] == [1]
    assert spark.read.parquet(store + "/violations").collect() == found.collect()


def test_bookings_alone_make_nobody_known(spark, scratch):
    folder = write_tables(spark, scratch, calendar=CALENDAR, requests=[request(1, "2024-01-15", "alice", "dave", 1)],
                          bookings=[(1, "dave", "erin", "x", None, "2024-01-15 09:00:00", "2024-01-15 09:30:00")])
    options = scheduling.SearchOptions(include_bookings=True)
    assert [r.reason for r in scheduling.request_outcomes(spark, folder, options).collect()] == ["unknown_player"]


def test_bits_of_the_largest_grid(spark):
    for low, high in [(0, 62), (62, 62), (5, 7), (3, 2)]:
        got = spark.range(1).select(range_bits(F.lit(low).cast("long"), F.lit(high).cast("long"))).first()[0]
        assert got == sum(1 << k for k in range(low, high + 1))
