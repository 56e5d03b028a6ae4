"""Column labels, limited views, labelled values, guarded appends and leak audits."""

from pyspark.sql import functions as F

from kairos.operators.policy import attach_labels, column_label, leak_audit, resolve_labels, table_columns
from kairos.plans import privacy, scheduling
from tests.tables import entry, request, write_tables

CALENDAR = [
    entry(1, "alice", "15T10:00", "15T11:00", name="weekly lecture"),
    entry(2, "bob", "15T14:00", "15T15:00", name="weekly lecture", description="room 3"),
    entry(3, "bob", "12T08:00", "12T09:00", name="Lecture notes"),
]
REQUESTS = [request(1, "2024-01-15", "alice", "bob", 1, "Final", "Blitz"),
            request(2, "2024-01-15", "bob", "alice", 2)]


def test_labels_resolve_with_table_default(spark):
    cols = table_columns(spark, {"t": ["a", "b", "c"], "u": ["x"]})
    labels = spark.createDataFrame(
        [("t", None, "any"), ("t", "b", "secret"), ("t", "b", "secret")], "table_name string, column_name string, label string")
    got = {(r.table_name, r.column_name): r.label for r in resolve_labels(cols, labels).collect()}
    assert got == {("t", "a"): "any", ("t", "b"): "secret", ("t", "c"): "any", ("u", "x"): "secret"}


def test_labels_survive_parquet(spark, scratch):
    df = attach_labels(spark.createDataFrame([(1, "x")], "id long, name string"), {"id": "any"})
    df.write.parquet(scratch + "/l")
    back = spark.read.parquet(scratch + "/l")
    assert column_label(back, "id") == "any" and column_label(back, "name") == "secret"


def test_views_drop_secret_columns(spark, scratch):
    folder = write_tables(spark, scratch, calendar=CALENDAR, requests=REQUESTS)
    assert privacy.busy_view(spark, folder).columns == ["id", "user_id", "user_name", "start_time", "end_time"]
    assert "meeting_name" not in privacy.request_view(spark, folder).columns
    plan = privacy.busy_view(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan.split("ReadSchema")[1]


def test_follow_on_labels_and_guard(spark, scratch):
    folder = write_tables(spark, scratch, calendar=CALENDAR, requests=REQUESTS)
    rows = {r.request_id: r for r in privacy.follow_on_bookings(spark, folder).collect()}
    # Request 1: player2 bob's first lecture (id 2) ends 15:00, so the slot moves there.
    assert rows[1].start_time.strftime("%d %H:%M") == "15 15:00"
    # Request 2: alice's lecture ends 11:00.
    assert rows[2].start_time.strftime("%d %H:%M") == "15 11:00"
    for r in rows.values():
        assert (r.id_label, r.player_label, r.time_label, r.text_label) == ("any", "any", "secret", "secret")
    found = privacy.guarded_booking_append(spark, folder).collect()
    assert sorted((r.request_id, r.column_name) for r in found) == [
        (1, "end_time"), (1, "start_time"), (2, "end_time"), (2, "start_time")]
    assert all((r.label, r.allowed) == ("secret", "any") for r in found)


def test_free_slots_do_not_depend_on_secrets(spark, scratch):
    folder = write_tables(spark, scratch, calendar=CALENDAR, requests=REQUESTS)
    assert privacy.leak_audit_free_slots(spark, folder).count() == 0
    leaks = privacy.leak_audit_follow_on(spark, folder).collect()
    assert sorted(r.user_name for r in leaks) == ["alice", "bob"]
    assert {r.side for r in leaks} == {"original"}


def test_leak_audit_counts_repeats(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    out = leak_audit(lambda src: src["t"], {"t": a}, {"t": b}).collect()
    assert [(r.x, r.side) for r in out] == [(1, "original")]


def test_search_through_the_limited_view(spark, scratch):
    folder = write_tables(spark, scratch, calendar=CALENDAR, requests=REQUESTS)
    view = {"calendar_entries": privacy.busy_view(spark, folder),
            "meeting_requests": privacy.request_view(spark, folder)}
    limited = scheduling.free_slots(spark, folder, source=view)
    full = scheduling.free_slots(spark, folder)
    assert limited.exceptAll(full).count() == 0 and full.exceptAll(limited).count() == 0


def test_flow_check_verdicts(spark, scratch):
    folder = write_tables(spark, scratch, calendar=CALENDAR, requests=REQUESTS)
    got = {(r.job, r.column_name): r.verdict for r in privacy.information_flow_check(spark, folder).collect()}
    assert got[("free_slots", "slot_start")] == "proven"
    assert got[("request_rejects", "reason")] == "proven"
    assert got[("book_requested_slots", "name")] == "not_checked"
    assert got[("follow_on_booking_times", "start_time")] == "leak"
    assert privacy.column_policy(spark, folder).where(F.col("label") == "secret").count() == 7


def test_differing_requests_expand_to_slot_rows(spark):
    import datetime

    from kairos.operators.availability import expand_free_slots

    diff = spark.createDataFrame([(1, datetime.date(2024, 1, 15), (1 << 28) - 2, "original")],
                                 "request_id long, day date, busy long, side string")
    rows = expand_free_slots(diff, keep=("side",)).collect()
    assert [(r.slot_index, r.slot_start.strftime("%H:%M"), r.side) for r in rows] == [
        (1, "09:00", "original"), (2, "23:00", "original")]
