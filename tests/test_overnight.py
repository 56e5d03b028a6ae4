"""Entries of earlier days in the strict search."""

import datetime

from kairos.operators.availability import carried_reach
from kairos.plans import scheduling
from tests.tables import entry, request, write_tables


def test_only_days_that_an_earlier_entry_reaches_are_returned(spark, scratch):
    calendar = [
        entry(1, "alice", "13T22:00", "15T10:00"), entry(2, "alice", "14T09:00", "14T10:00"),
        entry(3, "alice", "15T12:00", "14T10:00"), entry(4, "bob", "14T22:00", "15T00:00"),
        entry(5, None, "13T22:00", "20T10:00"),
    ]
    write_tables(spark, scratch, calendar=calendar)
    wanted = spark.createDataFrame([(n, datetime.date(2024, 1, d)) for n in ("alice", "bob", "carol") for d in (13, 14, 15, 16)],
                                   "user_name string, day date")
    rows = carried_reach(scheduling.calendar_times(spark, scratch), wanted).collect()
    hour = 3_600_000_000
    assert sorted((r.user_name, r.day.day, r.carry_us) for r in rows) == [("alice", 14, 34 * hour), ("alice", 15, 10 * hour)]


def test_persons_are_summed_up_without_a_row_per_day(spark, scratch):
    folder = write_tables(spark, scratch, calendar=[entry(1, "alice", "15T10:00", "15T11:00")], requests=[request(1, "2024-01-15", "alice", "bob")])
    plan = scheduling.free_slots_strict(spark, folder)._jdf.queryExecution().executedPlan().toString()
    by_day = [x for x in plan.split("\n") if "Exchange hashpartitioning(user_name" in x and ", day#" in x]
    assert len(by_day) == 3  # busy slots, entries past midnight, wanted days


def test_unreadable_times_and_missing_names(spark, scratch):
    # Made-up malformed times, as an export might hold them.
    calendar = [
        entry(1, "alice", "TBD", "15T10:00"), entry(2, "bob", "14T10:00", "TBD"), entry(3, "carol", "16T10:00", "TBD"),
        entry(4, "dave", "14T23:00", "15T09:30"), entry(5, None, "TBD", "TBD"), entry(6, "erin", None, None),
    ]
    people = ["alice", "bob", "carol", "dave", None, "erin", "nobody"]
    requests = [request(i, "2024-01-15", p, None) for i, p in enumerate(people)]
    folder = write_tables(spark, scratch, calendar=calendar, requests=requests + requests[2:4])
    slots = scheduling.free_slots_strict(spark, folder).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in slots} == {2: 29, 3: 28, 4: 29, 6: 29}
    known = scheduling.evaluated_requests(spark, folder, scheduling.STRICT_OPTIONS).select("request_id", "all_known").collect()
    assert {r.request_id for r in known if not r.all_known} == {6}
