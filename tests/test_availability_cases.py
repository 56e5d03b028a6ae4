"""Free-slot search on one small calendar per case.

Each case asks for alice and bob on 2024-01-15.  ``free`` is the default
answer; ``strict`` the answer with the last slot tested and overnight
entries blocking.
"""

import pytest
from pyspark.sql import functions as F

from kairos.plans import scheduling
from kairos.plans.scheduling import STRICT_OPTIONS
from tests.tables import entry, request, write_tables

CASES = {
    "other day": ([entry(1, "alice", "14T10:00", "14T11:00")], [], 29, 29),
    "touching ends": ([entry(1, "alice", "15T10:00", "15T11:00")], ["10:00", "10:30"], 27, 27),
    "straddles two slots": ([entry(1, "alice", "15T10:15", "15T10:45")], ["10:00", "10:30"], 27, 27),
    "inside one slot": ([entry(1, "alice", "15T10:10", "15T10:20")], ["10:00"], 28, 28),
    "either invitee": ([entry(1, "alice", "15T10:00", "15T11:00"), entry(2, "bob", "15T10:30", "15T12:00")],
                       ["10:00", "10:30", "11:00", "11:30"], 25, 25),
    "not invited": ([entry(1, "carol", "15T10:00", "15T11:00")], [], 29, 29),
    "ends at opening": ([entry(1, "alice", "15T08:00", "15T09:00")], [], 29, 29),
    "one minute overlap": ([entry(1, "alice", "15T08:00", "15T09:01")], ["09:00"], 28, 28),
    "last slot always offered": ([entry(1, "alice", "15T22:30", "15T23:30")], ["22:30"], 28, 27),
    "never empty": ([entry(1, "alice", "15T00:00", "15T23:59")], None, 1, 0),
    "began the day before": ([entry(1, "alice", "14T22:00", "15T10:00")], [], 29, 27),
    "runs past midnight": ([entry(1, "alice", "15T22:00", "16T02:00")], ["22:00", "22:30"], 27, 26),
    "empty on a boundary": ([entry(1, "alice", "15T10:00", "15T10:00")], [], 29, 29),
    "empty inside a slot": ([entry(1, "alice", "15T10:15", "15T10:15")], ["10:00"], 28, 28),
    "inverted": ([entry(1, "alice", "15T10:15", "15T09:00")], ["10:00"], 28, 28),
    "names are exact": ([entry(1, "Alice", "15T10:00", "15T11:00")], [], 29, 29),
    "survives next to a gap": ([entry(1, "alice", "15T10:00", "15T12:00"), entry(2, "bob", "15T11:00", "15T11:30")],
                               ["10:00", "10:30", "11:00", "11:30"], 25, 25),
    "duplicate rows": ([entry(1, "bob", "15T10:00", "15T10:30"), entry(2, "bob", "15T10:00", "15T10:30")],
                       ["10:00"], 28, 28),
}

GRID = [f"{h:02d}:{m:02d}" for h in range(9, 24) for m in (0, 30)][:29]


@pytest.fixture(scope="module")
def all_cases(spark, tmp_path_factory):
    """All cases in one table: case k uses its own people, so cases cannot interact."""
    names = sorted(CASES)
    calendar, requests = [], []
    for k, case in enumerate(names):
        for row in CASES[case][0]:
            calendar.append((len(calendar) + 1, row[1], f"{row[2]}.{k}", *row[3:]))
        requests.append(request(k, "2024-01-15", f"alice.{k}", f"bob.{k}"))
    folder = write_tables(spark, str(tmp_path_factory.mktemp("cases")), calendar=calendar, requests=requests)
    default = scheduling.free_slots(spark, folder).collect()
    strict = scheduling.free_slots(spark, folder, STRICT_OPTIONS).collect()
    return names, default, strict


@pytest.mark.parametrize("case", sorted(CASES))
def test_case(all_cases, case):
    names, default, strict_rows = all_cases
    k = names.index(case)
    _, blocked, free, strict = CASES[case]
    rows = sorted((r for r in default if r.request_id == k), key=lambda r: r.slot_index)
    assert len(rows) == free
    assert [r.slot_index for r in rows] == list(range(1, free + 1))
    starts = [r.slot_start.strftime("%H:%M") for r in rows]
    if blocked is not None:
        assert starts == [g for g in GRID if g not in blocked]
    for r in rows:
        assert (r.slot_end - r.slot_start).total_seconds() == 1800
    assert sum(1 for r in strict_rows if r.request_id == k) == strict


def test_menu_and_labels(spark, scratch):
    folder = write_tables(spark, scratch, calendar=CASES["either invitee"][0],
                          requests=[request(1, "2024-01-15", "alice", "bob")])
    menu = scheduling.availability_menu(spark, folder).first()
    lines = menu.menu.split("\n")
    assert menu.slot_count == 25 == len(lines)
    assert lines[0] == "[1] 9:00 AM"
    assert lines[2] == "[3] 12:00 PM"
    assert lines[-1] == "[25] 11:00 PM"
    assert not menu.menu.endswith("\n")


@pytest.mark.parametrize("date", ["2024-1-15", "2024-02-30", "tomorrow", " 2024-01-15", "", None])
def test_bad_dates_are_rejected(spark, scratch, date):
    folder = write_tables(spark, scratch, calendar=[entry(1, "alice", "15T10:00", "15T11:00")],
                          requests=[request(1, date, "alice", "bob")])
    slots, rejects = scheduling.free_slots_and_rejects(spark, folder)
    assert slots.count() == 0
    assert [r.reason for r in rejects.collect()] == ["bad_date"]


def test_unreadable_calendar_rows_reject_the_request(spark, scratch):
    # Made-up malformed times, as an export might hold them.
    calendar = [
        entry(1, "alice", "2024-1-5 9:30:00", "2024-01-05 10:00:00"),
        entry(2, "bob", "15T10:00", "TBD"),
        entry(3, "carol", "15T10:00", "2024-01-15T11:00:00"),
        entry(4, "dave", "16T10:00", "TBD"),
    ]
    requests = [
        request(1, "2024-01-15", "alice", "erin"),   # bad start on another day still counts
        request(2, "2024-01-15", "bob", "erin"),     # bad end that day
        request(3, "2024-01-15", "carol", "erin"),   # bad end that day
        request(4, "2024-01-15", "dave", "erin"),    # bad end on another day is ignored
    ]
    folder = write_tables(spark, scratch, calendar=calendar, requests=requests)
    slots, rejects = scheduling.free_slots_and_rejects(spark, folder)
    assert {r.request_id: r.reason for r in rejects.collect()} == {
        1: "bad_calendar_row", 2: "bad_calendar_row", 3: "bad_calendar_row"}
    assert slots.where(F.col("request_id") == 4).count() == 29


def test_fractions_are_valid_times(spark, scratch):
    folder = write_tables(spark, scratch,
                          calendar=[entry(1, "alice", "2024-01-15 10:00:00.0", "2024-01-15 10:30:00.000001")],
                          requests=[request(1, "2024-01-15", "alice", "bob")])
    starts = [r.slot_start.strftime("%H:%M") for r in scheduling.free_slots(spark, folder).collect()]
    assert "10:00" not in starts and "10:30" not in starts and len(starts) == 27


def test_bookings_block_when_asked(spark, scratch):
    from kairos.plans.scheduling import SearchOptions
    from tests.tables import booking

    folder = write_tables(
        spark, scratch, requests=[request(1, "2024-01-15", "alice", "bob")],
        bookings=[booking(1, "alice", "zed", "2024-01-15 12:00:00", "2024-01-15 12:30:00"),
                  booking(1, "alice", "zed", "2024-01-15 12:00:00", "2024-01-15 12:30:00"),
                  booking(2, "bob", "zed", "TBD", "2024-01-15 13:30:00")])
    assert scheduling.free_slots(spark, folder).count() == 29
    assert scheduling.free_slots(spark, folder, SearchOptions(include_bookings=True)).count() == 28
