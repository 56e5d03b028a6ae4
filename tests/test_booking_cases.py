"""Booking on the calendar where alice is busy 10:00-11:00 and bob 10:30-12:00."""

import pytest

from kairos.plans import lookups, scheduling, single
from tests.tables import entry, request, write_tables

CALENDAR = [entry(1, "alice", "15T10:00", "15T11:00"), entry(2, "bob", "15T10:30", "15T12:00")]

CASES = {
    "first booking": ([], "bob", 1, "", "", (1, "09:00", "09:30", "[Chess-Event] alice - bob", "[Chess-Event] ")),
    "after highest id": ([3, 7, None], "bob", 3, "Final", "Blitz",
                         (8, "12:00", "12:30", "[Chess-Event] Final", "[Chess-Event] Blitz")),
    "space is a name": ([None], "bob", 25, " ", "", (1, "23:00", "23:30", "[Chess-Event]  ", "[Chess-Event] ")),
    "same player twice": ([1], "alice", 3, "", "", (2, "11:00", "11:30", "[Chess-Event] alice - alice",
                                                   "[Chess-Event] ")),
    "index zero": ([], "bob", 0, "", "", "bad_slot_index"),
    "index past the end": ([], "bob", 26, "", "", "bad_slot_index"),
    "unknown player": ([], "zed", 1, "", "", "unknown_player"),
    "index checked first": ([], "zed", 0, "", "", "bad_slot_index"),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_booking(spark, scratch, case):
    ids, p2, index, name, description, expected = CASES[case]
    bookings = [(i, "x", "y", "n", "d", "2024-01-01 09:00:00", "2024-01-01 09:30:00") for i in ids]
    folder = write_tables(spark, scratch, calendar=CALENDAR, bookings=bookings,
                          requests=[request(1, "2024-01-15", "alice", p2, index, name, description)])
    booked = scheduling.book_requested_slots(spark, folder).collect()
    rejects = scheduling.request_rejects(spark, folder).collect()
    if isinstance(expected, str):
        assert booked == [] and [r.reason for r in rejects] == [expected]
    else:
        assert rejects == [] and len(booked) == 1
        b = booked[0]
        got = (b.id, b.start_time.strftime("%H:%M"), b.end_time.strftime("%H:%M"), b.name, b.description)
        assert got == expected
        assert (b.player1, b.player2) == ("alice", p2)
    one = single.book_single_request(spark, folder, "2024-01-15", "alice", p2, index, name, description).collect()
    assert len(one) == (0 if isinstance(expected, str) else 1)


def test_ids_are_consecutive_in_request_order(spark, scratch):
    requests = [request(i, "2024-01-15", "alice", "bob", 1 + i % 20) for i in range(200, 0, -1)]
    requests.append(request(500, "2024-01-15", "alice", "bob", 0))
    folder = write_tables(spark, scratch, calendar=CALENDAR, requests=requests,
                          bookings=[(41, "x", "y", "n", "d", None, None)])
    booked = scheduling.book_requested_slots(spark, folder).orderBy("request_id").collect()
    assert [b.request_id for b in booked] == list(range(1, 201))
    assert [b.id for b in booked] == list(range(42, 242))


def test_resubmitted_requests_book_once(spark, scratch):
    r = request(7, "2024-01-15", "alice", "bob", 2)
    folder = write_tables(spark, scratch, calendar=CALENDAR, requests=[r, r, r])
    assert scheduling.book_requested_slots(spark, folder).count() == 1


def test_titles_before_validation(spark, scratch):
    folder = write_tables(spark, scratch, requests=[
        request(1, "x", "a", None, None, None, None), request(2, "x", "a", "b", 1, "", "t")])
    rows = {r.request_id: (r.name, r.description) for r in lookups.booking_titles(spark, folder).collect()}
    assert rows == {1: ("[Chess-Event] a - ", "[Chess-Event] "), 2: ("[Chess-Event] a - b", "[Chess-Event] t")}


def test_next_booking_id(spark, scratch):
    folder = write_tables(spark, scratch, bookings=[(None, "x", "y", "n", "d", None, None)])
    row = scheduling.next_booking_id(spark, folder).first()
    assert (row.max_id, row.next_id) == (0, 1)
