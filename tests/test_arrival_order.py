"""Bookings in order of arrival against requests served one by one, and runs that stop halfway."""

import datetime
import os
import random

import pytest

from kairos.plans import arrivals, scheduling
from tests.tables import booking, entry, request, write_tables

DAY = datetime.datetime(2024, 1, 15)


def _one_by_one(free, requests, stored, cancelled, known):
    """Serve each request in turn; ``free`` maps it to its free slots by the calendars alone."""
    live, out = [({p1, p2}, a, b, None) for p1, p2, a, b in stored], {}
    for rid, submitted, _, p1, p2, index, _, _ in sorted(requests, key=lambda r: (r[1], r[0])):
        half = datetime.timedelta(minutes=30)
        open_ = [s for s in free.get(rid, []) if not any(
            {p1, p2} & who and a.date() == s.date() and s < max(a, b) and s + half > a and (until is None or until > submitted)
            for who, a, b, until in live)]
        if index is None or not 1 <= index <= len(open_) or not {p1, p2} <= known:
            continue
        slot, until = open_[index - 1], cancelled.get(rid)
        out[rid] = (slot, until)
        live.append(({p1, p2}, slot, slot + half, until))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_like_serving_one_by_one(spark, tmp_path, seed):
    rng = random.Random(seed)
    people = [f"p{i}" for i in range(25)]
    calendar = [entry(i, rng.choice(people), f"{rng.choice([15, 16])}T{rng.randrange(9, 22):02}:{rng.choice(['00', '15'])}",
                      f"16T{rng.randrange(9, 23):02}:30") for i in range(40)]
    calendar += [entry(100 + i, p, "01T10:00", "01T10:30") for i, p in enumerate([*people, "hot"])]
    requests = []
    for i in range(900):  # one name is on a third of all requests, and many arrive at the same instant
        first = "hot" if rng.random() < 0.35 else rng.choice(people)
        requests.append(request(i, rng.choice(["2024-01-15", "2024-01-15", "2024-01-16", "bad"]), first, rng.choice([*people, None, "guest", first]),
                                rng.choice([None, 0, 1, 1, 1, 2, 3, 9, 29]), submitted=DAY + datetime.timedelta(minutes=rng.randrange(200))))
    stored = [("hot", "p1", DAY + datetime.timedelta(hours=10, minutes=10), DAY + datetime.timedelta(hours=11)),
              ("p2", "x", DAY + datetime.timedelta(hours=23), DAY + datetime.timedelta(hours=23, minutes=30))]
    cancelled, rows = {}, []
    for i in rng.sample(range(1000), 500):
        times = [DAY + datetime.timedelta(minutes=rng.randrange(-30, 230)) for _ in range(rng.choice([1, 1, 2]))]
        cancelled[i] = min(times)
        rows += [(i, t) for t in times]
    folder = write_tables(spark, str(tmp_path), calendar=calendar, requests=requests + requests[:30], cancellations=rows,
                          bookings=[booking(1, p1, p2, str(a), str(b)) for p1, p2, a, b in stored] + [booking(2, "p3", "p4", "TBD")])
    free = {}
    for r in scheduling.free_slots(spark, folder).orderBy("request_id", "slot_index").collect():
        free.setdefault(r.request_id, []).append(r.slot_start)
    expected = _one_by_one(free, requests, stored, cancelled, {*people, "hot"})
    found = arrivals.book_in_arrival_order(spark, folder).collect()
    assert {r.request_id: (r.start_time, r.cancelled_at) for r in found} == expected and len(found) == len(expected) > 100

    # Appended once, without the cancelled ones; a second run finds the slots taken.
    store = os.path.join(folder, "store")
    assert arrivals.append_in_arrival_order(spark, folder, store) == sum(until is None for _, until in expected.values())
    rejects = spark.read.parquet(os.path.join(store, "request_rejects")).collect()
    assert {r.request_id for r in rejects} == set(range(900)) - set(expected) and len(rejects) == 900 - len(expected)


def _small(spark, folder, n=6):
    return write_tables(spark, folder, calendar=[entry(1, "ann", "15T10:00", "15T11:00"), entry(2, "bo", "15T12:00", "15T13:00")],
                        requests=[request(i, "2024-01-15", "ann", "bo", i) for i in range(1, n)], bookings=[(9, "x", "y", "n", "d", None, None)])
