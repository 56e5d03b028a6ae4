"""Free slots and bookings against a direct Python statement of the rules.

The calendar is random: any minute, zero-length, inverted, overnight and
multi-day entries, repeated rows, unreadable times and names that differ
only in case or spaces.
"""

import datetime
import random

from kairos.plans import scheduling
from kairos.plans.scheduling import STRICT_OPTIONS
from tests.tables import write_tables

PEOPLE = ["ann", "Ann", "ann ", "bo", "cy", "dee", "eve"]
DAYS = [datetime.date(2024, 1, d) for d in range(10, 14)]


def _text(ts):
    return ts.strftime("%Y-%m-%d %H:%M:%S")


def _calendar(rng):
    rows = []
    for i in range(1, 400):
        who = rng.choice(PEOPLE + [None])
        day = rng.choice(DAYS)
        start = datetime.datetime.combine(day, datetime.time()) + datetime.timedelta(minutes=rng.randrange(0, 1440))
        end = start + datetime.timedelta(minutes=rng.choice([0, 10, 30, 45, 90, -20, 600, 3000]))
        s, e = _text(start), _text(end)
        if rng.random() < 0.01:
            s = rng.choice(["TBD", s.replace(" ", "T")])
        if rng.random() < 0.01:
            e = rng.choice(["", e + " "])
        rows.append((i, 1, who, "x", None, s, e))
        if rng.random() < 0.05:
            rows.append((1000 + i, 1, who, "x", None, s, e))
    return rows


def _parse(text):
    try:
        if text is None or len(text) != 19 or text[10] != " ":
            return None
        return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _expected(calendar, requests, strict=False):
    """Free slots per request, slot by slot, straight from the rules."""
    out = {}
    for rid, _, date, p1, p2, _, _, _ in requests:
        day = datetime.date.fromisoformat(date)
        who = {p for p in (p1, p2) if p is not None}
        mine = [(_parse(s), _parse(e), s, e) for (_, _, u, _, _, s, e) in calendar if u in who]
        if any(a is None for a, _, _, _ in mine):
            continue
        if any(b is None and (a.date() == day or (strict and a.date() <= day)) for a, b, _, _ in mine):
            continue
        midnight = datetime.datetime.combine(day, datetime.time())
        free = []
        for k in range(29):
            s = midnight + datetime.timedelta(minutes=540 + 30 * k)
            blocked = False
            if k < 28 or strict:
                for a, b, _, _ in mine:
                    counts = a.date() == day or (strict and a.date() < day)
                    if counts and s < max(a, b) and s + datetime.timedelta(minutes=30) > a:
                        blocked = True
            if not blocked:
                free.append(s)
        out[rid] = free
    return out


def test_free_slots_match_the_rules(spark, tmp_path):
    rng = random.Random(7)
    calendar = _calendar(rng)
    requests = []
    for rid in range(1, 150):
        d = rng.choice(DAYS).isoformat()
        requests.append((rid, datetime.datetime(2024, 1, 1), d, rng.choice(PEOPLE), rng.choice(PEOPLE + [None]),
                         rng.randrange(0, 31), "", ""))
    folder = write_tables(spark, str(tmp_path), calendar=calendar, requests=requests)
    for strict, options in ((False, scheduling.DEFAULT_OPTIONS), (True, STRICT_OPTIONS)):
        want = _expected(calendar, requests, strict)
        got = {}
        for r in scheduling.free_slots(spark, folder, options).collect():
            got.setdefault(r.request_id, []).append((r.slot_index, r.slot_start))
        got = {k: [s for _, s in sorted(v)] for k, v in got.items()}
        want = {k: v for k, v in want.items() if v}
        assert got == want
    # Booked requests take exactly their chosen free slot.
    want = _expected(calendar, requests)
    for b in scheduling.book_requested_slots(spark, folder).collect():
        index = next(r[5] for r in requests if r[0] == b.request_id)
        assert b.start_time == want[b.request_id][index - 1]
