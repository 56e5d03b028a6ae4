"""Giving out slots in the order in which requests arrived, so that nobody is booked twice at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kairos.settings import DEFAULT_GRID, SlotGrid


def _nth_position(positions: int, n: int) -> int:
    """Place of the n-th set bit, counting from 1."""
    for _ in range(n - 1):
        positions &= positions - 1
    return (positions & -positions).bit_length() - 1


class _Diary:
    """One person's meetings of a day that were given out so far."""

    __slots__ = ("fixed", "limited")

    def __init__(self) -> None:
        self.fixed = 0
        self.limited: list[tuple[int, int]] = []  # (cancelled at, positions), few at any time

    def taken(self, now: int) -> int:
        if self.limited:
            self.limited = [(until, bits) for until, bits in self.limited if until > now]
        out = self.fixed
        for _, bits in self.limited:
            out |= bits
        return out

    def add(self, bits: int, until: int | None) -> None:
        if until is None:
            self.fixed |= bits
        else:
            self.limited.append((until, bits))


def allocate_in_order(requests: DataFrame, grid: SlotGrid = DEFAULT_GRID) -> DataFrame:
    """Add ``k``, the grid position each request gets, or null where its choice isn't open.

    Input: ``request_id, day, submitted_at, player1, player2, slot_index``,
    ``closed`` (bits of the positions that are never open to it) and
    ``cancelled_at``.  A request gets the ``slot_index``-th position that is
    neither closed nor held by a meeting of either player.  It holds it until
    ``cancelled_at``, if that is given; requests submitted then or later may
    take the position.  Order of arrival is ``submitted_at``, then ``request_id``.

    Days are independent of each other.  Each day's requests stream through one
    task in order of arrival; all that the task keeps is the taken positions
    of the people met so far that day, never the requests.
    """
    reach = -(-grid.length_minutes // grid.step_minutes) - 1  # positions on either side that a meeting overlaps
    span = (1 << (2 * reach + 1)) - 1

    def allocate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        today, diaries = None, {}
        for batch in batches:
            found = []
            times = [batch.column(c).cast(pa.int64()).to_pylist() for c in ("submitted_at", "cancelled_at")]
            others = [batch.column(c).to_pylist() for c in ("day", "player1", "player2", "slot_index", "closed")]
            for now, until, day, first, second, index, closed in zip(*times, *others):
                if day != today:
                    today, diaries = day, {}
                people = [diaries.setdefault(p, _Diary()) for p in {first, second}]
                for diary in people:
                    closed |= diary.taken(now)
                free = grid.full_mask & ~closed
                if index is None or not 1 <= index <= free.bit_count():
                    found.append(None)
                    continue
                k = _nth_position(free, index)
                found.append(k)
                if until is None or until > now:
                    bits = (span << k >> reach) & grid.full_mask
                    for diary in people:
                        diary.add(bits, until)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], [*batch.schema.names, "k"])

    schema = T.StructType([*requests.schema.fields, T.StructField("k", T.IntegerType())])
    in_order = requests.repartition("day").sortWithinPartitions("day", "submitted_at", "request_id")
    return in_order.mapInArrow(allocate, schema)
