"""Run-length grammars by recompression, and longest common extensions answered from them.

Recompression shrinks a sequence level by level: equal neighbours become one
symbol for the block, then certain neighbouring pairs become one symbol each,
and so on until a single symbol is left.  Equal stretches are compressed the
same way wherever they stand, except at their borders, so two positions are
compared by climbing the levels while their symbols agree and descending to
the first difference.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kairos.llm.text import mix


class Level(NamedTuple):
    symbols: np.ndarray
    parent: np.ndarray  # for each symbol the place of its parent on the next level
    first: np.ndarray   # for each parent the place of its first child, and the number of symbols
    blocks: bool        # whether parents are blocks of equal symbols, else pairs


def _named(symbols: np.ndarray, first: np.ndarray, keys: np.ndarray, joined: np.ndarray, fresh: int) -> tuple[np.ndarray, int]:
    """The next level's symbols: a new name for each distinct key where children were joined."""
    above = symbols[first]
    names, which = np.unique(keys, return_inverse=True)
    above[joined] = fresh + which
    return above, fresh + len(names)


def recompress(sequence: np.ndarray) -> list[Level]:
    """The levels of a grammar that derives just ``sequence`` (numbers from 0 to 2**31), the sequence itself first."""
    levels: list[Level] = []
    symbols, fresh, turn = sequence.astype(np.int64), int(sequence.max(initial=0)) + 1, 0
    while len(symbols) > 1:
        turn += 1
        blocks = turn % 2 == 1
        starts = np.ones(len(symbols), bool)
        if blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:
            right = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) >> np.uint64(63)).astype(bool)
            starts[1:] = right[:-1] | ~right[1:]
        if starts.all():
            continue
        first = np.flatnonzero(starts)
        size = np.diff(first, append=len(symbols))
        joined = np.flatnonzero(size > 1)
        at = first[joined]
        second = size[joined] if blocks else symbols[at + 1]
        above, fresh = _named(symbols, first, symbols[at] << 31 | second, joined, fresh)
        levels.append(Level(symbols, np.cumsum(starts) - 1, np.append(first, len(symbols)), blocks))
        symbols = above
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar for the reversed sequence."""
    return [Level(x.symbols[::-1], x.parent[-1] - x.parent[::-1], len(x.symbols) - x.first[::-1], x.blocks) for x in levels]


def common_extension(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols of the sequence agree from ``i`` and from ``j`` on, for each pair of different positions.

    The last symbol of the sequence must occur nowhere else in it.
    """
    place, a, b = np.arange(len(i)), i, j
    stopped = []
    for level in levels:
        same = level.symbols[a] == level.symbols[b]
        stopped.append([(place[~same], a[~same], b[~same])])
        place, a, b = place[same], a[same], b[same]
        up, over = level.parent[a], level.parent[b]
        inside = np.flatnonzero((level.first[up] != a) | (level.first[over] != b))
        if len(inside):
            # One of them stands within its parent: go on to where both are at a border, or differ.
            left, right = level.first[up[inside] + 1] - a[inside], level.first[over[inside] + 1] - b[inside]
            step = np.minimum(left, right)
            ends = left != right
            stopped[-1].append((place[inside[ends]], (a[inside] + step)[ends], (b[inside] + step)[ends]))
            up[inside] += 1
            over[inside] += 1
            going = np.ones(len(a), bool)
            going[inside[ends]] = False
            place, up, over = place[going], up[going], over[going]
        a, b = up, over
        if not len(a):
            break
    place, a, b = (np.zeros(0, np.int64) for _ in range(3))
    for k in range(len(stopped) - 1, -1, -1):
        if len(a):
            level = levels[k]
            a, b, x, y = level.first[a], level.first[b], a, b
            same = level.symbols[a] == level.symbols[b]
            step = np.minimum(level.first[x + 1] - a, level.first[y + 1] - b) if level.blocks else 1
            a, b = a + same * step, b + same * step
        place, a, b = (np.concatenate(x) for x in zip((place, a, b), *stopped[k]))
    found = np.empty(len(i), np.int64)
    found[place] = a - i[place]
    return found
