"""Finding benchmark passages in documents with Wu-Manber multi-pattern search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F

from kairos.llm.annotate import annotate
from kairos.llm.text import ALPHANUMERIC, mix, split_words

WINDOW = 10
# Benchmark text searched for at once; a larger benchmark is searched in several rounds.
BATCH_BYTES = 4 << 20
SHIFT_BITS = 20
# Bytes of text that one lane of the search runs through.
LANE = 512
SPACE, END = 32, 10
# Windows shorter than this many bytes would shorten everybody's shifts, so they are searched apart.
LENGTH_CLASSES = (1, 4, 12, 32)


class Passages(NamedTuple):
    """Texts as words with one space between and a line end after the last word."""

    data: np.ndarray   # bytes, with padding behind
    start: np.ndarray  # where each word begins
    first: np.ndarray  # text r has the words first[r] up to first[r + 1]


class Patterns(NamedTuple):
    """One length class of test strings with its Wu-Manber tables."""

    data: np.ndarray     # bytes of the benchmark, in which the strings lie
    start: np.ndarray
    size: np.ndarray
    words: np.ndarray    # number of words in each string
    shortest: int
    block: int           # bytes that select a shift
    shift: np.ndarray    # by block hash: how far the search may jump
    suffix: np.ndarray   # sorted hashes of the blocks that end each string's first ``shortest`` bytes
    order: np.ndarray    # the strings in that order
    owner: np.ndarray    # items that hold string i: owner[owner_first[i]:owner_first[i + 1]]
    owner_first: np.ndarray


def passages(texts: pa.Array) -> Passages:
    # A line end behind each text gives every word a byte of its own behind it.
    text = pa.large_string()
    texts = pc.binary_join_element_wise(pc.fill_null(texts.cast(text), ""), pa.scalar("", text), pa.scalar("\n", text))
    words = split_words(texts, ALPHANUMERIC)
    size = words.end - words.start + 1
    start = np.cumsum(size) - size
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] = 1
    inside[words.end + 1] -= 1
    data = words.data.copy()
    data[words.end] = SPACE
    data[words.end[words.first[1:][np.diff(words.first) > 0] - 1]] = END
    data = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    return Passages(np.concatenate([data, np.zeros(8, np.uint8)]), start, words.first)


def _block_hashes(data: np.ndarray, at: np.ndarray, block: int) -> np.ndarray:
    """Hashes of the ``block`` bytes that begin at each position."""
    eight = np.ascontiguousarray(sliding_window_view(data, 8)[at]).view(np.uint64).ravel()
    return mix(eight & np.uint64((1 << 8 * block) - 1))


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def _spans(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... (count[i] of them) for all i."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def build_patterns(texts: pa.Array, window: int = WINDOW) -> list[Patterns]:
    """Search tables for every run of ``window`` words of the texts, or the whole of shorter ones."""
    text = passages(texts)
    n_words = np.diff(text.first)
    count = np.where(n_words >= window, n_words - window + 1, np.minimum(n_words, 1))
    at = _spans(text.first[:-1], count)
    words = np.repeat(np.minimum(n_words, window), count)
    item = np.repeat(np.arange(len(n_words)), count)
    ends = np.append(text.start, len(text.data) - 8)[at + words] - 1
    held: dict[bytes, set[int]] = {}
    where: dict[bytes, tuple[int, int]] = {}
    raw = text.data.tobytes()
    for a, b, w, i in zip(text.start[at].tolist(), ends.tolist(), words.tolist(), item.tolist()):
        held.setdefault(raw[a:b], set()).add(i)
        where[raw[a:b]] = a, w
    found = []
    for low, high in zip(LENGTH_CLASSES, (*LENGTH_CLASSES[1:], 1 << 62)):
        own = [x for x in held if low <= len(x) < high]
        if not own:
            continue
        start, words = np.array([where[x] for x in own]).T
        size = np.array([len(x) for x in own])
        shortest = int(size.min())
        block = min(8, (shortest + 1) // 2 if shortest < 16 else 8)
        shift = np.full(1 << SHIFT_BITS, shortest - block + 1, np.int64)
        for j in range(shortest - block + 1):
            hashes = _block_hashes(text.data, start + j, block)
            np.minimum.at(shift, _slot(hashes), shortest - block - j)
        order = np.argsort(hashes, kind="stable")
        owners = [sorted(held[x]) for x in own]
        found.append(Patterns(text.data, start, size, words, shortest, block, shift, hashes[order], order,
                              np.concatenate(owners).astype(np.int64), np.cumsum([0, *map(len, owners)])))
    return found


def search(text: Passages, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences as (number of the first word, number of the string).

    Many lanes run through the text at once.  The block that would end a
    string's first bytes selects a shift; a shift of 0 selects the strings of
    the suffix bucket, which are then compared byte by byte.
    """
    behind = patterns.shortest - patterns.block
    stop = len(text.data) - 8 - patterns.shortest + 1
    if stop <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(0, stop, LANE)
    limit = np.minimum(at + LANE, stop)
    candidates = []
    while len(at):
        hashes = _block_hashes(text.data, at + behind, patterns.block)
        shift = patterns.shift[_slot(hashes)]
        here = shift == 0
        candidates.append((at[here], hashes[here]))
        at = at + np.maximum(shift, 1)
        going = at < limit
        at, limit = at[going], limit[going]
    at, hashes = map(np.concatenate, zip(*candidates))
    begins = (at == 0) | (text.data[at - 1] == SPACE) | (text.data[at - 1] == END)
    at, hashes = at[begins], hashes[begins]
    low, high = np.searchsorted(patterns.suffix, hashes, "left"), np.searchsorted(patterns.suffix, hashes, "right")
    which = patterns.order[_spans(low, high - low)]
    at = np.repeat(at, high - low)
    fits = at + patterns.size[which] < len(text.data) - 7
    at, which = at[fits], which[fits]
    after = text.data[at + patterns.size[which]]
    fits = (after == SPACE) | (after == END)
    at, which = at[fits], which[fits]
    same = np.ones(len(at), bool)
    for k in range(int(patterns.size[which].max(initial=0))):
        left = np.flatnonzero(same & (patterns.size[which] > k))
        if not len(left):
            break
        same[left] = text.data[at[left] + k] == patterns.data[patterns.start[which[left]] + k]
    return np.searchsorted(text.start, at[same]), which[same]


def _judge(texts: pa.Array, batches: list[tuple[list[str | None], list[Patterns]]]) -> dict[str, pa.Array]:
    text = passages(texts)
    change = np.zeros(len(text.start) + 1, np.int64)
    found: dict[int, set[str]] = {}
    for names, classes in batches:
        for patterns in classes:
            word, which = search(text, patterns)
            np.add.at(change, word, 1)
            np.add.at(change, word + patterns.words[which], -1)
            row = np.searchsorted(text.first, word, "right") - 1
            pairs = np.unique(np.stack([row, which]), axis=1) if len(row) else np.zeros((2, 0), np.int64)
            for r, p in pairs.T.tolist():
                owners = patterns.owner[patterns.owner_first[p]:patterns.owner_first[p + 1]].tolist()
                found.setdefault(r, set()).update(names[i] for i in owners if names[i] is not None)
    hits = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    items = [sorted(found.get(r, ())) for r in range(len(texts))]
    return {"n_words": pa.array(np.diff(text.first), pa.int64()), "n_hit": pa.array(np.diff(hits[text.first]), pa.int64()),
            "items": pa.array(items, pa.list_(pa.string()))}


def load_benchmark(benchmark: DataFrame, window: int = WINDOW) -> list[tuple[list[str | None], list[Patterns]]]:
    """Search tables of a benchmark (``item_id``, ``text``), in batches of bounded size.

    Items are read one by one, never all at once.  Those without text or word
    are left out, and rows of equal id are one item.
    """
    batches, names, texts, size = [], [], [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna(subset="text").distinct()
    for name, text in rows.toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text)
        if size >= BATCH_BYTES:
            batches.append((names, build_patterns(pa.array(texts, pa.string()), window)))
            names, texts, size = [], [], 0
    return [*batches, (names, build_patterns(pa.array(texts, pa.string()), window))]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Mark the words of each document that lie in a passage of the benchmark.

    A passage is any run of ``window`` words of an item, or the whole of a
    shorter item; a word is a run of letters a-z (A-Z are lower-cased), digits
    and non-ASCII characters.  Returns ``row`` (the named columns of ``docs``)
    and ``result`` with ``n_words``, ``n_hit`` (words inside an occurrence) and
    ``items`` (ids of the items found, sorted as strings; an item without an id
    counts in ``n_hit`` only).  Null and empty texts have no words, and an empty
    benchmark gives no hits.
    """
    tables = docs.sparkSession.sparkContext.broadcast(load_benchmark(benchmark, window))
    return annotate(docs, lambda texts: _judge(texts, tables.value), "n_words long, n_hit long, items array<string>", columns)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, that hold no passage of the benchmark."""
    return benchmark_hits(docs, benchmark, window).where("result.n_hit = 0").select("row.*")
