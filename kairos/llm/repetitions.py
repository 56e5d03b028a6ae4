"""Periodic runs of words: stretches that repeat the same words over and over.

A run is as long as its period allows on both sides.  Every run of period p
holds one of the positions that lie evenly spaced, a little closer than p, so
only those are tried for each p: about n log n for n words.  A grammar of the
text then tells how far the repetition reaches from there in both directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kairos.llm.annotate import annotate
from kairos.llm.grammar import common_extension, mirrored, recompress
from kairos.llm.text import NOT_SPACE, split_words, text_bytes

# Extensions asked for at once.
_CHUNK = 1 << 17


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts as they stand, and where those of each text begin."""
    data, _ = text_bytes(texts)
    found = split_words(texts)
    offsets = np.append(0, np.cumsum(found.end - found.start))
    words = pa.StringArray.from_buffers(len(found.start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[NOT_SPACE[data]]))
    return words, found.first


def _candidates(sequence: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods that might belong to a run; every run has one at least."""
    width = max(1, min(3, -(-least // 2)))  # words compared at each position
    codes = np.zeros(len(sequence) - width + 1, np.uint32)
    for k in range(width):
        codes = codes * np.uint32(0x9E3779B1) + sequence[k:k + len(codes)].astype(np.uint32)
    at, period = [], []
    for p in range(1, longest // 2 + 1):
        spacing = max(least - p, p) - width + 1
        hits = np.flatnonzero(codes[:-p:spacing] == codes[p::spacing])
        if len(hits):
            at.append(hits * spacing)
            period.append(np.full(len(hits), p))
    return (np.concatenate(at), np.concatenate(period)) if at else (np.zeros(0, np.int64),) * 2


def find_runs(ids: np.ndarray, first: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs of at least ``least`` words and two periods, as rows (text, start, length, period) in this order.

    ``ids`` holds the numbered words of all texts, ``first`` where each text's begin.
    """
    n = np.diff(first)
    # A number of its own stands between texts, so nothing reaches from one into another.
    borders = first + np.arange(len(first))
    sequence = np.empty(len(ids) + len(first), np.int64)
    inner = np.ones(len(sequence), bool)
    inner[borders] = False
    sequence[inner] = ids
    sequence[borders] = int(ids.max(initial=0)) + 1 + np.arange(len(first))
    text = np.cumsum(~inner) - 1
    if n.max(initial=0) < least:
        return np.zeros((0, 4), np.int64)
    at, period = _candidates(sequence, int(n.max()), least)
    within = text[at] == text[at + period]
    at, period = at[within], period[within]

    # Only texts with candidates need a grammar.
    wanted = np.zeros(len(first), bool)
    wanted[text[at]] = True
    kept = wanted[text]
    kept[-1] = True
    place, back = np.cumsum(kept) - 1, np.flatnonzero(kept)
    levels = recompress(sequence[kept])
    behind, size = mirrored(levels), len(back)
    found = []
    for a in range(0, len(at), _CHUNK):
        i, p = place[at[a:a + _CHUNK]], period[a:a + _CHUNK]
        start = i - common_extension(behind, size - i, size - i - p)
        end = i + p + common_extension(levels, i, i + p)
        long = end - start >= np.maximum(least, 2 * p)
        found.append(np.unique(np.stack([start[long], (end - start)[long], p[long]], axis=1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)
    # Multiples of a period reach as far; the smallest one comes first.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    start, length, period = runs[new].T
    start = back[start]
    runs = np.stack([text[start], start - borders[text[start]] - 1, length, period], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def judge_repetitions(texts: pa.Array, least: int) -> dict[str, pa.Array]:
    words, first = _words(texts)
    ids = words.dictionary_encode().indices.to_numpy()
    text, start, length, period = find_runs(ids, first, least).T
    # Every run keeps one period; what other runs repeat goes even there.
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, first[text] + start + period, 1)
    np.add.at(change, first[text] + start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    left = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept))[first], pa.int32()), words.filter(pa.array(kept)))
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
    return {"n_words": pa.array(np.diff(first), pa.int64()),
            "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), runs),
            "collapsed": pc.binary_join(left, " ")}


def repetitions(docs: DataFrame, columns: tuple[str, ...] = ("*",), least: int = 12) -> DataFrame:
    """Find all periodic runs of words in the column ``text``, and the text without the repetitions.

    Words are runs of anything but ASCII white space and are equal only if all
    characters are.  A run has a smallest period q, at least ``least`` and
    2 * q words, and can't be made longer.  Returns ``row`` (the named columns)
    and ``result`` with ``n_words``, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start and period) and ``collapsed``: the words left
    when every run keeps only its first period, joined by single spaces.  Null
    texts and texts without words have no runs and an empty ``collapsed``.
    """
    return annotate(docs, lambda texts: judge_repetitions(texts, least),
                    "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string", columns)
