"""One-permutation MinHash sketches of word shingles, and exact comparison of shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kairos.llm.text import mix, shingle_hashes, split_words

# Bins of the one permutation, and how many neighbouring bins make a band.  Two
# sets of similarity 0.8 share at least one of the bands with a chance over 0.99999.
BINS = 256
ROWS = 6
BANDS = BINS // ROWS
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts, one text after another, and where each text's begin."""
    hashes, first = shingle_hashes(split_words(texts), words)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[new], row[new]
    return hashes, np.searchsorted(row, np.arange(len(texts) + 1))


def sketch(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` minima for every set; sets must not be empty.

    One hash function deals the shingles to bins and keeps each bin's minimum.
    An empty bin takes the value of another one, found by a random walk over the
    bins that is the same for all sets (optimal densification).
    """
    n = len(first) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    key = mix(hashes)
    cell = row * BINS + (key >> np.uint64(56)).astype(np.int64)
    order = np.lexsort((key, cell))
    cell, key = cell[order], key[order]
    least = np.ones(len(cell), bool)
    least[1:] = cell[1:] != cell[:-1]
    bins = np.full(n * BINS, _EMPTY)
    bins[cell[least]] = key[least]
    bins = bins.reshape(n, BINS)
    found, (i, j) = bins.copy(), np.nonzero(bins == _EMPTY)
    step = 0
    while len(i):
        step += 1
        other = (mix(j.astype(np.uint64) * np.uint64(0x10001) + np.uint64(step << 32)) >> np.uint64(56)).astype(np.int64)
        value = bins[i, other]
        found[i, j] = value
        left = value == _EMPTY
        i, j = i[left], j[left]
    return found


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each set; keys of different bands never mean the same."""
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(bins), BANDS)).copy()
    for k in range(ROWS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + bins[:, k:BANDS * ROWS:ROWS])
    return out


def sketch_texts(texts: pa.Array, words: int) -> dict[str, pa.Array]:
    """Size, 128-bit digest and band keys of each text's shingle set; a text without words has no bands."""
    hashes, first = distinct_shingles(texts, words)
    size = np.diff(first)
    full = np.flatnonzero(size)
    digests = np.zeros((2, len(size)), np.uint64)
    if len(full):
        begins = first[:-1][full]  # the sets between two of these are empty
        digests[0, full] = np.add.reduceat(mix(hashes), begins)
        digests[1, full] = np.add.reduceat(mix(hashes + np.uint64(1)), begins)
        keys = band_keys(sketch(hashes, np.append(begins, len(hashes)))).view(np.int64).ravel()
    else:
        keys = np.zeros(0, np.int64)
    bands = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *np.where(size > 0, BANDS, 0)]), pa.int32()), pa.array(keys))
    return {"n_shingles": pa.array(size, pa.int64()), "digest_a": pa.array(digests[0].view(np.int64)),
            "digest_b": pa.array(digests[1].view(np.int64)), "bands": bands}


def alike(left: pa.Array, right: pa.Array, words: int, percent: int) -> np.ndarray:
    """Whether the shingle sets of each text of ``left`` and its partner in ``right`` share ``percent`` of their union."""
    sets = [distinct_shingles(texts, words) for texts in (left, right)]
    hashes = np.concatenate([x for x, _ in sets])
    sizes = [np.diff(first) for _, first in sets]
    row = np.concatenate([np.repeat(np.arange(len(left)), n) for n in sizes])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    twice = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    both = np.bincount(row[1:][twice], minlength=len(left))
    return (both > 0) & (100 * both >= percent * (sizes[0] + sizes[1] - both))


def first_links(texts: pa.Array, labels: np.ndarray, second: np.ndarray, words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the texts of two blocks; ``second`` marks those of the other block, or all texts if there is only one.

    Texts with equal labels are known to be connected.  Each text is compared
    with all texts of the other labels through an index of their shingles.  The
    result names only links that connect what was not connected before.
    """
    hashes, first = distinct_shingles(texts, words)
    size = np.diff(first)
    row = np.repeat(np.arange(len(texts)), size)
    asks = np.flatnonzero(second if second.all() or not second.any() else ~second)
    indexed = second[row]
    order = np.argsort(hashes[indexed], kind="stable")
    shingles, owner = hashes[indexed][order], row[indexed][order]
    begin, end = np.searchsorted(shingles, hashes), np.searchsorted(shingles, hashes, "right")
    labels, left, right = labels.copy(), [], []
    for a in asks.tolist():
        own = slice(first[a], first[a + 1])
        n = end[own] - begin[own]
        at = np.arange(n.sum()) + np.repeat(begin[own] - np.cumsum(n) + n, n)
        both = np.bincount(owner[at], minlength=len(texts))
        near = np.flatnonzero((both > 0) & (100 * both >= percent * (size[a] + size - both)) & (labels != labels[a]))
        if not len(near):
            continue
        joined, which = np.unique(labels[near], return_index=True)
        near = near[which]
        labels[np.isin(labels, joined)] = labels[a]
        left.append(np.full(len(near), a))
        right.append(near)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2
