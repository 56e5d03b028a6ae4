"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from kairos.llm.grammar import common_extension, mirrored, recompress
from kairos.llm.repetitions import find_runs, repetitions
from tests.llm.rows import ODD, documents, prose


def _plain_runs(words, least):
    """Every maximal stretch with T[i] = T[i + p], under its smallest period."""
    best = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            begin = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > begin and i - begin + p >= max(least, 2 * p):
                best.setdefault((begin, i - begin + p), p)
            i += 1
    return sorted((start, length, p) for (start, length), p in best.items())


def _sequences(rng, n, most, alphabet):
    for _ in range(n):
        words = [rng.randrange(alphabet) for _ in range(rng.randrange(most))]
        if words and rng.random() < 0.7:  # a stretch that repeats, with a repeat inside it at times
            part = words[:rng.randrange(1, 9)]
            words[rng.randrange(len(words)):] = (part * rng.randrange(1, 4) + part[:1] * rng.randrange(5)) * rng.randrange(1, 12)
        yield words


def test_extensions():
    rng = random.Random(1)
    for words in _sequences(rng, 60, 60, 3):
        text = np.array([100, *words, 101])
        levels = recompress(text)
        i, j = np.triu_indices(len(text), 1)
        plain = [next(k for k in range(len(text)) if b + k == len(text) or text[a + k] != text[b + k]) for a, b in zip(i, j)]
        assert common_extension(levels, i, j).tolist() == plain
        back = text[::-1]
        plain = [next(k for k in range(len(text)) if b + k == len(text) or back[a + k] != back[b + k]) for a, b in zip(i, j)]
        assert common_extension(mirrored(levels), i, j).tolist() == plain


@pytest.mark.parametrize("least", [1, 2, 5, 12])
@pytest.mark.parametrize("alphabet", [1, 2, 4, 30])
def test_all_runs_are_found(least, alphabet):
    texts = list(_sequences(random.Random(alphabet), 250, 90, alphabet))
    ids = np.array([w for t in texts for w in t], np.int64)
    first = np.cumsum([0, *map(len, texts)])
    expected = [(i, *run) for i, t in enumerate(texts) for run in _plain_runs(t, least)]
    assert [tuple(r) for r in find_runs(ids, first, least).tolist()] == sorted(expected, key=lambda r: (r[0], r[1], r[3]))


def test_texts(spark):
    rng = random.Random(2)
    texts = [*ODD, *(prose(n, n) for n in (5, 80, 900)), "Ab ab " * 9, "so it goes " * 700 + "on and on", "a b a b a c " * 30]
    texts += [" \n".join("w%d" % w for w in words) for words in _sequences(rng, 40, 120, 4)]
    found = {r.row.doc_id: r.result for r in repetitions(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\n", " ").split(" ") if w]
        runs = _plain_runs(words, 12)
        assert [tuple(r) for r in found[i].runs] == sorted(runs, key=lambda r: (r[0], r[2])) and found[i].n_words == len(words)
        gone = {k for start, length, p in runs for k in range(start + p, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert repetitions(documents(spark, [""]).limit(0)).collect() == []
