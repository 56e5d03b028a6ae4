"""The backoff model against the same formulas written over dictionaries."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kairos.llm.katz import LARGE_DISCOUNT, MOST_DISCOUNTED, good_turing, score_texts
from tests.llm.rows import ODD, documents, prose, words

TEXTS = [*(prose(n, n) for n in range(3, 90)), *ODD, "unheard words follow the", "the unheard the"]


class Model:
    """Whole tables of counts in one process."""

    def __init__(self, texts):
        self.one, self.two = Counter(), defaultdict(Counter)
        for text in texts:
            before = None
            for token in [*words(text), None]:
                self.one[token] += 1
                self.two[before][token] += 1
                before = token
        self.total = sum(self.one.values())
        self.d1 = good_turing(Counter(self.one.values()))
        self.d2 = good_turing(Counter(n for row in self.two.values() for n in row.values()))
        known = sum(self.discounted(self.d1, n) for n in self.one.values())
        self.unknown = max(1 - known / self.total, 1 / (self.total + 1))
        self.scale = (1 - self.unknown) / known

    @staticmethod
    def discounted(discounts, n):
        return n * (discounts[n] if n <= MOST_DISCOUNTED else LARGE_DISCOUNT)

    def alone(self, w):
        return self.discounted(self.d1, self.one[w]) * self.scale if w in self.one else self.unknown

    def after(self, v, w):
        row = self.two.get(v)
        if not row:
            return self.alone(w)
        if w in row:
            return self.discounted(self.d2, row[w]) / self.one[v]
        left = 1 - sum(self.discounted(self.d2, n) for n in row.values()) / self.one[v]
        return left / (1 - sum(self.alone(x) for x in row)) * self.alone(w)

    def score(self, text):
        own = [*words(text), None]
        return sum(math.log10(self.after(v, w)) for v, w in zip([None, *own], own))


@pytest.mark.parametrize("parts", [1, 7])
def test_scores_equal_the_recursive_formula(spark, parts):
    docs = documents(spark, TEXTS).repartition(3)
    found = score_texts(docs, F.col("doc_id") % 7 != 2, parts).collect()
    model = Model([text for i, text in enumerate(TEXTS) if i % 7 != 2])
    assert sorted(r.doc_id for r in found) == list(range(len(TEXTS)))
    for r in found:
        own = [*words(TEXTS[r.doc_id]), None]
        base = sum(math.log10((model.one[w] + 1) / (model.total + len(model.one) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in model.one for w in own), model.total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(model.score(TEXTS[r.doc_id]), rel=1e-9)


def test_probabilities_sum_to_one():
    model = Model(TEXTS)
    for v in ["the", "of", None, "unheard", "never seen"]:
        assert sum(model.after(v, w) for w in [*model.one, "another"]) == pytest.approx(1)


def test_discounts_lie_between_zero_and_one():
    for counts in ({}, {1: 5}, {1: 100, 2: 40, 3: 20, 4: 12, 5: 8, 6: 5}, {r: 9 for r in range(1, 7)}):
        found = good_turing(counts)
        assert np.all((found[1:] > 0) & (found[1:] < 1))


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = documents(spark, ["a b", None])
    assert score_texts(docs.limit(0), F.lit(True), 3).collect() == []
    found = score_texts(docs, F.lit(None).cast("boolean"), 3).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in found) == [(0, 3, 0, 0, 0.0), (1, 1, 0, 0, 0.0)]
