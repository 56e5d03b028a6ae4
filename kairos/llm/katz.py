"""Log-probabilities of texts under a word bigram model with Katz backoff.

P(w | v) is a Good-Turing discounted count where v w was seen in training, and
else the rest of the probability shared out by the words' own frequencies:

    P(w | v) = d(c(v w)) c(v w) / c(v)          if c(v w) > 0
             = alpha(v) P(w)                    else

Texts are read once for word counts and once for word pairs.  Every block of
texts sends its pairs, sorted and packed into arrays, to the partition of the
model that owns the word; that partition counts them over the whole corpus and
answers with sums for each document.  So neither the corpus nor the model ever
lies in one place, and one word pair costs one entry per document, however
common it is.  A score is the sum of those answers:

    sum of log c(v w) + log d for seen pairs, of log P(w) + log (alpha(v) c(v))
    for unseen ones, less log c(v) for each v; and since each word stands
    before another token exactly once, that is log c(w) for each token w.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from kairos.llm.tables import keep, write_table
from kairos.llm.text import blocks, mix, split_words, word_hashes

# Pairs seen more often than this keep nearly their whole count; the rest of it
# leaves every context something for words that never followed it.
MOST_DISCOUNTED, LARGE_DISCOUNT = 5, 0.999
BLOCK_BYTES = 4 << 20
# Distinct words that one task holds before it passes their counts on.
MOST_HELD = 2 << 20
HASH = np.uint64((1 << 48) - 1)
END = np.uint64(0)  # closes each text, and stands before its first word
MESSAGE = "to long, kind string, source long, payload binary"


class Words(NamedTuple):
    """Word statistics of the training texts, of a size that doesn't depend on theirs."""

    total: int                 # tokens
    distinct: int
    discounts: np.ndarray      # by count, up to MOST_DISCOUNTED; the last holds for larger ones
    unknown: float             # probability of a word not seen in training
    scale: float               # makes the probabilities of the others sum to the rest
    common: np.ndarray         # hashes of the most frequent words, in ascending order
    common_counts: np.ndarray

    def probability(self, count: np.ndarray) -> np.ndarray:
        known = self.discounts[np.minimum(count, MOST_DISCOUNTED + 1)] * count * self.scale
        return np.where(count > 0, known, self.unknown)


def good_turing(counts: dict[int, int]) -> np.ndarray:
    """Discount factors by count from the number of n-grams seen once, twice and so on.

    Where these numbers are too few or too uneven for the estimate to lie
    between 0 and 1, half an occurrence is taken off instead.
    """
    k = MOST_DISCOUNTED
    n = np.array([counts.get(r, 0) for r in range(k + 2)], float)
    out = np.append(np.ones(k + 1), LARGE_DISCOUNT)
    rest = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    for r in range(1, k + 1):
        value = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        out[r] = value if 0 < value < 1 else (r - 0.5) / r
    return out


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, the token before each, and the text each is from."""
    words = split_words(texts)
    token = np.insert(word_hashes(words) & HASH, words.first[1:], END)
    return token, np.append(END, token)[:-1], np.repeat(np.arange(len(texts)), np.diff(words.first) + 1)


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins in sorted arrays."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return np.flatnonzero(new)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else np.zeros(0, values.dtype)


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every token in ``text``, as ``word`` (a hash) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            word, n = map(np.concatenate, zip(*held))
            order = np.argsort(word, kind="stable")
            starts = _starts(word[order])
            return word[order][starts], _sums(n[order], starts)

        for batch in blocks(batches, limit=BLOCK_BYTES):
            held.append(np.unique(_tokens(batch.column("text"))[0], return_counts=True))
            if sum(len(word) for word, _ in held) > MOST_HELD:
                held = [merged()]
                if len(held[0][0]) > MOST_HELD // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["word", "n"])
                    held = []
        if held:
            word, n = merged()
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts_of_counts(rows: DataFrame) -> dict[int, int]:
    return {row.n: row.many for row in rows.where(F.col("n") <= MOST_DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("many")).collect()}


def word_statistics(training: DataFrame, parts: int) -> Words:
    """Counts that every partition needs.  Words with over 1 / (4 ``parts``) of all tokens are listed: 4 ``parts`` at most."""
    table = keep(word_counts(training))
    total, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    discounts = good_turing(_counts_of_counts(table))
    common = table.where(F.col("n") * 4 * parts > total).orderBy("word").collect()
    used = table.groupBy(F.least("n", F.lit(MOST_DISCOUNTED + 1)).alias("r")).agg(F.sum("n").alias("n")).collect()
    known = float(sum(discounts[row.r] * row.n for row in used))
    unknown = max(1 - known / total, 1 / (total + 1)) if total else 1.0
    return Words(total, distinct, discounts, unknown, (1 - unknown) / max(known, 1e-300),
                 np.array([row.word for row in common], np.uint64), np.array([row.n for row in common], np.int64))


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _six(hashes: np.ndarray) -> np.ndarray:
    """The six low bytes of each hash."""
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :6])


def _eight(packed: np.ndarray) -> np.ndarray:
    return np.pad(packed, ((0, 0), (0, 2))).view(np.uint64).ravel()


def _messages(rows: list[tuple[int, str, int, tuple]]) -> pa.RecordBatch:
    to, kind, source, payload = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(to, pa.int64()), pa.array(kind), pa.array(source, pa.int64()),
                                       pa.array([pickle.dumps(x, 5) for x in payload], pa.binary())], ["to", "kind", "source", "payload"])


def _send_pairs(batches: Iterator[pa.RecordBatch], words: Words, parts: int) -> Iterator[pa.RecordBatch]:
    """Each block's pairs to the partitions that own their words, and its ids to where the answers meet."""
    for number, batch in enumerate(blocks(batches, limit=BLOCK_BYTES)):
        source = TaskContext.get().partitionId() << 32 | number
        word, before, doc = _tokens(batch.column("text"))
        known = np.isin(word, words.common)
        to = (np.where(known, mix(word + mix(before)), mix(word)) % np.uint64(parts)).astype(np.uint32)
        order = np.lexsort((before, word, to))
        to, word, before, doc = to[order], word[order], before[order], doc[order]
        entry = _starts(word, before, doc)
        times = np.diff(np.append(entry, len(word)))
        to, word, before, doc = to[entry], word[entry], before[entry], doc[entry]
        training = batch.column("training").to_numpy(zero_copy_only=False).astype(bool)
        rows = [(source, "ids", source, (batch.column("doc_id").to_pylist(), np.bincount(doc, times, batch.num_rows)))]
        for a, b in zip(cuts := _starts(to), [*cuts[1:], len(to)]):
            pair = _starts(word[a:b], before[a:b])
            own = _starts(word[a:b][pair])
            rows.append((int(to[a]), "pairs", source, (
                _six(word[a:b][pair][own]), _small(np.diff(np.append(own, len(pair)))), _six(before[a:b][pair]),
                _small(np.diff(np.append(pair, b - a))), _small(doc[a:b]), _small(times[a:b]), np.packbits(training), len(training))))
        yield _messages(rows)


def _answer_pairs(table: pa.Table, words: Words, parts: int) -> pa.Table:
    """Count one partition's pairs over all training texts and sum what they mean for each document."""
    got = [(s, *pickle.loads(x)) for s, x in zip(table["source"].to_pylist(), table["payload"].to_pylist())]
    word = np.concatenate([np.repeat(_eight(w), n) for _, w, n, *_ in got])
    before = np.concatenate([_eight(v) for _, _, _, v, *_ in got])
    seen = []
    for _, _, _, _, size, doc, times, training, n in got:
        training = np.unpackbits(training, count=n).view(bool)
        seen.append(_sums(np.where(training[doc], times, 0).astype(np.int64), np.cumsum(size, dtype=np.int64) - size))
    order = np.lexsort((before, word))
    word, before, seen = word[order], before[order], np.concatenate(seen)[order]
    pair = _starts(word, before)
    count = _sums(seen, pair)
    group = np.empty(len(order), np.int64)
    group[order] = np.repeat(np.arange(len(pair)), np.diff(np.append(pair, len(order))))
    word, before = word[pair], before[pair]
    del order, seen
    own = _starts(word)
    total = np.repeat(_sums(count, own), np.diff(np.append(own, len(word))))
    if len(words.common):
        at = np.minimum(np.searchsorted(words.common, word), len(words.common) - 1)
        total = np.where(words.common[at] == word, words.common_counts[at], total)
    chance = words.probability(total)
    kind = np.minimum(count, MOST_DISCOUNTED + 1)
    direct = np.where(count > 0, np.log10(np.maximum(count, 1)), np.log10(chance)) - np.log10(np.maximum(total, 1))
    base = np.log10(total + 1)
    rows = [(0, "counts", 0, tuple(np.bincount(count[count <= MOST_DISCOUNTED + 1], minlength=MOST_DISCOUNTED + 2).tolist()))]
    at, unseen = 0, []
    for i, (source, _, _, v, size, doc, times, _, n) in enumerate(got):
        which = np.repeat(group[at:at + len(v)], size)
        at += len(v)
        used = np.unique(doc)
        sums = [np.bincount(doc, times * x[which], n)[used] for x in (base, direct)]
        tallies = [_small(np.bincount(doc, times * x, n)[used]) for x in (total[which] > 0, *(kind[which] == r for r in range(1, MOST_DISCOUNTED + 2)))]
        rows.append((source, "sums", source, (used, *sums, *tallies)))
        new = count[which] == 0
        unseen.append((before[which[new]], np.full(new.sum(), i), doc[new].astype(np.int64), times[new].astype(np.int64)))
    v, source, doc, times = map(np.concatenate, zip(*unseen))
    to = mix(v) % np.uint64(parts)
    order = np.argsort(to, kind="stable")
    for a, b in zip(cuts := _starts(to[order]), [*cuts[1:], len(to)]):
        own = order[a:b]
        # Sources come in ascending order within each message.
        named, first = np.unique(source[own], return_index=True)
        rows.append((int(to[own[0]]), "unseen", 0, (_six(v[own]), _small(doc[own]), _small(times[own]), [got[i][0] for i in named], first)))
    used = np.flatnonzero(count)
    order = used[np.lexsort((before[used], mix(before[used]) % np.uint64(parts)))]
    v, kind = before[order], kind[order]
    starts = _starts(v)
    tallies = [_sums(np.where(kind == r, count[order] if r > MOST_DISCOUNTED else 1, 0), starts) for r in range(1, MOST_DISCOUNTED + 2)]
    chance, v = _sums(chance[order], starts), v[starts]
    to = mix(v) % np.uint64(parts)
    for a, b in zip(cuts := _starts(to), [*cuts[1:], len(to)]) if len(to) else ():
        rows.append((int(to[a]), "contexts", 0, (_six(v[a:b]), chance[a:b], *(_small(x[a:b]) for x in tallies))))
    return pa.Table.from_batches([_messages(rows)])


def _answer_contexts(table: pa.Table, discounts: np.ndarray) -> pa.Table:
    """What backing off costs after each context: log10 of alpha(v) c(v), summed for each document."""
    got = [(k, s, *pickle.loads(x)) for k, s, x in zip(table["kind"].to_pylist(), table["source"].to_pylist(), table["payload"].to_pylist())]
    known = [x[2:] for x in got if x[0] == "contexts"]
    lost = (1 - discounts[1:]) * np.append(np.arange(1, MOST_DISCOUNTED + 1), 1)
    context = np.concatenate([np.zeros(0, np.uint64), *(_eight(x[0]) for x in known)])
    left = np.concatenate([np.zeros(0), *(sum(w * n for w, n in zip(lost, x[2:])) for x in known)])
    taken = np.concatenate([np.zeros(0), *(x[1] for x in known)])
    order = np.argsort(context, kind="stable")
    starts = _starts(context[order])
    context, cost = context[order][starts], np.log10(_sums(left[order], starts) / (1 - _sums(taken[order], starts)))
    rows, answers = [(0, "none", 0, ())], {}
    for kind, _, *rest in got:
        if kind == "unseen":
            v, doc, times, sources, first = rest
            v = _eight(v)
            at = np.minimum(np.searchsorted(context, v), max(len(context) - 1, 0))
            value = times * np.where(context[at] == v, cost[at], 0.0) if len(context) else np.zeros(len(v))
            for source, a, b in zip(sources, first, [*first[1:], len(v)]):
                answers.setdefault(source, []).append((doc[a:b], value[a:b]))
    for source, parts in answers.items():
        doc, value = map(np.concatenate, zip(*parts))
        used, place = np.unique(doc, return_inverse=True)
        rows.append((source, "backoff", source, (used, np.bincount(place, value))))
    return pa.Table.from_batches([_messages(rows)])


def _finish(table: pa.Table, words: Words, discounts: np.ndarray) -> pa.Table:
    """Add up all answers for one block's documents."""
    got = [(k, pickle.loads(x)) for k, x in zip(table["kind"].to_pylist(), table["payload"].to_pylist())]
    ids, size = next(x for k, x in got if k == "ids")
    base, score, known = np.zeros(len(ids)), np.zeros(len(ids)), np.zeros(len(ids), np.int64)
    for kind, x in got:
        if kind == "sums":
            used, b, s, n, *tallies = x
            base[used] += b
            known[used] += n
            score[used] += s + sum(np.log10(d) * t for d, t in zip(discounts[1:], tallies))
        elif kind == "backoff":
            score[x[0]] += x[1]
    base -= size * np.log10(words.total + words.distinct + 1)
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": size.astype(np.int64), "n_known": known,
                     "train_tokens": np.full(len(ids), words.total), "base_score": base, "score": score})


def score_texts(docs: DataFrame, training: Column, parts: int) -> DataFrame:
    """Score all texts of ``docs`` under a model of those rows for which ``training`` holds.

    Reads ``doc_id`` and ``text``, and returns per row ``doc_id``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words with one added to each count) and ``score``, both
    log10 probabilities.  Null texts are empty: only the end is scored.  An empty
    table gives no rows; without training texts every token is unknown.
    ``parts`` is the number of partitions of the model.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(training, F.lit(False)).alias("training"))
    stats = word_statistics(rows.where("training"), parts)
    words = docs.sparkSession.sparkContext.broadcast(stats)
    sent = rows.mapInArrow(lambda batches: _send_pairs(batches, words.value, parts), MESSAGE)

    def answer(table: pa.Table) -> pa.Table:
        return _answer_pairs(table, words.value, parts) if table["kind"][0].as_py() == "pairs" else table

    answers = write_table(sent.groupBy("to", "kind").applyInArrow(answer, MESSAGE), "pairs")
    counts = np.zeros(MOST_DISCOUNTED + 2, np.int64)
    for row in answers.where("kind = 'counts'").select("payload").toLocalIterator():
        counts += pickle.loads(row.payload)
    discounts = good_turing(dict(enumerate(counts.tolist())))
    contexts = answers.where("kind in ('contexts', 'unseen')").groupBy("to").applyInArrow(lambda t: _answer_contexts(t, discounts), MESSAGE)
    final = answers.where("kind in ('ids', 'sums')").unionByName(contexts.where("kind = 'backoff'"))
    return final.groupBy("source").applyInArrow(
        lambda t: _finish(t, words.value, discounts),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
