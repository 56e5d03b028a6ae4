"""Toxicity scores from subword embeddings and a linear softmax, trained together in numpy.

A text is the bag of its words' character n-grams.  Their embeddings are
averaged and go to a softmax over the two labels.  A misspelt insult shares most
n-grams with the known spelling, so it is recognised without having been seen.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from kairos.llm.annotate import annotate
from kairos.llm.text import text_bytes

SIZES = (3, 4, 5)
BUCKET_BITS = 18
DEPTH = 8
# Most labelled documents of label 0 and of label 1 that training may use, and most characters of each.
PER_LABEL = (6000, 2000)
MOST_CHARS = 2000
# N-grams of fewer training texts than this would let the model learn single texts by heart.
LEAST_TEXTS = 12
_LETTER = np.zeros(256, np.uint8)
_LETTER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[128:] = np.arange(128, 256)
_LETTER[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)


class Classifier(NamedTuple):
    embed: np.ndarray    # buckets x DEPTH
    weights: np.ndarray  # DEPTH x 2
    offset: np.ndarray   # 2


def subwords(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bucket and row of every n-gram of each size, over whole texts.

    Words are runs of letters, digits and non-ASCII characters; an n-gram may
    take in the space on either side of a word but never reaches into another.
    """
    data, rows = text_bytes(pc.binary_join_element_wise(
        pa.scalar(" ", pa.large_string()), pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")),
        pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())))
    data = _LETTER[data]
    blank = np.flatnonzero(data == 0)
    # Bytes from each position up to the next blank behind it, that blank included.
    room = np.append(blank, len(data))[np.searchsorted(blank, np.arange(len(data)), "right")] - np.arange(len(data)) + 1
    row_of = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    found, code = [], data.astype(np.uint32)
    for n in range(2, max(SIZES) + 1):
        code = code[:-1] * np.uint32(0x01000193) ^ data[n - 1:]
        if n in SIZES:
            at = np.flatnonzero(room[:len(code)] >= n)
            mixed = (code[at] ^ (code[at] >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            found.append(((mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), row_of[at]))
    return found


def _shares(texts: pa.Array, step: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of each text, each once with its share of the text, and how many are left of each text.

    A few texts are cut up at a time, so only the compact result covers all.
    """
    parts, texts_with = [], np.zeros(1 << BUCKET_BITS, np.int64)
    for a in range(0, len(texts), step):
        own = texts.slice(a, step)
        bucket, row = (np.concatenate(x) for x in zip(*subwords(own)))
        pair, count = np.unique(row.astype(np.int64) << BUCKET_BITS | bucket, return_counts=True)
        row, bucket = pair >> BUCKET_BITS, (pair & ((1 << BUCKET_BITS) - 1)).astype(np.int32)
        texts_with += np.bincount(bucket, minlength=len(texts_with))
        parts.append((bucket, (count / np.bincount(row, count, len(own))[row]).astype(np.float32), row.astype(np.int16), len(own)))
    common = texts_with >= min(LEAST_TEXTS, 1 + len(texts) // 20)
    total = int(texts_with[common].sum())
    buckets, shares, sizes, at = np.empty(total, np.int32), np.empty(total, np.float32), [], 0
    for bucket, share, row, n in (parts.pop(0) for _ in range(len(parts))):
        kept = common[bucket]
        end = at + int(kept.sum())
        buckets[at:end], shares[at:end] = bucket[kept], share[kept]
        sizes.append(np.bincount(row[kept], minlength=n))
        at = end
    return buckets, shares, np.concatenate(sizes)


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 1200, seed: int = 0) -> Classifier:
    """Fit embeddings and softmax to labelled texts, with AdaGrad on the cross-entropy."""
    n = len(texts)
    bucket, share, size = _shares(texts)
    first = np.concatenate([[0], np.cumsum(size)])
    rng = np.random.default_rng(seed)
    embed = np.zeros((1 << BUCKET_BITS, DEPTH), np.float32)  # an n-gram never trained stays neutral
    weights = rng.normal(0, 1, (DEPTH, 2)).astype(np.float32)
    offset = np.zeros(2, np.float32)
    past = [np.full_like(embed, 1e-8), np.full_like(weights, 1e-8), np.full_like(offset, 1e-8)]
    for _ in range(min(60, -(-steps * 64 // n))):
        for docs in np.array_split(rng.permutation(n), max(1, n // 64)):
            size = first[docs + 1] - first[docs]
            at = np.arange(size.sum()) + np.repeat(first[docs] - np.cumsum(size) + size, size)
            own, part, weight = np.repeat(np.arange(len(docs)), size), bucket[at], share[at]
            seen = embed[part] * weight[:, None]
            mean = np.stack([np.bincount(own, seen[:, k], len(docs)) for k in range(DEPTH)], axis=1)
            error = _softmax(mean @ weights + offset)
            error[np.arange(len(docs)), toxic[docs]] -= 1
            error /= len(docs)
            spread = (error @ weights.T).astype(np.float32)
            used, back = np.unique(part, return_inverse=True)
            grad = np.stack([np.bincount(back, spread[own, k] * weight, len(used)) for k in range(DEPTH)], axis=1)
            past[0][used] += grad * grad
            embed[used] -= 0.1 * grad / np.sqrt(past[0][used])
            for p, g, old in ((weights, mean.T @ error, past[1]), (offset, error.sum(axis=0), past[2])):
                old += g * g
                p -= 0.1 * g / np.sqrt(old)
    return Classifier(embed, weights, offset)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def leaning(model: Classifier) -> tuple[np.ndarray, float]:
    """What each bucket adds to the log-odds of label 1, and the constant part."""
    return (model.embed @ (model.weights[:, 1] - model.weights[:, 0])).astype(np.float32), float(model.offset[1] - model.offset[0])


def judge_toxicity(texts: pa.Array, buckets: np.ndarray, constant: float) -> dict[str, pa.Array]:
    """The softmax over averaged embeddings is linear in them, so each n-gram needs one table entry."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for bucket, row in subwords(texts):
        total += np.bincount(row, buckets[bucket], len(texts))
        count += np.bincount(row, minlength=len(texts))
    odds = total / np.maximum(count, 1) + constant
    return {"score": pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))), pa.float64())}


def training_rows(source: DataFrame, labels: DataFrame, per_label: tuple[int, int] = PER_LABEL) -> tuple[pa.Array, np.ndarray, float]:
    """Labelled texts for training: a bounded sample, at most ``per_label`` documents of labels 0 and 1.

    Documents are chosen by a hash of their id from ``labels`` (``doc_id``,
    ``toxic``) alone, and only then looked up in ``source`` (``doc_id``,
    ``text``); of a long one, a piece that begins anywhere in it.  The third
    result is by how much the log-odds of label 1 are higher in the sample than
    in all of ``labels``.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic", F.xxhash64("doc_id").alias("order"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    first, second = (known.where(F.col("toxic") == k).orderBy("order").limit(per_label[k]) for k in (0, 1))
    at = F.floor(F.greatest(F.length("text") - MOST_CHARS, F.lit(0)) * F.pmod(F.xxhash64("doc_id", F.lit("place")), F.lit(1 << 20)) / float(1 << 20))
    # At most the sum of per_label rows are broadcast.
    pieces = source.where("text is not null").select("doc_id", "text").join(F.broadcast(first.unionByName(second)), "doc_id").select(
        "toxic", "order", F.substring("text", (at + 1).cast("int"), F.lit(MOST_CHARS)).alias("text"))
    table = pieces.toArrow().sort_by([("toxic", "ascending"), ("order", "ascending")])
    share = [min(1.0, most / counts[k]) if k in counts else 1.0 for k, most in enumerate(per_label)]
    return (pa.concat_arrays(table["text"].chunks or [pa.array([], pa.string())]), table["toxic"].to_numpy().astype(np.int64),
            math.log(share[1]) - math.log(share[0]))


def score_toxicity(docs: DataFrame, labels: DataFrame, columns: tuple[str, ...] = ("*",), source: DataFrame | None = None,
                   per_label: tuple[int, int] = PER_LABEL) -> DataFrame:
    """Score every whole text of ``docs`` from 0 to 1; higher means likelier toxic.

    The classifier is trained on a bounded sample of the documents that
    ``labels`` (``doc_id``, ``toxic`` 0 or 1) names, at most ``per_label`` of each
    label; scores follow the labels' shares in the whole table.  Their texts come
    from ``source``, by default ``docs``.  Returns ``row`` (the named columns) and
    ``result`` with ``score``.  Null texts and texts without a word get the score
    of an empty bag; without labelled rows every score is 0.5.
    """
    texts, toxic, raised = training_rows(source or docs, labels, per_label)
    if not len(texts):
        return docs.select(F.struct(*columns).alias("row"), F.struct(F.lit(0.5).alias("score")).alias("result"))
    buckets, constant = leaning(train(texts, toxic))
    table = docs.sparkSession.sparkContext.broadcast((buckets, constant - raised))
    return annotate(docs, lambda block: judge_toxicity(block, *table.value), "score double", columns)
