"""Language identification with a small convolutional network over bytes, trained in numpy.

Texts are lower-cased and everything but letters becomes a space.  Windows of a
fixed number of bytes pass through filters of several widths; the largest
answer of each filter in the window goes to a softmax over the languages.  A
text's probabilities are the mean over all its windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from kairos.llm.annotate import annotate
from kairos.llm.text import text_bytes

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
FILTERS = 16
DEPTH = 12
WINDOW = 256
# Training windows per language and in all: the whole training sample is bounded by these.
PER_LANGUAGE = 1500
MOST_WINDOWS = 30_000
_CHUNK = 512  # windows convolved at once

# Byte classes: 0 for a space, 1-26 for a-z, then one for each byte of non-ASCII letters.
CLASSES = 27 + 128
_CLASS = np.zeros(256, np.int32)
_CLASS[ord("a"):ord("z") + 1] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, CLASSES)


class Network(NamedTuple):
    labels: list[str]
    embed: np.ndarray          # CLASSES x DEPTH
    filters: list[np.ndarray]  # for each width: width x DEPTH x FILTERS
    bias: np.ndarray
    weights: np.ndarray        # pooled features x languages
    offset: np.ndarray


def byte_windows(texts: pa.Array, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut whole texts into windows of byte classes.

    Returns the windows with zeros behind the end of a text, the row each came
    from and how many bytes of text it holds.
    """
    data, rows = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    size = np.diff(rows)
    count = -(-size // window)
    row = np.repeat(np.arange(len(size)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = rows[row] + number * window
    held = np.minimum(rows[row + 1] - start, window)
    span = np.arange(window)
    classes = np.concatenate([_CLASS[data], np.zeros(window, np.int32)])
    return np.where(span < held[:, None], classes[start[:, None] + span], 0), row, held


def _pair_tables(net: Network) -> list[list[np.ndarray]]:
    """Filter answers for two neighbouring bytes at once, as tables by byte pair; a last odd byte has its own."""
    tables = []
    for filters in net.filters:
        single = [net.embed @ f for f in filters]
        tables.append([(single[k][:, None] + single[k + 1]).reshape(-1, FILTERS) if k + 1 < len(single) else single[k]
                       for k in range(0, len(single), 2)])
    return tables


def _convolve(windows: np.ndarray, tables: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Answers of the filters of each width at all positions."""
    padded = np.pad(windows, ((0, 0), (0, 2 * ((max(WIDTHS) + 1) // 2))))
    pairs = padded[:, :-1] * CLASSES + padded[:, 1:]
    n = windows.shape[1]
    answers = []
    for parts in tables:
        out = None
        for k, table in enumerate(parts):
            index = (pairs if len(table) > CLASSES else padded)[:, 2 * k:2 * k + n]
            part = table.take(index, axis=0)
            out = part if out is None else np.add(out, part, out=out)
        answers.append(out)
    return answers


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def window_probabilities(net: Network, windows: np.ndarray) -> np.ndarray:
    tables = _pair_tables(net)
    out = np.zeros((len(windows), len(net.labels)), np.float32)
    for a in range(0, len(windows), _CHUNK):
        pooled = np.concatenate([x.max(axis=1) for x in _convolve(windows[a:a + _CHUNK], tables)], axis=1)
        out[a:a + _CHUNK] = _softmax(np.maximum(pooled + net.bias, 0) @ net.weights + net.offset)
    return out


def train(texts: pa.Array, languages: list[str], epochs: int = 8, seed: int = 0) -> Network:
    """Fit the network to labelled texts of at most one window each, with Adam on the cross-entropy."""
    labels = sorted(set(languages))
    windows, row, _ = byte_windows(texts)
    wanted = np.array([labels.index(x) for x in languages], np.int64)[row]
    rng = np.random.default_rng(seed)
    # Short texts must be told apart too, so every window is also shown cut to a random length.
    cut = np.exp(rng.uniform(np.log(6), np.log(WINDOW), len(windows)))
    windows = np.concatenate([windows, np.where(np.arange(WINDOW) < cut[:, None], windows, 0)])
    wanted = np.concatenate([wanted, wanted])
    features = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.3, (CLASSES, DEPTH)), *(rng.normal(0, 0.3, (w, DEPTH, FILTERS)) for w in WIDTHS),
              np.zeros(features), rng.normal(0, 0.1, (features, len(labels))), np.zeros(len(labels))]
    params = [p.astype(np.float32) for p in params]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step, batch = 0, 64
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in np.array_split(order, max(1, len(order) // batch)):
            if not len(at):
                continue
            net = Network(labels, params[0], params[1:-3], *params[-3:])
            grads = _gradients(net, windows[at], wanted[at])
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Network(labels, params[0], params[1:-3], *params[-3:])


def _gradients(net: Network, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
    n = np.arange(len(windows))
    answers = _convolve(windows, _pair_tables(net))
    best = [x.argmax(axis=1) for x in answers]
    pooled = np.concatenate([np.take_along_axis(x, b[:, None], 1)[:, 0] for x, b in zip(answers, best)], axis=1) + net.bias
    active = np.maximum(pooled, 0)
    error = _softmax(active @ net.weights + net.offset)
    error[n, wanted] -= 1
    error /= len(windows)
    back = (error @ net.weights.T) * (pooled > 0)
    embed, filters = np.zeros_like(net.embed), [np.zeros_like(f) for f in net.filters]
    padded = np.pad(windows, ((0, 0), (0, max(WIDTHS))))
    for i, b in enumerate(best):
        own = back[:, i * FILTERS:(i + 1) * FILTERS]
        for k in range(WIDTHS[i]):
            seen = padded[n[:, None], b + k]  # the byte under filter row k where the filter answered most
            filters[i][k] = np.einsum("nfd,nf->df", net.embed[seen], own)
            np.add.at(embed, seen, own[:, :, None] * net.filters[i][k].T)
    return [embed, *filters, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def training_windows(docs: DataFrame, per_language: int = PER_LANGUAGE) -> tuple[pa.Array, list[str]]:
    """A bounded sample of labelled pieces of text (``text``, ``lang``), about as many for each language.

    Documents are chosen by a hash of their id before any text is read, and a
    piece begins anywhere in its document.  At most ``MOST_WINDOWS`` pieces reach the driver.
    """
    known = docs.where("doc_id is not null and lang is not null").select("doc_id", "lang")
    chance = F.xxhash64("doc_id", F.lit("sample")) / float(1 << 64) + 0.5
    chosen = known.join(known.groupBy("lang").count(), "lang").where(chance * F.col("count") < per_language).select(
        "doc_id", F.pmod(F.xxhash64("doc_id", F.lit("place")), F.lit(1 << 20)).alias("at")).orderBy("at", "doc_id").limit(MOST_WINDOWS)
    begin = 1 + F.floor(F.greatest(F.length("text") - WINDOW, F.lit(0)) * F.col("at") / float(1 << 20)).cast("int")
    # No more characters than fit one window, even where each takes two bytes.
    pieces = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select(
        "lang", "doc_id", "at", F.substring("text", begin, F.lit(WINDOW * 4 // 5)).alias("text"))
    table = pieces.toArrow().sort_by([("at", "ascending"), ("doc_id", "ascending")])
    return pa.concat_arrays(table["text"].chunks or [pa.array([], pa.string())]), table["lang"].to_pylist()


def judge_languages(texts: pa.Array, net: Network) -> dict[str, pa.Array]:
    windows, row, held = byte_windows(pc.fill_null(texts.cast(pa.string()), ""))
    total = np.zeros((len(texts), len(net.labels)))
    for a in range(0, len(windows), 16 * _CHUNK):
        own = slice(a, a + 16 * _CHUNK)
        np.add.at(total, row[own], window_probabilities(net, windows[own]) * held[own, None])
    total /= np.maximum(np.bincount(row, held, len(texts)), 1)[:, None]
    letters = pc.fill_null(pc.match_substring_regex(texts.cast(pa.string()), r"\p{L}"), False).to_numpy(zero_copy_only=False)
    best = total.argmax(axis=1)
    names = np.array([*net.labels, UNKNOWN], object)[np.where(letters, best, len(net.labels))]
    score = np.where(letters, total[np.arange(len(total)), best], 0.0)
    return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(np.clip(score, 0, 1), pa.float64())}


def identify_languages(docs: DataFrame, labelled: DataFrame, columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Predict the language of every whole text of ``docs``.

    The network is trained on a bounded sample of ``labelled`` (``doc_id``,
    ``text``, ``lang``).  Returns ``row`` (the named columns of ``docs``) and
    ``result`` with ``lang_pred`` and its probability ``score``.  Null texts and
    texts without a letter are ``und`` with score 0; so are all texts if there
    is no labelled row.
    """
    texts, languages = training_windows(labelled)
    if not languages:
        unknown: Column = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
        return docs.select(F.struct(*columns).alias("row"), unknown.alias("result"))
    net = docs.sparkSession.sparkContext.broadcast(train(texts, languages))
    return annotate(docs, lambda block: judge_languages(block, net.value), "lang_pred string, score double", columns)


def keep_identified(docs: DataFrame, labelled: DataFrame, least_score: float = 0.0) -> DataFrame:
    """The documents, with all their columns, whose language is known with at least ``least_score``."""
    judged = identify_languages(docs, labelled)
    return judged.where((F.col("result.lang_pred") != UNKNOWN) & (F.col("result.score") >= least_score)).select("row.*")
