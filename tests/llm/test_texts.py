"""Operators that judge each text: benchmark passages, language, toxicity, secrets and fingerprints."""

import hashlib
import re

from pyspark.sql import functions as F

from kairos.llm.decontaminate import benchmark_hits, drop_contaminated
from kairos.llm.language import identify_languages
from kairos.llm.order_minhash import edited_fingerprints, likeness, signature
from kairos.llm.secrets import scan_secrets, secret_candidates
from kairos.llm.toxicity import score_toxicity
from tests.llm.rows import ODD, documents, prose


def runs(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_benchmark_passages_equal_a_plain_search(spark):
    items = {"a": prose(30, 1), "b": "short Item, here", "c": "日本語 x", "d": None, "e": "", "f": prose(10, 2), None: prose(20, 77)}
    texts = [*ODD, *(prose(80, n) for n in range(5)), "So: SHORT item-here! " + prose(5, 9), prose(7, 5) + " " + items["a"][10:120] + " end",
             items["f"].upper(), "x 日本語 x", "shortitem here", items["a"] + " " + items["a"], "x " + items[None]]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = {r.row.doc_id: r.result for r in benchmark_hits(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        own, hit, names = runs(text), set(), []
        for name, item in items.items():
            words = runs(item)
            windows = {tuple(words[k:k + 10]) for k in range(max(1, len(words) - 9))} - {()}
            at = [(k, len(w)) for w in windows for k in range(len(own)) if tuple(own[k:k + len(w)]) == w]
            names += [name] * bool(at and name)
            hit |= {k + j for k, n in at for j in range(n)}
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(names)), text
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i in found if not found[i].n_hit}
    assert benchmark_hits(docs, benchmark.limit(0)).where("result.n_hit > 0").isEmpty()


def test_language_of_unseen_texts(spark):
    vocabulary = {"en": "the of and thing with house", "de": "der und nicht schön über haus", "fr": "le été où maison avec très"}
    rows = [(i, " ".join(words.split()[(i * k) % 6] for k in range(1, 40)), lang)
            for i in range(60) for lang, words in vocabulary.items()]
    docs = spark.createDataFrame([(3 * i + k % 3, text, lang) for k, (i, text, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    found = identify_languages(docs, docs.where("doc_id % 5 <> 0")).where("row.doc_id % 5 = 0").collect()
    assert sum(r.row.lang == r.result.lang_pred for r in found) >= 0.95 * len(found)
    odd = documents(spark, [*ODD, "123 ...", "x" * 100_000])
    judged = {r.row.doc_id: r.result for r in identify_languages(odd, docs).collect()}
    assert len(judged) == len(ODD) + 2 and all(judged[i].lang_pred == "und" for i in (0, 1, 2, len(ODD)))
    assert all(0 <= r.score <= 1 for r in judged.values())
    assert {r.result.lang_pred for r in identify_languages(odd, docs.limit(0)).collect()} == {"und"}


def test_toxicity_of_misspelt_words(spark):
    rows = [(i, prose(40, i) + (" you worthless stupid fool " if i % 3 == 0 else " ") + prose(10, i + 500), int(i % 3 == 0)) for i in range(240)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = documents(spark, [*(prose(30, n) + " worthles stupidd fool" for n in range(900, 910)), *(prose(33, n) for n in range(950, 960)), *ODD])
    scores = {r.row.doc_id: r.result.score for r in score_toxicity(new, labelled, source=labelled).collect()}
    assert sum(scores[i] for i in range(10)) / 10 > 0.2 + sum(scores[i] for i in range(10, 20)) / 10
    assert len(scores) == 20 + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert {r.result.score for r in score_toxicity(new, labelled.limit(0)).collect()} == {0.5}


def test_toxicity_follows_the_share_of_all_labels(spark):
    """Equal texts tell nothing, so the score is the share of toxic rows, however many of each label are sampled."""
    labelled = spark.createDataFrame([(i, prose(20, 1), int(i % 4 == 0)) for i in range(120)], "doc_id long, text string, toxic int")
    found = score_toxicity(documents(spark, [prose(20, 1)]), labelled, source=labelled, per_label=(30, 30)).first()
    assert abs(found.result.score - 0.25) < 0.02


def test_secrets_are_told_from_checksums(spark):
    """All keys here are made up for the test."""
    key = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(80)]
    docs = documents(spark, [f'{prose(9, i)} {"token" if i % 2 else "checksum"} = "{k}" {prose(5, i)}' for i, k in enumerate(key)] + ODD)
    found = secret_candidates(docs, "source")
    assert sorted((r.start, r.value) for r in found.collect()) == sorted(
        (m.start(), m.group()) for r in docs.collect() for m in re.finditer("[0-9a-f]{40}", r.text or ""))
    labelled = found.where("doc_id < 60").withColumn("secret", (F.col("doc_id") % 2).cast("int"))
    judged = scan_secrets(docs, labelled, "source").where("doc_id >= 60").collect()
    assert len(judged) == 20 and all(r.secret == (r.doc_id % 2 == 1) for r in judged)
    assert scan_secrets(docs, labelled.limit(0)).where("secret and score = 1").count() == len(key)


def test_fingerprints_and_edits(spark):
    texts = [*ODD, *(prose(n, n) for n in (1, 2, 3, 50, 400)), prose(400, 400)]
    docs = documents(spark, texts, first=3)
    for blocks in (1, 4):
        found = edited_fingerprints(docs.repartition(3), blocks).orderBy("doc_id").collect()
        assert len(found) == len(texts)
        prints = {}
        for i, r in enumerate(found):
            text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert prints.setdefault(text, r.fingerprint) == r.fingerprint
            assert 0 <= r.near_edited <= 1 and (r.near_next == 1) == (r.fingerprint == found[(i + 1) % len(texts)].fingerprint)
    assert edited_fingerprints(docs.limit(0), 3).collect() == []


def test_fingerprints_follow_the_order_of_a_text(spark):
    parts = [prose(60, n) for n in range(8)]
    text, other = " ".join(parts), " ".join(reversed(parts))
    row = spark.createDataFrame([(text, text.replace("hot", "cold", 2), other)], "a string, b string, c string")
    near, far = row.select(likeness(signature(F.col("a")), signature(F.col("b"))), likeness(signature(F.col("a")), signature(F.col("c")))).first()
    assert near > 0.7 > far + 0.1
