"""Secret scans: a pattern proposes candidates, and a random forest sorts out the false positives."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from kairos.llm.annotate import annotate

CANDIDATE = re.compile(r"(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}", re.ASCII)
WORD = re.compile(r"\w+")
# Characters searched on either side for neighbouring words, and how many words count.
REACH, BEFORE, AFTER = 60, 3, 1
PATH_BUCKETS = 8
# Most labelled findings used for training, and most words of the dictionary taken from around them.
MOST_FINDINGS, MOST_WORDS = 20_000, 1_000
# So many of the dictionary's commonest words are looked for before a candidate, each as a feature of its own.
NEIGHBOURS = 48
FOUND = "found array<struct<start:int, value:string, near:array<string>>>"


def _candidates(texts: pa.Array) -> dict[str, pa.Array]:
    found = []
    for text in texts.to_pylist():
        own = []
        for m in CANDIDATE.finditer(text or ""):
            a, b = m.span()
            before = WORD.findall(text[max(0, a - REACH):a].lower())[-BEFORE:]
            after = WORD.findall(text[b:b + REACH].lower())[:AFTER]
            own.append({"start": a, "value": m.group(), "near": ["<" + w for w in before] + [">" + w for w in after]})
        found.append(own)
    near = pa.struct([("start", pa.int32()), ("value", pa.string()), ("near", pa.list_(pa.string()))])
    return {"found": pa.array(found, pa.list_(near))}


def secret_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Every string of a whole text that could be a secret: 16 or more key characters, at least one a digit.

    Returns ``doc_id``, ``path`` (the column of that name, null without one),
    ``start`` (character offset), ``value`` and ``near`` (the three words before
    and the one behind).  Null and empty texts give no rows.
    """
    source = docs.select("doc_id", "text", (F.col(path).cast("string") if path else F.lit(None).cast("string")).alias("path"))
    found = annotate(source, _candidates, FOUND, ("doc_id", "path"))
    return found.select("row.*", F.explode("result.found").alias("one")).select("doc_id", "path", "one.*")


def _features(dictionary: list[str]) -> Column:
    """What the forest sees of a candidate: length, characters and their transitions, words in it, path, and neighbours."""
    value, size = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    words = F.array(*map(F.lit, dictionary)).cast("array<string>")
    pieces = F.filter(F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), F.lit(0)), lambda x: F.array_contains(words, x))
    covered = F.aggregate(pieces, F.lit(0), lambda total, x: total + F.length(x)) / size
    path = F.when(F.col("path").isNull(), -1).otherwise(F.crc32("path") % PATH_BUCKETS)
    near = F.coalesce("near", F.array().cast("array<string>"))
    parts = [size, share("[0-9]"), F.least(share("[A-Z]"), share("[a-z]")), share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"), share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
             share("(.)(?=\\1)"), F.size(F.array_distinct(F.split(value, ""))) / size, covered, path,
             *(F.array_contains(near, "<" + word) for word in dictionary[:NEIGHBOURS])]
    return array_to_vector(F.array(*(p.cast("double") for p in parts)))


def train(labelled: DataFrame) -> tuple[list[str], RandomForestClassificationModel] | None:
    """Fit the forest to ``labelled``: candidates with ``secret`` 1 or 0; None unless there are both.

    At most ``MOST_FINDINGS`` rows are used, chosen by a hash of their content.
    The dictionary holds the commonest words that stand near candidates.
    """
    rows = labelled.where("secret in (0, 1) and value is not null").orderBy(F.xxhash64("value", "near", "doc_id")).limit(MOST_FINDINGS).cache()
    try:
        if rows.select("secret").distinct().count() < 2:
            return None
        words = rows.select(F.explode("near").alias("word")).select(F.substring("word", 2, 100).alias("word")).where("length(word) > 2")
        common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(MOST_WORDS)
        dictionary = [row.word for row in common.collect()]
        forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=40, maxDepth=6, seed=0)
        return dictionary, forest.fit(rows.select(F.col("secret").cast("double"), _features(dictionary).alias("features")))
    finally:
        rows.unpersist()


def scan_secrets(docs: DataFrame, labelled: DataFrame, path: str | None = None) -> DataFrame:
    """All candidates in whole texts, with the forest's ``score`` from 0 to 1 and ``secret`` (a score of half or more).

    ``labelled`` has the columns of ``secret_candidates`` and ``secret`` (1 for a
    secret, 0 for a false positive).  Without both kinds nothing can be learnt,
    and every candidate stays a finding with score 1.
    """
    found, model = secret_candidates(docs, path), train(labelled)
    if model is None:
        return found.withColumn("score", F.lit(1.0)).withColumn("secret", F.lit(True))
    dictionary, forest = model
    judged = forest.transform(found.withColumn("features", _features(dictionary)))
    return (judged.withColumn("score", vector_to_array("probability")[1])
            .select(*found.columns, "score", (F.col("score") >= 0.5).alias("secret")))
