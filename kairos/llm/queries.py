"""Each operator applied to the whole corpus, with its production settings.

Every function takes a session and a folder of Parquet tables and returns one
row per document or page, with ids and digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kairos.llm.chat import format_chats, read_chats
from kairos.llm.decontaminate import benchmark_hits
from kairos.llm.katz import score_texts
from kairos.llm.language import identify_languages
from kairos.llm.mixing import mix_sources
from kairos.llm.near_duplicates import near_duplicates
from kairos.llm.order_minhash import edited_fingerprints
from kairos.llm.repetitions import repetitions
from kairos.llm.tables import id_bucket, read_table, scratch_path, write_table
from kairos.llm.token_files import token_index, write_token_files
from kairos.llm.toxicity import score_toxicity
from kairos.llm.url_filter import filter_urls
from kairos.llm.whitening import whiten_vectors


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=2)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules and its aliases' decisions."""
    return filter_urls(read_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is kept from training."""
    docs = read_table(spark, tables_dir, "documents")
    judged = identify_languages(docs, docs.where(id_bucket("doc_id", 5) != 0), ("doc_id",))
    return judged.select("row.doc_id", (id_bucket("row.doc_id", 5) == 0).alias("held_out"), "result.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find every document that holds ten consecutive words of a benchmark item."""
    found = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), columns=("doc_id",))
    return found.select("row.doc_id", "result.n_words", "result.n_hit", F.size("result.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("result.items", ","), 256).alias("items_sha256"),
                        (F.col("result.n_hit") > 0).alias("contaminated"))


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and index what can be read back from them."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return token_index(spark, path)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every document's order-sensitive fingerprint with those of an edited text and of its neighbour."""
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return edited_fingerprints(read_table(spark, tables_dir, "documents"), blocks)


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document under a bigram model; a seventh of the documents is kept from training."""
    held_out = id_bucket("doc_id", 7) == 2
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the documents is kept from training."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(id_bucket("doc_id", 5) != 0).select("doc_id", "toxic")
    scored = score_toxicity(docs, labels, ("doc_id",))
    return scored.select("row.doc_id", (id_bucket("row.doc_id", 5) == 0).alias("held_out"), "result.score",
                         (F.col("result.score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the eight widest axes, scaled to variance 1; one row per vector and axis."""
    white = whiten_vectors(read_table(spark, tables_dir, "embeddings"), columns=("vec_id",))
    return white.select("row.vec_id", "result.n", "result.deviation", "result.identity_error",
                        F.posexplode(F.arrays_zip("result.whitened", "result.explained")).alias("place", "axis")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "axis.whitened", "axis.explained", "identity_error")


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Write conversations as training text with a loss mask, and describe what can be read back from it."""
    chats = write_table(format_chats(turns), "chats")
    said = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read_chats(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Count each document's periodic runs, describe the longest, and give digests of all runs and of the text without them."""
    found = repetitions(docs, ("doc_id",)).select("row.doc_id", "result.runs", "result.collapsed")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), longest.alias("longest")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
