"""Prepare a training corpus: from raw documents to token files, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kairos.llm.decontaminate import drop_contaminated
from kairos.llm.language import keep_identified
from kairos.llm.mixing import mixed_documents
from kairos.llm.near_duplicates import drop_near_duplicates
from kairos.llm.tables import read_table, scratch_path, write_table
from kairos.llm.token_files import token_index, write_token_files


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that have letters.

    Any score is enough, so a document in a language without labels stays, as
    the labelled language that it is most like.
    """
    return keep_identified(docs, docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of words."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files, and return where each one lies in them."""
    path = scratch_path(spark, "tokens")
    write_token_files(docs, path)
    return token_index(spark, path)


STAGES = [("language", known_language), ("near_duplicates", one_of_each), ("benchmark", without_benchmark),
          ("mix", weighted_sources), ("tokens", tokens)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each stage's result is written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), name)
    return docs
