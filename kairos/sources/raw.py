"""Readers of the raw tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kairos.sources.schemas import RAW_SCHEMAS


def table_path(tables_dir: str, table: str) -> str:
    """Location of a raw table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one raw table through Spark's reader with the schema declared up front."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(tables_dir, table))


def stream_path(tables_dir: str, table: str) -> str:
    """Path pattern for streaming a table's files, whether it is one file or a folder.

    Streaming file sources need a folder or a pattern; a one-character class
    around the last letter turns the table's own name into a pattern that
    matches exactly that file or folder.
    """
    path = table_path(tables_dir, table)
    return f"{path[:-1]}[{path[-1]}]"
