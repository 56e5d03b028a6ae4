"""Reading corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kairos.settings import shared_dir

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, by a path that only Spark needs to open."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path below the cluster's shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, for several uses.

    A written table cuts the lineage and, unlike a checkpoint, also what the
    optimizer has derived about the columns, which grows with every loop.
    """
    return write_table(df, "step")


def write_table(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder, and read that table."""
    spark, schema = df.sparkSession, df.schema
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def id_bucket(column: str, buckets: int) -> Column:
    """The crc32 of an id written as text, modulo ``buckets``; a null id is in bucket 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % buckets, F.lit(0))
