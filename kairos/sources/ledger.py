"""Bookings kept run by run, where a run's rows become visible all at once or never.

A run first writes its rows to a folder of its own and then adds one row to the
list of runs, in a single file.  Readers take only runs on that list, so rows of
a run that stopped halfway are never seen, and a later run books its requests
again.  Each row names its request and its run: bookings and ledger are two
views of the same rows and can't disagree.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from kairos.sources.store import existing


def _folders(store_dir: str) -> tuple[str, str]:
    return os.path.join(store_dir, "bookings"), os.path.join(store_dir, "runs")


def committed_bookings(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """All rows of finished runs, with their ``run``; None before the first one."""
    bookings, runs = _folders(store_dir)
    finished = existing(spark, runs)
    return None if finished is None else spark.read.parquet(bookings).join(finished, ["run"], "left_semi")


def write_run(rows: DataFrame, store_dir: str) -> tuple[str, int]:
    """Write a run's rows where no reader sees them yet; returns the run and the number of rows."""
    run = f"run-{uuid.uuid4().hex}"
    path = os.path.join(_folders(store_dir)[0], f"run={run}")
    rows.write.parquet(path)
    return run, rows.sparkSession.read.schema(rows.schema).parquet(path).count()


def publish_run(spark: SparkSession, store_dir: str, run: str) -> None:
    """Make all rows of a written run visible."""
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(_folders(store_dir)[1])


def append_run(rows: DataFrame, store_dir: str) -> int:
    """Append ``rows`` as one run; returns how many there were.  No rows make no run."""
    run, n = write_run(rows, store_dir)
    if n:
        publish_run(rows.sparkSession, store_dir, run)
    return n
