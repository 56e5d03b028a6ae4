"""Calendars for others to use: merged busy time, and a cleaned copy of the entries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.functions.names import with_canonical_names
from kairos.operators.intervals import merge_intervals
from kairos.operators.policy import attach_labels, label_map
from kairos.plans.privacy import column_policy
from kairos.plans.scheduling import Source, calendar_times, raw_table
from kairos.sources.loaders import load_calendar_entries

NO_OWNER = "no_owner"


def busy_blocks(spark: SparkSession, tables_dir: str, source: Source | None = None) -> DataFrame:
    """When each person is busy, as maximal blocks that show neither the entries nor how many there are.

    Entries that overlap or touch are one block.  ``has_bad_row`` marks people
    with an entry whose times can't be read, since busy time may be missing.
    Columns: ``user_name, busy_start, busy_end, has_bad_row``.
    """
    entries = calendar_times(spark, tables_dir, source).where(F.col("user_name").isNotNull())
    spans = entries.where(F.col("end_ts") > F.col("start_ts")).select("user_name", F.col("start_ts").alias("start"), F.col("end_ts").alias("end"))
    bad = entries.where(F.col("start_ts").isNull() | F.col("end_ts").isNull()).select("user_name").distinct()
    return merge_intervals(spans, "user_name").join(bad.withColumn("_bad", F.lit(True)), ["user_name"], "left").select(
        "user_name", F.col("start").alias("busy_start"), F.col("end").alias("busy_end"), F.coalesce("_bad", F.lit(False)).alias("has_bad_row"))


def _usable_and_rejected(spark: SparkSession, tables_dir: str, source: Source | None = None) -> tuple[DataFrame, DataFrame]:
    entries = load_calendar_entries(raw_table(spark, tables_dir, "calendar_entries", source))
    entries = entries.withColumn("reason", F.coalesce(F.when(F.col("user_name").isNull(), F.lit(NO_OWNER)), "reason"))
    return entries.where(F.col("reason").isNull()), entries.where(F.col("reason").isNotNull()).select("id", "reason")


def clean_calendar(spark: SparkSession, tables_dir: str, source: Source | None = None) -> DataFrame:
    """The calendar with one spelling per person, one row per event and typed times.

    Rows are the same event when they agree in canonical owner, title,
    description and both instants; the one with the lowest id stands for it.
    Titles and descriptions keep their label.
    Columns: ``id, user_id, user_name, name, description, start_time, end_time``.
    """
    usable, _ = _usable_and_rejected(spark, tables_dir, source)
    event = ["user_name", "name", "description", "start_ts", "end_ts"]
    first = F.min(F.struct("id", "user_id")).alias("first")
    events = with_canonical_names(usable, ("user_name",)).groupBy(*event).agg(first).select(
        "first.id", "first.user_id", "user_name", "name", "description",
        F.col("start_ts").alias("start_time"), F.col("end_ts").alias("end_time"))
    return attach_labels(events, label_map(column_policy(spark, tables_dir), "calendar_entries"))


def write_clean_calendar(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the clean calendar to ``out_dir/calendar`` and the unusable rows, with a reason each, to ``out_dir/rejects``."""
    clean_calendar(spark, tables_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "calendar"))
    _usable_and_rejected(spark, tables_dir)[1].write.mode("overwrite").parquet(os.path.join(out_dir, "rejects"))
