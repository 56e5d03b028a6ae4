"""Privacy jobs: column policy, limited views, labelled bookings, guarded appends and audits."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.operators.policy import (
    LEVELS,
    alter_columns,
    branch_label,
    join_labels,
    label_map,
    label_name,
    leak_audit,
    limited_view,
    resolve_labels,
    table_columns,
    violations,
)
from kairos.plans.lookups import DEFAULT_KEYWORD, follow_on_slots
from kairos.operators.availability import expand_free_slots, testable_bits
from kairos.operators.requests import search_reason
from kairos.plans.scheduling import (
    BOOKING_COLUMNS,
    DEFAULT_OPTIONS,
    book_requested_slots,
    evaluated_requests,
    free_slots,
    raw_table,
    request_rejects,
)
from kairos.settings import LABEL_ANY, LABEL_SECRET
from kairos.sources.raw import read_raw
from kairos.sources.store import append_once

LABELLED_TABLES = ["calendar_entries", "meeting_requests", "bookings", "group_requests"]


def column_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of every column of the raw tables, resolved from the label table."""
    cols = {t: read_raw(spark, tables_dir, t).columns for t in LABELLED_TABLES}
    return resolve_labels(table_columns(spark, cols), read_raw(spark, tables_dir, "column_labels"))


def table_labels(spark: SparkSession, tables_dir: str, table: str) -> dict[str, str]:
    """Resolved labels of one raw table's columns."""
    return label_map(column_policy(spark, tables_dir), table)


def busy_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is busy and when, but not why: calendar entries without secret columns."""
    labels = table_labels(spark, tables_dir, "calendar_entries")
    return limited_view(read_raw(spark, tables_dir, "calendar_entries"), labels)


def request_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meeting requests without their confidential title and description."""
    labels = table_labels(spark, tables_dir, "meeting_requests")
    return limited_view(read_raw(spark, tables_dir, "meeting_requests"), labels)


def _levels(labels: Mapping[str, str], *columns: str):
    return join_labels(*[F.lit(LEVELS[labels.get(c, LABEL_SECRET)]) for c in columns])


def follow_on_labelled(spark: SparkSession, tables_dir: str, booked: DataFrame,
                       keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Booked rows moved right after player2's first ``keyword`` entry, with labels.

    The move is a branch whose condition (does player2 have such an entry?)
    reads confidential titles, so the times are ``secret`` on every row,
    whichever arm is taken.
    """
    cal_labels = table_labels(spark, tables_dir, "calendar_entries")
    req_labels = table_labels(spark, tables_dir, "meeting_requests")
    book_labels = table_labels(spark, tables_dir, "bookings")
    moved = follow_on_slots(read_raw(spark, tables_dir, "calendar_entries"), keyword).select(
        F.col("user_name").alias("_who"), F.col("slot_start").alias("_fs"), F.col("slot_end").alias("_fe"))
    rows = booked.join(moved, booked["player2"] == moved["_who"], "left")
    chosen = F.col("_fs").isNotNull()
    # The chosen entry is found by a filter on its title and owner.
    filter_level = _levels(cal_labels, "name", "user_name")
    then_level = join_labels(filter_level, _levels(cal_labels, "end_time"))
    else_level = _levels(req_labels, "meeting_date", "player1", "player2", "slot_index")
    time_level = branch_label(filter_level, then_level, else_level)
    return rows.select(
        "request_id",
        F.when(chosen, F.col("_fs")).otherwise(F.col("start_time")).alias("start_time"),
        F.when(chosen, F.col("_fe")).otherwise(F.col("end_time")).alias("end_time"),
        label_name(join_labels(_levels(book_labels, "id"), _levels(req_labels, "request_id"))).alias("id_label"),
        label_name(_levels(req_labels, "player1", "player2")).alias("player_label"),
        label_name(time_level).alias("time_label"),
        label_name(_levels(req_labels, "meeting_name", "meeting_description", "player1", "player2")).alias("text_label"),
    )


def follow_on_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leak example with labels: each booking moved after player2's first lecture."""
    return follow_on_labelled(spark, tables_dir, book_requested_slots(spark, tables_dir))


def guarded_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labelled booking rows and their violations against the bookings policy."""
    # Misfits are found from labels alone; names and texts are read only for rows that fit.
    booked = book_requested_slots(spark, tables_dir, move_rows=False)
    moved = follow_on_labelled(spark, tables_dir, booked)
    rows = booked.drop("start_time", "end_time").join(moved, ["request_id"])
    value_labels = {
        "id": "id_label", "player1": "player_label", "player2": "player_label",
        "name": "text_label", "description": "text_label",
        "start_time": "time_label", "end_time": "time_label",
    }
    targets = table_labels(spark, tables_dir, "bookings")
    # The labels are all in moved: the other values needn't be joined to it to find misfits.
    labelled = moved.where(F.col("request_id").isNotNull())
    return rows, violations(labelled, "request_id", value_labels, targets)


def guarded_booking_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the labelled follow-on bookings: ``request_id, column_name, label, allowed``."""
    return guarded_rows(spark, tables_dir)[1]


def fitting_rows(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Booking rows with no violation, ready to append, with the request each came from."""
    fitting = rows.join(found.select("request_id").distinct(), ["request_id"], "left_anti")
    return fitting.select("request_id", *BOOKING_COLUMNS)


def append_guarded(rows: DataFrame, found: DataFrame, store_dir: str) -> int:
    """Append the fitting ``rows`` to ``store_dir/bookings`` and write violations beside it.

    ``rows`` and ``found`` are those of :func:`guarded_rows`.  Violations hold
    labels but no values.  A request appended before is skipped, so a rerun adds
    nothing twice.  Returns the number of bookings appended.
    """
    found.write.mode("overwrite").parquet(os.path.join(store_dir, "violations"))
    return append_once(fitting_rows(rows, found), os.path.join(store_dir, "bookings"), "request_id")


SECRET_TEXT = {"calendar_entries": ["name", "description"], "meeting_requests": ["meeting_name", "meeting_description"]}


def _sources(spark: SparkSession, tables_dir: str, tables: list[str]) -> dict[str, DataFrame]:
    return {t: read_raw(spark, tables_dir, t) for t in tables}


def leak_audit_free_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-slot rows that change when only confidential text changes (none expected).

    A request's free slots are fully determined by its id, day and busy
    mask, so the two runs are compared on that one row per request; only
    requests that differ are expanded back into slot rows, and of those only
    the rows that the other result lacks are returned.
    """
    original = _sources(spark, tables_dir, ["calendar_entries", "meeting_requests"])
    altered = {t: alter_columns(df, SECRET_TEXT[t]) for t, df in original.items()}
    grid = DEFAULT_OPTIONS.grid
    testable = F.lit(testable_bits(grid))

    def compact(src: Mapping[str, DataFrame]) -> DataFrame:
        ev = evaluated_requests(spark, tables_dir, source=src).where(search_reason().isNull())
        return ev.select("request_id", "day", F.col("busy").bitwiseAND(testable).alias("busy"))

    differing = leak_audit(compact, original, altered)
    slots = expand_free_slots(differing, grid, keep=("side",))
    sides = {side: slots.where(F.col("side") == side).drop("side") for side in ("original", "altered")}
    return leak_audit(lambda source: source["slots"], {"slots": sides["original"]}, {"slots": sides["altered"]})


def leak_audit_follow_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-on slots of every requested player2 that change when titles are nulled.

    A non-empty result proves that the follow-on slot leaks titles.
    """
    players = read_raw(spark, tables_dir, "meeting_requests").where(F.col("player2").isNotNull()).select(
        F.col("player2").alias("user_name")).distinct()
    original = {"calendar_entries": read_raw(spark, tables_dir, "calendar_entries")}
    altered = {"calendar_entries": original["calendar_entries"].withColumn("name", F.lit(None).cast("string"))}

    def run(src: Mapping[str, DataFrame]) -> DataFrame:
        slots = follow_on_slots(src["calendar_entries"], DEFAULT_KEYWORD).drop("label")
        return slots.join(players, ["user_name"], "left_semi")

    return leak_audit(run, original, altered)


# Jobs checked by the information-flow check, with the label of each output
# column: where the result may flow.
Job = Callable[[Mapping[str, DataFrame]], DataFrame]


def _checked_jobs(spark: SparkSession, tables_dir: str) -> dict[str, tuple[Job, dict[str, str]]]:
    def follow_on_times(src: Mapping[str, DataFrame]) -> DataFrame:
        booked = book_requested_slots(spark, tables_dir, source=src)
        moved = follow_on_slots(raw_table(spark, tables_dir, "calendar_entries", src), DEFAULT_KEYWORD)
        moved = moved.select(F.col("user_name").alias("_who"), F.col("slot_start").alias("_fs"))
        rows = booked.join(moved, booked["player2"] == moved["_who"], "left")
        return rows.select("request_id", F.coalesce("_fs", "start_time").alias("start_time"))

    def any_cols(*cs: str) -> dict[str, str]:
        return {c: LABEL_ANY for c in cs}

    booking_out = {**any_cols("request_id", "id", "player1", "player2", "start_time", "end_time"),
                   "name": LABEL_SECRET, "description": LABEL_SECRET}
    return {
        "free_slots": (lambda src: free_slots(spark, tables_dir, source=src),
                       any_cols("request_id", "slot_index", "slot_start", "slot_end")),
        "request_rejects": (lambda src: request_rejects(spark, tables_dir, source=src),
                            any_cols("request_id", "reason")),
        "book_requested_slots": (lambda src: book_requested_slots(spark, tables_dir, source=src),
                                 booking_out),
        "follow_on_booking_times": (follow_on_times, any_cols("request_id", "start_time")),
    }


def information_flow_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each checked job and each of its ``any`` outputs: can a secret input reach it?

    First a proof by construction: the job is planned over inputs whose
    secret columns are removed, keeping only its ``any`` outputs.  If Spark
    can resolve that plan, those outputs cannot depend on a secret column
    (``verdict`` ``proven``).  If the job's plan needs a secret column, the
    ``any`` outputs are compared between runs on the original inputs and on
    inputs whose secret text is altered: a difference proves a leak
    (``leak``); none is reported as ``no_difference_found``, which is
    evidence, not proof.

    Columns: ``job, column_name, label, verdict, method``.
    """
    tables = ["calendar_entries", "meeting_requests", "bookings"]
    policy = column_policy(spark, tables_dir)
    labels = {t: label_map(policy, t) for t in tables}
    original = _sources(spark, tables_dir, tables)
    restricted = {t: limited_view(df, labels[t]) for t, df in original.items()}
    altered = {t: alter_columns(df, [c for c in df.columns if labels[t].get(c) == LABEL_SECRET
                                     and dict(df.dtypes)[c] == "string"]) for t, df in original.items()}
    results = []
    for job, (run, outputs) in _checked_jobs(spark, tables_dir).items():
        any_cols = [c for c, lab in outputs.items() if lab == LABEL_ANY]
        try:
            run(restricted).select(*any_cols).schema
            verdicts = {c: ("proven", "planned without secret columns") for c in any_cols}
        except AnalysisException:
            diff = leak_audit(lambda src: run(src).select(*any_cols), original, altered)
            changed = diff.limit(1).count() > 0
            method = "outputs compared jointly on original and altered secrets"
            verdicts = {c: ("leak" if changed else "no_difference_found", method) for c in any_cols}
        for c, lab in outputs.items():
            v, m = verdicts.get(c, ("not_checked", "output is secret"))
            results.append((job, c, lab, v, m))
    schema = "job string, column_name string, label string, verdict string, method string"
    return spark.createDataFrame(results, schema)
