"""Consecutive ids for rows that stay where they are, and the guarded append that uses them."""

from pyspark.sql import functions as F

from kairos.operators.booking import number_consecutively
from kairos.plans import privacy
from tests.tables import booking, entry, request, write_tables


def _scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [x.split("ExistingRDD[")[1].split("]")[0] for x in plan.split("\n") if "ExistingRDD[" in x]


def test_ids_are_the_same_when_rows_stay(spark):
    rows = spark.range(0, 3000, 3, 7).select(((F.col("id") * 7919) % 3001).alias("k"), F.lit("text").alias("t"))
    rows = rows.unionByName(spark.createDataFrame([(None, None)], "k long, t string"))
    moved, kept = (number_consecutively(rows, "k", F.lit(10).cast("long"), move_rows=m) for m in (True, False))
    found = sorted((r.id, r.k, r.t) for r in kept.collect())
    assert found == sorted((r.id, r.k, r.t) for r in moved.collect())
    assert [i for i, _, _ in found] == list(range(11, 1012)) and found[0][1:] == (None, None)


def test_misfits_are_found_without_moving_texts(spark, scratch):
    calendar = [entry(1, "alice", "15T10:00", "15T11:00", name="lecture"), entry(2, "bob", "15T10:00", "15T11:00")]
    requests = [request(i, "2024-01-15", "bob", "alice", i, "Final") for i in (3, 1, 2, 2)]
    folder = write_tables(spark, scratch, calendar=calendar, requests=requests, bookings=[booking(7)])
    rows, found = privacy.guarded_rows(spark, folder)
    # The bookings are read once; the ids come from a table of request ids alone.
    assert sum("description" in s for s in _scans(found)) == 1
    assert sorted((r.request_id, r.column_name) for r in found.collect()) == [(i, c) for i in (1, 2, 3) for c in ("end_time", "start_time")]
    assert [(r.request_id, r.id, r.name, r.start_time.hour) for r in rows.orderBy("id").collect()] == [
        (i, 7 + i, "[Chess-Event] Final", 11) for i in (1, 2, 3)]
