"""Names in canonical form."""

from pyspark.sql import functions as F

from kairos.functions.names import with_canonical_names
from kairos.plans import scheduling
from tests.tables import entry, request, write_tables


def test_canonical_forms(spark):
    names = [" Zoë ", "ZOË", "", "  ", None, "İda", "Ann  Lee\t"]
    people = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, user_name string")
    found = with_canonical_names(people, ("user_name",)).orderBy("id").collect()
    assert [r.user_name for r in found] == ["zoë", "zoë", "", "", None, "i̇da", "ann  lee"]


def test_a_test_for_null_does_not_normalise_names_again(spark, scratch):
    folder = write_tables(spark, scratch, calendar=[entry(1, "Alice", "15T10:00", "15T11:00")])
    calendar = with_canonical_names(spark.read.parquet(f"{folder}/calendar_entries.parquet"), ("user_name",))
    named = calendar.where(F.col("user_name").isNotNull()).select("user_name", "start_time")
    assert named._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_null_and_empty_names_in_the_search_by_any_spelling(spark, scratch):
    calendar = [entry(1, None, "15T10:00", "15T11:00"), entry(2, " ", "15T12:00", "15T13:00"), entry(3, "BOB ", "15T14:00", "15T14:30")]
    requests = [request(1, "2024-01-15", None, None), request(2, "2024-01-15", "", None), request(3, "2024-01-15", "Bob", None)]
    requests.append(requests[-1])
    folder = write_tables(spark, scratch, calendar=calendar, requests=requests)
    slots = scheduling.free_slots_case_insensitive(spark, folder).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in slots} == {1: 29, 2: 27, 3: 28}
