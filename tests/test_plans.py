"""Physical plan checks: keyed joins, pruned scans, no Python in the hot path."""

import os

import pytest

from kairos.plans import calendars, groups, lookups, scheduling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", [scheduling.free_slots, scheduling.request_rejects, scheduling.free_slots_strict,
                                 groups.group_free_slots, lookups.booking_calendar_conflicts,
                                 lookups.slot_conflicts, lookups.request_busy_entries])
def test_no_nested_loops_and_no_python(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_search_reads_no_confidential_column(spark, folder):
    plan = _plan(scheduling.free_slots(spark, folder))
    for scan in [p for p in plan.split("\n") if "FileScan parquet" in p or "Scan parquet" in p]:
        schema = scan.split("ReadSchema:")[1] if "ReadSchema:" in scan else ""
        assert "description" not in schema and "name:" not in schema.replace("user_name:", "")


def test_day_filter_is_a_range(spark, folder):
    plan = _plan(lookups.day_entries(spark, folder, "2024-01-15"))
    assert "start_time" in plan and "NestedLoopJoin" not in plan


def test_clean_calendar_moves_entries_by_event_only(spark, folder):
    # Moved by owner, all entries of a shared account would meet in one task.
    plan = _plan(calendars.clean_calendar(spark, folder))
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
