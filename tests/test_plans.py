"""Plan checks for what a row comparison cannot see."""
import pytest

from lakeshore.plans import events, trip_reports, trips
from tests.test_against_sql import CASES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_no_python_runs_per_row(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_zone_lookup_is_broadcast(spark, sf001):
    plan = _plan(trips._fact(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    plan = _plan(trip_reports.top_zone_pairs(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(trip_reports.fhv_year_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in plan
    plan = _plan(trip_reports.hvfhv_license_trips(spark, sf001))
    assert "EqualTo(hvfhs_license_num,HV0003)" in plan


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(trips.staged_yellow_trips(spark, sf001))
    before_shuffle = plan.split("Exchange", 1)[1]
    assert "WindowGroupLimit" in before_shuffle


def test_top_k_is_bounded(spark, sf001):
    for df in (events.top_commit_words(spark, sf001), trip_reports.hvfhv_longest_trips(spark, sf001)):
        assert "TakeOrderedAndProject" in _plan(df)
