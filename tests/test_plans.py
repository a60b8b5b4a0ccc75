"""Physical plan checks: pushdown, pruning, broadcasts, group limits, no Python in the hot path."""

from __future__ import annotations

import pytest

from blazeline import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["harmonize_era_a", "harmonize_era_b", "harmonize_era_c",
                                  "current_table", "all_incidents", "yearly_qc_profile_approx"])
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_year_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.harmonize_era_b(spark, sf0001))
    assert "PushedFilters: [IsNotNull(data_year), GreaterThanOrEqual(data_year,2002)" in plan
    scan = next(line for line in plan.splitlines() if "imsr_incidents" in line and "FileScan" in line)
    columns = scan.split("FileScan parquet [", 1)[1].split("]", 1)[0]
    assert "injuries_to_date#" in columns and ",injuries#" not in columns


def test_lookups_are_broadcast_and_reports_use_group_limits(spark, sf0001):
    plan = _plan(jobs.harmonize_era_c(spark, sf0001))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_feed_snapshot_filter_reaches_the_scan(spark, sf0001):
    from blazeline.plans import current
    from blazeline.sources.tables import scan_table

    records = scan_table(spark, sf0001, "feed_records")
    df = current.latest_feed_reports(records.where("snapshot_id = 3"))
    assert "EqualTo(snapshot_id,3)" in _plan(df)
