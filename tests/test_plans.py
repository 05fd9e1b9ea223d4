"""Physical plans of every report: no row-at-a-time Python, no Cartesian
products or nested-loop joins, and no window or sort that funnels all rows
into one partition."""

import contextlib
import io

import pytest

from depotlens.plans.catalog import REPORTS

FORBIDDEN = {
    "BatchEvalPython": "row-at-a-time Python UDF",
    "ArrowEvalPython": "Python UDF",
    "CartesianProduct": "Cartesian product",
    "BroadcastNestedLoopJoin": "nested-loop join",
}


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plan_is_distributed(spark, data_root, name):
    plan = physical_plan(REPORTS[name](spark, f"{data_root}/sf0.001"))
    for marker, meaning in FORBIDDEN.items():
        assert marker not in plan, f"{name} plans a {meaning}"
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert not single, f"{name} moves all rows into one partition: {single[:2]}"


@pytest.mark.parametrize("name", ["monthly_demand_pivot", "demand_history_error", "reorder_levels",
                                  "demand_trend_flags"])
def test_monthly_demand_reads_only_its_months(spark, data_root, name):
    plan = physical_plan(REPORTS[name](spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "dispatched_at" in line]
    assert scans and all("GreaterThanOrEqual(dispatched_at" in s and "LessThan(dispatched_at" in s for s in scans)
