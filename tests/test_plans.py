"""Physical plans: pruning and pushdown reach the scan, reductions stay aggregates."""

from __future__ import annotations

from jobforge.plans import board_a, store_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns(spark, medium):
    plan = _plan(store_reports.salary_by_city(spark, medium))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "location" in schema and "salary_avg" in schema
    assert "skills" not in schema and "title" not in schema and "company" not in schema
    assert "PushedFilters: [IsNotNull(salary_avg), GreaterThan(salary_avg" in plan


def test_run_dedupe_is_an_aggregate(spark, medium):
    plan = _plan(board_a.dedupe_run(spark, medium))
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan


def test_api_filter_reaches_the_scan(spark, medium):
    plan = _plan(board_a.api_responses(spark, medium))
    assert "PushedFilters" in plan and "EqualTo(method,Network.responseReceived)" in plan
