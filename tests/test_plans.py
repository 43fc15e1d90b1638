"""Physical-plan checks: series jobs stay JVM-side, read only what they need,
aggregate before shuffling and never build cartesian products."""

from __future__ import annotations

import inspect

import pytest

from civicstat.plans import analyses, dashboard, semantic

SERIES_JOBS = [
    f for m in (analyses, dashboard)
    for name, f in inspect.getmembers(m, inspect.isfunction)
    if f.__module__ == m.__name__ and not name.startswith("_")
    and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
] + [semantic.measure_cast_audit, semantic.total_member_check, semantic.zoo_metrics]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SERIES_JOBS, ids=[f.__name__ for f in SERIES_JOBS])
def test_no_python_stage_and_no_cartesian(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for bad in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job", [analyses.population_recent, analyses.tram_recent, analyses.population_rows,
                                 analyses.year_rows, analyses.venues_monthly])
def test_latest_rows_are_limited_before_the_shuffle(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregation_is_partial_before_exchange(spark, sf_small):
    plan = _plan(analyses.tram_annual(spark, sf_small))
    assert "partial_sum" in plan


def test_scan_reads_only_needed_columns_and_pushes_the_year_range(spark, sf_small):
    df = dashboard.airport_by_year(spark, sf_small)
    scan = [line for line in _plan(df).splitlines() if "FileScan" in line][0]
    assert "board_alight" not in scan and "muni_name" not in scan
    assert "fiscal_year" in scan and "2015" in scan
