"""Semantic-model jobs and model checks against the DuckDB statements of their results."""

from __future__ import annotations

import pytest

from civicstat.plans import semantic
from tests.oracle import assert_same_rows

CASES = [
    (semantic.logical_tram, semantic.LOGICAL_TRAM_SQL),
    (semantic.zoo_metrics, semantic.ZOO_METRICS_SQL),
    (semantic.measure_cast_audit, semantic.MEASURE_CAST_AUDIT_SQL),
    (semantic.key_violations, semantic.KEY_VIOLATIONS_SQL),
    (semantic.orphan_periods, semantic.ORPHAN_PERIODS_SQL),
    (semantic.total_member_check, semantic.TOTAL_MEMBER_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_its_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_its_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_audit_counts_add_up(spark, sf_small):
    rows = semantic.measure_cast_audit(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert r.clean + r.cleaned + r.missing + r.invalid == r.cells


def test_metric_query_reproduces_annual_tram(spark, sf_small):
    from civicstat.functions.text import strip_ws
    from civicstat.plans.analyses import tram_annual

    model = semantic.SemanticModel(
        tables={
            "tram": semantic.LogicalTable(
                "tram", "tram_monthly", semantic.MODEL.tables["tram"].dimensions,
                semantic.MODEL.tables["tram"].facts,
                (semantic.Metric("riders", "riders"), semantic.Metric("revenue", "revenue")),
            )
        }
    )
    via_model = semantic.metric_query(
        spark, sf_small, model, "tram", ["muni_code", "fiscal_year"], metrics=["riders", "revenue"],
        where=strip_ws("ticket_type") == "総数",
    )
    assert sorted(via_model.collect()) == sorted(tram_annual(spark, sf_small).collect())


def test_member_filtered_metrics_reproduce_annual_tram(spark, sf_small):
    from civicstat.plans.analyses import tram_annual

    via_model = semantic.metric_query(spark, sf_small, semantic.MODEL, "tram", ["muni_code", "fiscal_year"],
                                      metrics=["tram_ridership_total", "tram_revenue_total"])
    assert sorted(tuple(r) for r in via_model.collect()) == sorted(tuple(r) for r in tram_annual(spark, sf_small).collect())


def test_logical_view_carries_descriptions(spark, sf_small):
    fields = {f.name: f.metadata for f in semantic.logical_tram(spark, sf_small).schema.fields}
    assert "総数" in fields["ticket"]["comment"] and fields["riders"]["comment"].startswith("Tram riders")


def test_rollup_gives_both_grains(spark, sf_small):
    from civicstat.plans import dashboard

    rolled = dashboard.fires_rollup(spark, sf_small).collect()
    totals = {(r.muni_code, r.year): (r.fires, r.damage) for r in rolled if r.kind is None}
    by_year = {(r.muni_code, r.year): (r.fires, r.damage) for r in dashboard.fires_by_year(spark, sf_small).collect()}
    assert totals == by_year
    assert any(r.kind is not None for r in rolled)
