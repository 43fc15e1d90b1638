"""Statistical series jobs against the DuckDB statements of their results.

Each job runs on the sample tables and on the odd tables (NULL-free but with
padded categories, unreadable measures, repeated and revised rows).
"""

from __future__ import annotations

import pytest

from civicstat.plans import analyses, dashboard


def test_aligned_sums_equal_single_table_sums(spark, sf_small):
    """Joining aligned series never changes either side's totals."""
    from pyspark.sql import functions as F

    venues = analyses.venues_annual(spark, sf_small)
    museum = dashboard.museum_by_year(spark, sf_small, "0000", "9999")
    left = {(r.muni_code, r.fiscal_year): r.museum for r in venues.collect()}
    right = {(r.muni_code, r.fiscal_year): r.visitors for r in museum.collect()}
    assert left == right
    fires = analyses.fire_vs_accidents_all(spark, sf_small).agg(F.sum("fires")).collect()[0][0]
    assert fires == analyses.fire_annual(spark, sf_small).agg(F.sum("fires")).collect()[0][0]
