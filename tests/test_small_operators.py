"""Fetch plug-in, JSON summary, preview, materialize, strict casts and related-table queries."""

from __future__ import annotations

import os

import pytest

from civicstat.functions.text import strict_long
from civicstat.plans import analyses, semantic
from civicstat.sources import  tables


def test_preview_and_materialize(spark, sf_small, scratch_dir):
    assert tables.preview(spark, sf_small, "pop_monthly", 5).count() == 5
    stored = tables.materialize(analyses.tram_annual(spark, sf_small), os.path.join(scratch_dir, "m"))
    assert stored.count() == analyses.tram_annual(spark, sf_small).count()


def test_strict_cast_fails_on_dirty_cells(spark):
    ok = spark.createDataFrame([("12",), ("12.5",)], "v string").select(strict_long("v").alias("n")).collect()
    assert [r.n for r in ok] == [12, 13]
    with pytest.raises(Exception):
        spark.createDataFrame([("1,234",)], "v string").select(strict_long("v")).collect()


def test_related_query_reproduces_aligned_venues(spark, sf_small):
    rel = semantic.related_query(spark, sf_small, semantic.MODEL, ("museum", ["visitors"]), ("zoo", ["visitors"]),
                                 ["muni_code", "fiscal_year"])
    got = sorted((r.muni_code, r.fiscal_year, r.museum_visitors, r.zoo_visitors) for r in rel.collect())
    want = sorted(tuple(r) for r in analyses.venues_annual(spark, sf_small).collect())
    assert got == want
