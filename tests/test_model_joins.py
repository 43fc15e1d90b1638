"""Queries over several tables that name no join keys."""

from __future__ import annotations

import pytest
from civicstat.plans.semantic import MODEL, LogicalTable, Relationship, SemanticModel, join_keys, query_across
from tests.oracle import assert_same_rows


def test_keys_follow_the_shortest_chain():
    month = {"muni_code": "muni_code", "year_month": "year_month"}
    assert join_keys(MODEL, "fire", "waste") == month
    assert join_keys(MODEL, "zoo", "museum") == {**month, "fiscal_year": "fiscal_year"}
    assert join_keys(MODEL, "tram", "water") == {"muni_code": "muni_code", "fiscal_year": "fiscal_year"}
    with pytest.raises(ValueError, match="no declared relationship"):
        join_keys(MODEL, "fire", "water")  # calendar years and fiscal years share no month here
    parts = {n: LogicalTable(n, n, (), ()) for n in "abcd"}
    chain = SemanticModel(parts, (Relationship("1", "a", ("x", "y"), "b", ("p", "q")), Relationship("2", "c", ("s", "r", "t"), "b", ("q", "p", "z"))))
    assert join_keys(chain, "a", "c") == {"x": "r", "y": "s"}
    with pytest.raises(ValueError):
        join_keys(chain, "a", "d")


def test_no_row_repeats_another_tables_values(spark, sf_small):
    found = query_across(spark, sf_small, MODEL, {"fire": ["fires"], "accidents": ["value"], "waste": ["tonnes"]}, ["muni_code", "cal_year"])
    number = "TRY_CAST(replace(translate(trim({}, ' 　'), '０１２３４５６７８９', '0123456789'), ',', '') AS DECIMAL(38, 4))"
    sides = ", ".join(
        f"{t} AS (SELECT muni_code, year_month{extra}, SUM({number.format(c)}) AS v FROM {t}_monthly GROUP BY ALL)"
        for t, c, extra in (("fire", "fire_count", ", cal_year"), ("accidents", "stat_value", ""), ("waste", "tonnes", ""))
    )
    sql = f"""WITH {sides} SELECT muni_code, cal_year, SUM(f.v)::BIGINT AS fire_fires, SUM(a.v)::BIGINT AS accidents_value,
              SUM(w.v)::DOUBLE AS waste_tonnes
              FROM fire f JOIN accidents a USING (muni_code, year_month) JOIN waste w USING (muni_code, year_month) GROUP BY ALL"""
    assert assert_same_rows(found, sf_small, sql) > 0
    with pytest.raises(ValueError, match="splits the rows"):
        query_across(spark, sf_small, MODEL, {"museum": ["visitors"], "zoo": ["visitors"]}, ["exhibit_class"])
