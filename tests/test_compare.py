"""Scorecard of municipalities and forecasts of their series."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civicstat.plans import compare
from tests.oracle import assert_same_rows


def test_scorecard_matches_its_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert assert_same_rows(compare.municipality_scorecard(spark, folder), folder, compare.MUNICIPALITY_SCORECARD_SQL) > 0


def _series(spark, rows):
    return spark.createDataFrame(rows, "muni_code string, series string, year_month string, value double")


def test_forecast_repeats_a_season_at_the_latest_level(spark):
    season = [1, 2, 3, 4, 5, 6, 6, 5, 4, 3, 2, 1]
    rows = [("a", "s", f"{y}-{m + 1:02d}", season[m] * level) for y, level in ((2018, 10.0), (2019, 20.0), (2020, 30.0)) for m in range(12)]
    rows += [("b", "s", f"2020-{m + 1:02d}", 1.0) for m in range(12)]  # too few months
    rows += [("c", "s", f"{y}-{m + 1:02d}", 0.0) for y in (2019, 2020) for m in range(12)]
    later = [("a", "s", "2021-01", 1e9), ("b", "s", "2021-02", 1e9)]
    found = {(r.muni_code, r.month): r.forecast for r in compare.seasonal_forecast(_series(spark, rows + later)).collect()}
    assert found == {
        **{("a", f"2021-{m + 1:02d}"): pytest.approx(30.0 * season[m]) for m in range(12)},
        **{("c", f"2021-{m + 1:02d}"): 0.0 for m in range(12)},
    }
    assert compare.seasonal_forecast(_series(spark, [])).count() == 0


def test_forecasts_beat_the_value_of_a_year_ago(spark, sf_small):
    found = compare.forecast_series(spark, sf_small).cache()
    assert found.where("forecast is null or forecast < 0 or isnan(forecast)").count() == 0
    before = compare.forecast_series(spark, sf_small, "2019-12").select(
        "muni_code", "series", F.concat(F.lit("2021"), F.substring("month", 5, 3)).alias("month"), F.col("actual").alias("naive")
    )
    errors = defaultdict(lambda: [0.0, 0.0])
    for r in found.join(before, ["muni_code", "series", "month"]).dropna().collect():
        errors[r.muni_code, r.series][0] += abs(r.forecast - r.actual)
        errors[r.muni_code, r.series][1] += abs(r.naive - r.actual)
    won = sum(ours < naive for ours, naive in errors.values())
    assert len(errors) >= 20 and won > 0.6 * len(errors)
