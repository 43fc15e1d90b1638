"""Set municipalities side by side, and their series beside what was expected of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.functions.sql_text import member_sql
from civicstat.operators.series import member_is
from civicstat.plans.dashboard import ACCIDENTS, BIRTH, COLLECTED, DEATH, MOVE_IN, MOVE_OUT, TOTAL
from civicstat.plans.facts import MONTHLY_SERIES, MonthlySeries, monthly_series_sql, monthly_values
from civicstat.sources.tables import load

ALL_FIRES = "計"  # the stored total of all kinds of fire


def _vital(name: str, kind: str) -> MonthlySeries:
    return MonthlySeries(name, "vital_monthly", "persons", ("kind", "sex"), (("kind", kind), ("sex", TOTAL)))


INDICATORS = (
    _vital("births", BIRTH),
    _vital("deaths", DEATH),
    _vital("arrivals", MOVE_IN),
    _vital("departures", MOVE_OUT),
    MonthlySeries("tram", "tram_monthly", "riders", ("ticket_type",), (("ticket_type", TOTAL),)),
    MonthlySeries("waste", "waste_monthly", "tonnes", ("waste_flow", "kind"), (("waste_flow", COLLECTED),)),
    MonthlySeries("fires", "fire_monthly", "fire_count", ("kind",)),
    MonthlySeries("accidents", "accidents_monthly", "stat_value", ("precinct", "accident_stat"), (("accident_stat", ACCIDENTS),)),
)
RESIDENTS = MonthlySeries("residents", "pop_monthly", "persons", ("sex",), (("sex", TOTAL),))

ORIGIN = "2020-12"
MIN_MONTHS = 24
SEASON_YEARS = 5


def municipality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rates per 1,000 residents of every indicator, and each municipality's rank in them.

    A month counts if the indicator has a value and there are residents; a
    rate is that of a whole year, however many months count. Rates that are
    equal to six decimals share the better rank.
    """
    values = []
    for series in INDICATORS:
        df = load(spark, data_dir, series.table)
        if series.name == "fires":
            df = df.filter(~member_is("kind", ALL_FIRES))
        values.append(monthly_values(df, series))
    residents = monthly_values(load(spark, data_dir, RESIDENTS.table), RESIDENTS).select(
        "muni_code", "year_month", F.col("value").alias("residents")
    )
    rates = (
        reduce(DataFrame.unionByName, values)
        .join(residents.where("residents > 0"), ["muni_code", "year_month"])
        .groupBy("muni_code", F.substring("year_month", 1, 4).alias("year"), F.col("series").alias("indicator"))
        .agg(F.count("*").alias("months"), (12000 * F.sum("value") / F.sum("residents")).alias("rate"))
    )
    best_first = Window.partitionBy("year", "indicator").orderBy(F.round("rate", 6).desc())
    return rates.withColumn("rank", F.rank().over(best_first).cast("long"))


def _month_number(month: str | Column) -> Column:
    """Months since year 0 of a ``yyyy-mm`` text."""
    return F.substring(month, 1, 4).try_cast("int") * 12 + F.substring(month, 6, 2).try_cast("int") - 1


def seasonal_forecast(values: DataFrame, origin: str = ORIGIN, months: int = 12) -> DataFrame:
    """(muni_code, series, month, forecast) for the months after ``origin``.

    The months up to the origin are cut into years that end there. A month's
    season is its value relative to the mean of its year, averaged over the
    last five years; the forecast is the latest year's mean times the season.
    A calendar month never seen has the season 1. Series with fewer than 24
    months of values get no forecast. Later values are not looked at.
    """
    keys = ["muni_code", "series"]
    start = _month_number(F.lit(origin))
    past = values.withColumn("age", start - _month_number("year_month")).where("age >= 0")
    years = past.groupBy(*keys, F.floor(F.col("age") / 12).alias("back")).agg(
        F.avg("value").alias("level"), F.count("*").alias("n"), F.collect_list(F.struct("age", "value")).alias("cells")
    )
    seasons = F.expr(
        f"CASE WHEN back < {SEASON_YEARS} AND level > 0 "
        "THEN transform(cells, c -> struct(c.age % 12 AS age, c.value / level AS season)) END"
    )
    known = (
        years.withColumn("seasons", seasons)
        .groupBy(*keys)
        .agg(F.min_by("level", "back").alias("level"), F.sum("n").alias("n"), F.flatten(F.collect_list("seasons")).alias("seasons"))
        .where(F.col("n") >= MIN_MONTHS)
    )
    own = "filter(seasons, s -> s.age = (12 - ahead % 12) % 12)"
    season = f"IF(size({own}) = 0, 1D, aggregate({own}, 0D, (t, s) -> t + s.season) / greatest(size({own}), 1))"
    number = start + F.col("ahead")
    return known.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months)))).select(
        *keys,
        F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1).alias("month"),
        F.greatest(F.col("level") * F.expr(season), F.lit(0.0)).alias("forecast"),
    )


def forecast_series(spark: SparkSession, data_dir: str, origin: str = ORIGIN) -> DataFrame:
    """Every monthly series twelve months ahead, beside the values published since."""
    values = reduce(DataFrame.unionByName, [monthly_values(load(spark, data_dir, s.table), s) for s in MONTHLY_SERIES])
    actual = values.where(F.col("year_month") > origin).select(
        "muni_code", "series", F.col("year_month").alias("month"), F.col("value").alias("actual")
    )
    return seasonal_forecast(values, origin).join(actual, ["muni_code", "series", "month"], "left")


# DuckDB statement of the scorecard, over tables registered under their names.
MUNICIPALITY_SCORECARD_SQL = f"""
WITH v AS ({' UNION ALL '.join(
    monthly_series_sql(s, f"NOT {member_sql('kind', ALL_FIRES)}" if s.name == "fires" else "TRUE") for s in INDICATORS
)}), p AS ({monthly_series_sql(RESIDENTS)}),
r AS (
  SELECT muni_code, year_month[1:4] AS year, v.series AS indicator, COUNT(*) AS months, 12000 * SUM(v.value) / SUM(p.value) AS rate
  FROM v JOIN p USING (muni_code, year_month) WHERE p.value > 0 GROUP BY ALL)
SELECT *, RANK() OVER (PARTITION BY year, indicator ORDER BY ROUND(rate, 6) DESC) AS rank FROM r"""
