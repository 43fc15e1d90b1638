"""Analytic questions over the monthly statistics, answered without double counting.

These are the model's verified questions: recent trends, annual totals and
comparisons of two series. Comparisons aggregate each table to the shared
grain before joining (``mode='aligned'``), so a month with three sex rows on
one side no longer triples the other side. ``tram_vs_airport_as_written``
keeps the original join-then-sum arithmetic for parity checks, computed from
per-side aggregates so that no pair of rows is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.functions.sql_text import decimal_sql, long_sql, member_sql, trim_sql
from civicstat.functions.text import parse_decimal, parse_long, strip_ws
from civicstat.operators.series import (
    change_from_previous,
    joined_sums,
    latest_per_key,
    member_is,
    sum_where,
)
from civicstat.plans.dashboard import ACCIDENTS, BIRTH, COLLECTED, DEATH, DEATHS, NON_PASS, PASS, TOTAL
from civicstat.sources.tables import load

RECENT = 24
FIRE_TOTAL = "計"


def tram_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual tram riders and fare revenue per municipality and fiscal year.

    Only the stored total member is read; its parts are never added to it.
    """
    tram = load(spark, data_dir, "tram_monthly").filter(member_is("ticket_type", TOTAL))
    return tram.groupBy("muni_code", "fiscal_year").agg(
        F.sum(parse_long("riders")).alias("riders"),
        F.sum(parse_long("fare_revenue_yen")).alias("revenue"),
    )


def population_recent(spark: SparkSession, data_dir: str, n: int = RECENT) -> DataFrame:
    """The latest ``n`` monthly population totals of each municipality."""
    pop = load(spark, data_dir, "pop_monthly").filter(member_is("sex", TOTAL))
    rows = pop.select("muni_code", F.col("cal_year").alias("year"), F.col("year_month").alias("month"),
                      parse_long("persons").alias("population"))
    ranked = latest_per_key(rows, ["muni_code"], [F.col("month").desc(), F.col("population").desc_nulls_last()], n)
    return ranked.select("muni_code", "rank", "year", "month", "population")


def tram_recent(spark: SparkSession, data_dir: str, n: int = RECENT) -> DataFrame:
    """The latest ``n`` monthly tram rider totals of each municipality."""
    tram = load(spark, data_dir, "tram_monthly").filter(member_is("ticket_type", TOTAL))
    rows = tram.select("muni_code", "fiscal_year", F.col("year_month").alias("month"),
                       parse_long("riders").alias("riders"))
    ranked = latest_per_key(rows, ["muni_code"], [F.col("month").desc(), F.col("riders").desc_nulls_last()], n)
    return ranked.select("muni_code", "rank", "fiscal_year", "month", "riders")


def fire_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires and damage per municipality and calendar year over every kind.

    No kind filter is applied, so a published 計 row is added to its parts,
    as the original verified query does.
    """
    fire = load(spark, data_dir, "fire_monthly")
    return fire.groupBy("muni_code", F.col("cal_year").alias("year")).agg(
        F.sum(parse_long("fire_count")).alias("fires"),
        F.sum(parse_long("damage_yen")).alias("damage"),
    )


def venues_monthly(spark: SparkSession, data_dir: str, n: int = RECENT) -> DataFrame:
    """Museum and zoo visitors per municipality and month, latest ``n`` museum months.

    The museum side sums all classes and ages; the zoo side takes the largest
    visitors figure of the month. Each is aggregated alone, then joined.
    """
    museum = load(spark, data_dir, "museum_monthly").groupBy(
        "muni_code", "fiscal_year", F.col("year_month").alias("month")
    ).agg(F.sum(parse_long("persons")).alias("museum"))
    zoo = load(spark, data_dir, "zoo_monthly").groupBy("muni_code", F.col("year_month").alias("month")).agg(
        F.max(parse_long("visitors")).alias("zoo")
    )
    joined = museum.join(zoo, ["muni_code", "month"], "left")
    ranked = latest_per_key(joined, ["muni_code"], [F.col("month").desc(), F.col("fiscal_year").desc()], n)
    return ranked.select("muni_code", "fiscal_year", "month", "museum", "zoo")


def waste_recent(spark: SparkSession, data_dir: str, n: int = RECENT) -> DataFrame:
    """Collected waste tonnage per municipality and month, latest ``n`` months."""
    waste = load(spark, data_dir, "waste_monthly").filter(member_is("waste_flow", COLLECTED))
    monthly = waste.groupBy("muni_code", "fiscal_year", F.col("year_month").alias("month")).agg(
        F.sum(parse_decimal("tonnes")).cast("double").alias("tonnes")
    )
    ranked = latest_per_key(monthly, ["muni_code"], [F.col("month").desc(), F.col("fiscal_year").desc()], n)
    return ranked.select("muni_code", "fiscal_year", "month", "tonnes")


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household spending per municipality, calendar year and major category."""
    spend = load(spark, data_dir, "spend_monthly")
    return spend.groupBy("muni_code", F.col("cal_year").alias("year"), strip_ws("major_item").alias("category")).agg(
        F.sum(parse_long("spend_yen")).alias("yen")
    )


def spend_monthly_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household spending per municipality, month and major category."""
    spend = load(spark, data_dir, "spend_monthly")
    return spend.groupBy(
        "muni_code",
        F.col("cal_year").alias("year"),
        F.col("year_month").alias("month"),
        strip_ws("major_item").alias("category"),
    ).agg(F.sum(parse_long("spend_yen")).alias("yen"))


def _births_deaths_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    vital = load(spark, data_dir, "vital_monthly").filter(member_is("sex", TOTAL)).filter(member_is("kind", BIRTH, DEATH))
    value = parse_long("persons")
    return vital.groupBy("muni_code", F.col("year_month").alias("month")).agg(
        sum_where(member_is("kind", BIRTH), value).alias("births"),
        sum_where(member_is("kind", DEATH), value).alias("deaths"),
    )


def vital_monthly(spark: SparkSession, data_dir: str, n: int = RECENT) -> DataFrame:
    """Monthly population, births, deaths and change, latest ``n`` months.

    Population is the month's total member; births and deaths come from the
    vital table aggregated on its own and joined by month. The change from
    the previous present month is computed before the latest months are kept.
    """
    pop = load(spark, data_dir, "pop_monthly")
    monthly = pop.groupBy("muni_code", F.col("year_month").alias("month")).agg(
        F.max("cal_year").alias("year"),
        F.max(F.when(member_is("sex", TOTAL), parse_long("persons"))).alias("population"),
    )
    joined = monthly.join(_births_deaths_monthly(spark, data_dir), ["muni_code", "month"], "left").select(
        "muni_code", "year", "month", "population",
        F.coalesce("births", F.lit(0).cast("bigint")).alias("births"),
        F.coalesce("deaths", F.lit(0).cast("bigint")).alias("deaths"),
    )
    with_change = change_from_previous(joined, ["muni_code"], "month", "population", "change")
    ranked = latest_per_key(with_change, ["muni_code"], [F.col("month").desc()], n)
    return ranked.select("muni_code", "year", "month", "population", "births", "deaths", "change")


def vital_monthly_totals(spark: SparkSession, data_dir: str, n: int = RECENT) -> DataFrame:
    """Monthly population total, births and deaths, latest ``n`` months.

    Only months that publish a total population row appear.
    """
    pop = load(spark, data_dir, "pop_monthly").filter(member_is("sex", TOTAL))
    monthly = pop.groupBy("muni_code", F.col("year_month").alias("month")).agg(
        F.max("cal_year").alias("year"),
        F.max(parse_long("persons")).alias("population"),
    )
    joined = monthly.join(_births_deaths_monthly(spark, data_dir), ["muni_code", "month"], "left").select(
        "muni_code", "year", "month", "population",
        F.coalesce("births", F.lit(0).cast("bigint")).alias("births"),
        F.coalesce("deaths", F.lit(0).cast("bigint")).alias("deaths"),
    )
    ranked = latest_per_key(joined, ["muni_code"], [F.col("month").desc()], n)
    return ranked.select("muni_code", "year", "month", "population", "births", "deaths")


def tram_vs_airport(spark: SparkSession, data_dir: str, n: int = RECENT) -> DataFrame:
    """Monthly tram riders beside airport passengers, latest ``n`` tram months.

    Each side is aggregated to one row per municipality and month before the
    join, so no row of either side is counted twice.
    """
    tram = load(spark, data_dir, "tram_monthly").groupBy(
        "muni_code", "fiscal_year", F.col("year_month").alias("month")
    ).agg(sum_where(member_is("ticket_type", TOTAL), parse_long("riders")).alias("riders"))
    airport = load(spark, data_dir, "airport_monthly").groupBy(
        "muni_code", F.col("year_month").alias("month")
    ).agg(F.sum(parse_long("persons")).alias("passengers"))
    joined = tram.join(airport, ["muni_code", "month"], "left")
    ranked = latest_per_key(joined, ["muni_code"], [F.col("month").desc(), F.col("fiscal_year").desc()], n)
    return ranked.select("muni_code", "fiscal_year", "month", "riders", "passengers")


def tram_vs_airport_as_written(spark: SparkSession, data_dir: str, n: int = RECENT) -> DataFrame:
    """The original tram and airport comparison: sums after a row-multiplying join.

    Joining every tram row to every airport row of the same month multiplies
    each tram value by the airport row count (at least one, as the join is a
    left join) and each airport value by the tram row count. Those products
    are computed from per-side aggregates, giving the same numbers without
    building the pairs.
    """
    keys = ["muni_code", "fiscal_year", "month"]
    tram = load(spark, data_dir, "tram_monthly").groupBy(
        "muni_code", "fiscal_year", F.col("year_month").alias("month")
    ).agg(
        F.sum(F.when(member_is("ticket_type", TOTAL), parse_long("riders")).otherwise(F.lit(0))).alias("tram_sum"),
        F.count(F.lit(1)).alias("tram_rows"),
    )
    airport = load(spark, data_dir, "airport_monthly").groupBy(
        "muni_code", "fiscal_year", F.col("year_month").alias("month")
    ).agg(
        F.sum(parse_long("persons")).alias("air_sum"),
        F.count(F.lit(1)).alias("air_rows"),
    )
    joined = tram.join(airport, keys, "left").select(
        *keys,
        (F.col("tram_sum") * F.coalesce("air_rows", F.lit(1))).alias("riders"),
        (F.col("air_sum") * F.col("tram_rows")).alias("passengers"),
    )
    ranked = latest_per_key(joined, ["muni_code"], [F.col("month").desc(), F.col("fiscal_year").desc()], n)
    return ranked.select(*keys, "riders", "passengers")


def _accidents_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = load(spark, data_dir, "accidents_monthly")
    value = parse_long("stat_value")
    return acc.groupBy("muni_code", F.col("cal_year").alias("year")).agg(
        sum_where(member_is("accident_stat", ACCIDENTS), value).alias("accidents"),
        sum_where(member_is("accident_stat", DEATHS), value).alias("deaths"),
    )


def fire_vs_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual fires and damage from the 計 total beside accidents and deaths.

    Where a municipality publishes no 計 row its fires and damage read 0.
    """
    fire = load(spark, data_dir, "fire_monthly")
    is_total = member_is("kind", FIRE_TOTAL)
    yearly = fire.groupBy("muni_code", F.col("cal_year").alias("year")).agg(
        sum_where(is_total, parse_long("fire_count")).alias("fires"),
        sum_where(is_total, parse_long("damage_yen")).alias("damage"),
    )
    joined = yearly.join(_accidents_yearly(spark, data_dir), ["muni_code", "year"], "left")
    return joined.select(
        "muni_code", "year", "fires", "damage",
        F.coalesce("accidents", F.lit(0).cast("bigint")).alias("accidents"),
        F.coalesce("deaths", F.lit(0).cast("bigint")).alias("deaths"),
    )


def fire_vs_accidents_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual fires over all kinds beside traffic accidents, each side aggregated alone."""
    fire = load(spark, data_dir, "fire_monthly").groupBy("muni_code", F.col("cal_year").alias("year")).agg(
        F.sum(parse_long("fire_count")).alias("fires")
    )
    joined = fire.join(_accidents_yearly(spark, data_dir).drop("deaths"), ["muni_code", "year"], "left")
    return joined.select("muni_code", "year", "fires", F.coalesce("accidents", F.lit(0).cast("bigint")).alias("accidents"))


def population_vs_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly population beside collected waste per calendar year.

    Waste is reported by fiscal year; it is re-bucketed by the calendar year
    of each month (the first four characters of ``year_month``) instead of
    equating fiscal and calendar years. The mean divides by twelve.
    """
    pop = load(spark, data_dir, "pop_monthly")
    yearly = pop.groupBy("muni_code", F.col("cal_year").alias("year")).agg(
        F.sum(F.when(member_is("sex", TOTAL), parse_long("persons"))).alias("pop_sum")
    )
    waste = load(spark, data_dir, "waste_monthly").filter(member_is("waste_flow", COLLECTED))
    waste_year = waste.groupBy("muni_code", F.substring("year_month", 1, 4).alias("year")).agg(
        F.sum(parse_decimal("tonnes")).alias("tonnes")
    )
    joined = yearly.join(waste_year, ["muni_code", "year"], "left")
    return joined.select(
        "muni_code",
        "year",
        (F.coalesce("pop_sum", F.lit(0).cast("bigint")) / F.lit(12)).alias("mean_population"),
        F.coalesce(F.col("tonnes").cast("double"), F.lit(0.0)).alias("tonnes"),
    )


def pass_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-ticket share of tram riders per municipality and fiscal year.

    The share divides by the stored total, never by pass + non-pass, and is
    rounded to one decimal with halves away from zero; NULL when the total is 0.
    """
    tram = load(spark, data_dir, "tram_monthly")
    riders = parse_long("riders")
    yearly = tram.groupBy("muni_code", "fiscal_year").agg(
        sum_where(member_is("ticket_type", PASS), riders).alias("pass"),
        sum_where(member_is("ticket_type", NON_PASS), riders).alias("non_pass"),
        sum_where(member_is("ticket_type", TOTAL), riders).alias("total"),
    )
    # 100 * pass / total to one decimal, halves away from zero, in exact
    # integer arithmetic: |tenths| = (2000 |pass| + |total|) div (2 |total|).
    p, t = F.col("pass"), F.col("total")
    tenths = F.expr("(abs(`pass`) * 2000 + abs(total)) div (2 * abs(total))")
    signed = tenths * F.signum(p) * F.signum(t)
    return yearly.select(
        "muni_code", "fiscal_year", "pass", "non_pass", "total",
        F.when(t != 0, signed / F.lit(10.0)).cast("double").alias("percent"),
    )


def venues_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual museum and zoo visitors per municipality and fiscal year, aggregated apart."""
    museum = load(spark, data_dir, "museum_monthly").groupBy("muni_code", "fiscal_year").agg(
        F.sum(parse_long("persons")).alias("museum")
    )
    zoo = load(spark, data_dir, "zoo_monthly").groupBy("muni_code", "fiscal_year").agg(
        F.sum(parse_long("visitors")).alias("zoo")
    )
    return museum.join(zoo, ["muni_code", "fiscal_year"], "left").select("muni_code", "fiscal_year", "museum", "zoo")


def population_rows(spark: SparkSession, data_dir: str, n: int = RECENT) -> DataFrame:
    """The newest ``n`` population rows of each municipality over all sex members."""
    pop = load(spark, data_dir, "pop_monthly").select(
        "muni_code", F.col("year_month").alias("month"), "sex", parse_long("persons").alias("population")
    )
    ranked = latest_per_key(
        pop, ["muni_code"], [F.col("month").desc(), F.col("sex").asc(), F.col("population").desc_nulls_last()], n
    )
    return ranked.select("muni_code", "rank", "month", "sex", "population")


def year_rows(spark: SparkSession, data_dir: str, year: str = "2020", n: int = 12) -> DataFrame:
    """The first ``n`` population rows of one calendar year per municipality, as text."""
    pop = load(spark, data_dir, "pop_monthly").filter(F.col("cal_year") == F.lit(str(year)))
    rows = pop.select("muni_code", F.col("cal_year").alias("year"), F.col("year_month").alias("month"), "sex",
                      F.col("persons").alias("population"))
    ranked = latest_per_key(rows, ["muni_code"], [F.col("month").asc(), F.col("sex").asc(), F.col("population").asc()], n)
    return ranked.select("muni_code", "rank", "year", "month", "sex", "population")


# DuckDB statements of each job's result, over tables registered under their names.
# Tests compare each job with its statement.
_L, _D, _M, _T = long_sql, decimal_sql, member_sql, trim_sql


def _sum_where_sql(cond: str, value: str) -> str:
    return f"(CASE WHEN BOOL_OR({cond}) THEN SUM(CASE WHEN {cond} THEN {value} END) ELSE 0 END)"


TRAM_ANNUAL_SQL = f"""
SELECT muni_code, fiscal_year, SUM({_L('riders')}) AS riders, SUM({_L('fare_revenue_yen')}) AS revenue
FROM tram_monthly WHERE {_M('ticket_type', TOTAL)} GROUP BY 1, 2"""

POPULATION_RECENT_SQL = f"""
SELECT muni_code, rank, year, month, population FROM (
  SELECT muni_code, cal_year AS year, year_month AS month, {_L('persons')} AS population,
         CAST(ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY year_month DESC,
              {_L('persons')} DESC NULLS LAST) AS INTEGER) AS rank
  FROM pop_monthly WHERE {_M('sex', TOTAL)}) WHERE rank <= 24"""

TRAM_RECENT_SQL = f"""
SELECT muni_code, rank, fiscal_year, month, riders FROM (
  SELECT muni_code, fiscal_year, year_month AS month, {_L('riders')} AS riders,
         CAST(ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY year_month DESC,
              {_L('riders')} DESC NULLS LAST) AS INTEGER) AS rank
  FROM tram_monthly WHERE {_M('ticket_type', TOTAL)}) WHERE rank <= 24"""

FIRE_ANNUAL_SQL = f"""
SELECT muni_code, cal_year AS year, SUM({_L('fire_count')}) AS fires, SUM({_L('damage_yen')}) AS damage
FROM fire_monthly GROUP BY 1, 2"""

VENUES_MONTHLY_SQL = f"""
WITH m AS (SELECT muni_code, fiscal_year, year_month AS month, SUM({_L('persons')}) AS museum
           FROM museum_monthly GROUP BY 1, 2, 3),
z AS (SELECT muni_code, year_month AS month, MAX({_L('visitors')}) AS zoo FROM zoo_monthly GROUP BY 1, 2),
j AS (SELECT m.*, z.zoo, ROW_NUMBER() OVER (PARTITION BY m.muni_code ORDER BY m.month DESC, m.fiscal_year DESC) AS r
      FROM m LEFT JOIN z USING (muni_code, month))
SELECT muni_code, fiscal_year, month, museum, zoo FROM j WHERE r <= 24"""

WASTE_RECENT_SQL = f"""
WITH w AS (SELECT muni_code, fiscal_year, year_month AS month, CAST(SUM({_D('tonnes')}) AS DOUBLE) AS tonnes
           FROM waste_monthly WHERE {_M('waste_flow', COLLECTED)} GROUP BY 1, 2, 3)
SELECT muni_code, fiscal_year, month, tonnes FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY month DESC, fiscal_year DESC) AS r FROM w)
WHERE r <= 24"""

SPEND_BY_CATEGORY_SQL = f"""
SELECT muni_code, cal_year AS year, {_T('major_item')} AS category, SUM({_L('spend_yen')}) AS yen
FROM spend_monthly GROUP BY 1, 2, 3"""

SPEND_MONTHLY_BY_CATEGORY_SQL = f"""
SELECT muni_code, cal_year AS year, year_month AS month, {_T('major_item')} AS category, SUM({_L('spend_yen')}) AS yen
FROM spend_monthly GROUP BY 1, 2, 3, 4"""

_BIRTHS_DEATHS_SQL = f"""
SELECT muni_code, year_month AS month,
  {_sum_where_sql(_M('kind', BIRTH), _L('persons'))} AS births,
  {_sum_where_sql(_M('kind', DEATH), _L('persons'))} AS deaths
FROM vital_monthly WHERE {_M('sex', TOTAL)} AND {_M('kind', BIRTH, DEATH)} GROUP BY 1, 2"""

VITAL_MONTHLY_SQL = f"""
WITH p AS (SELECT muni_code, year_month AS month, MAX(cal_year) AS year,
                  MAX(CASE WHEN {_M('sex', TOTAL)} THEN {_L('persons')} END) AS population
           FROM pop_monthly GROUP BY 1, 2),
v AS ({_BIRTHS_DEATHS_SQL}),
j AS (SELECT p.muni_code, p.year, p.month, p.population,
             COALESCE(v.births, 0) AS births, COALESCE(v.deaths, 0) AS deaths,
             p.population - LAG(p.population) OVER (PARTITION BY p.muni_code ORDER BY p.month) AS change
      FROM p LEFT JOIN v USING (muni_code, month))
SELECT muni_code, year, month, population, births, deaths, change FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY month DESC) AS r FROM j) WHERE r <= 24"""

VITAL_MONTHLY_TOTALS_SQL = f"""
WITH p AS (SELECT muni_code, year_month AS month, MAX(cal_year) AS year, MAX({_L('persons')}) AS population
           FROM pop_monthly WHERE {_M('sex', TOTAL)} GROUP BY 1, 2),
v AS ({_BIRTHS_DEATHS_SQL}),
j AS (SELECT p.muni_code, p.year, p.month, p.population,
             COALESCE(v.births, 0) AS births, COALESCE(v.deaths, 0) AS deaths
      FROM p LEFT JOIN v USING (muni_code, month))
SELECT muni_code, year, month, population, births, deaths FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY month DESC) AS r FROM j) WHERE r <= 24"""

TRAM_VS_AIRPORT_SQL = f"""
WITH t AS (SELECT muni_code, fiscal_year, year_month AS month,
                  {_sum_where_sql(_M('ticket_type', TOTAL), _L('riders'))} AS riders
           FROM tram_monthly GROUP BY 1, 2, 3),
a AS (SELECT muni_code, year_month AS month, SUM({_L('persons')}) AS passengers FROM airport_monthly GROUP BY 1, 2),
j AS (SELECT t.*, a.passengers, ROW_NUMBER() OVER (PARTITION BY t.muni_code ORDER BY t.month DESC, t.fiscal_year DESC) AS r
      FROM t LEFT JOIN a USING (muni_code, month))
SELECT muni_code, fiscal_year, month, riders, passengers FROM j WHERE r <= 24"""

# The original comparison, with the row-multiplying join written out.
TRAM_VS_AIRPORT_AS_WRITTEN_SQL = f"""
WITH pairs AS (
  SELECT t.muni_code, t.fiscal_year, t.year_month AS month,
         CASE WHEN {_M('t.ticket_type', TOTAL)} THEN {_L('t.riders')} ELSE 0 END AS r_val,
         {_L('a.persons')} AS p_val
  FROM tram_monthly t LEFT JOIN airport_monthly a
    ON t.muni_code = a.muni_code AND t.fiscal_year = a.fiscal_year AND t.year_month = a.year_month),
g AS (SELECT muni_code, fiscal_year, month, SUM(r_val) AS riders, SUM(p_val) AS passengers FROM pairs GROUP BY 1, 2, 3)
SELECT muni_code, fiscal_year, month, riders, passengers FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY month DESC, fiscal_year DESC) AS r FROM g) WHERE r <= 24"""

_ACCIDENTS_YEARLY_SQL = f"""
SELECT muni_code, cal_year AS year,
  {_sum_where_sql(_M('accident_stat', ACCIDENTS), _L('stat_value'))} AS accidents,
  {_sum_where_sql(_M('accident_stat', DEATHS), _L('stat_value'))} AS deaths
FROM accidents_monthly GROUP BY 1, 2"""

FIRE_VS_ACCIDENTS_SQL = f"""
WITH f AS (SELECT muni_code, cal_year AS year,
                  {_sum_where_sql(_M('kind', FIRE_TOTAL), _L('fire_count'))} AS fires,
                  {_sum_where_sql(_M('kind', FIRE_TOTAL), _L('damage_yen'))} AS damage
           FROM fire_monthly GROUP BY 1, 2),
a AS ({_ACCIDENTS_YEARLY_SQL})
SELECT f.muni_code, f.year, f.fires, f.damage, COALESCE(a.accidents, 0) AS accidents, COALESCE(a.deaths, 0) AS deaths
FROM f LEFT JOIN a USING (muni_code, year)"""

FIRE_VS_ACCIDENTS_ALL_SQL = f"""
WITH f AS (SELECT muni_code, cal_year AS year, SUM({_L('fire_count')}) AS fires FROM fire_monthly GROUP BY 1, 2),
a AS ({_ACCIDENTS_YEARLY_SQL})
SELECT f.muni_code, f.year, f.fires, COALESCE(a.accidents, 0) AS accidents FROM f LEFT JOIN a USING (muni_code, year)"""

POPULATION_VS_WASTE_SQL = f"""
WITH p AS (SELECT muni_code, cal_year AS year, SUM(CASE WHEN {_M('sex', TOTAL)} THEN {_L('persons')} END) AS s
           FROM pop_monthly GROUP BY 1, 2),
w AS (SELECT muni_code, substr(year_month, 1, 4) AS year, SUM({_D('tonnes')}) AS tonnes
      FROM waste_monthly WHERE {_M('waste_flow', COLLECTED)} GROUP BY 1, 2)
SELECT p.muni_code, p.year, COALESCE(p.s, 0) / 12.0 AS mean_population,
       COALESCE(CAST(w.tonnes AS DOUBLE), 0.0) AS tonnes
FROM p LEFT JOIN w USING (muni_code, year)"""

PASS_SHARE_SQL = f"""
WITH y AS (SELECT muni_code, fiscal_year,
  {_sum_where_sql(_M('ticket_type', PASS), _L('riders'))} AS pass,
  {_sum_where_sql(_M('ticket_type', NON_PASS), _L('riders'))} AS non_pass,
  {_sum_where_sql(_M('ticket_type', TOTAL), _L('riders'))} AS total
  FROM tram_monthly GROUP BY 1, 2)
SELECT muni_code, fiscal_year, pass, non_pass, total,
       CASE WHEN total <> 0 THEN sign(pass) * sign(total)
            * ((abs(pass) * 2000 + abs(total)) // (2 * abs(total))) / 10.0 END AS percent
FROM y"""

VENUES_ANNUAL_SQL = f"""
WITH m AS (SELECT muni_code, fiscal_year, SUM({_L('persons')}) AS museum FROM museum_monthly GROUP BY 1, 2),
z AS (SELECT muni_code, fiscal_year, SUM({_L('visitors')}) AS zoo FROM zoo_monthly GROUP BY 1, 2)
SELECT m.muni_code, m.fiscal_year, m.museum, z.zoo FROM m LEFT JOIN z USING (muni_code, fiscal_year)"""

POPULATION_ROWS_SQL = f"""
SELECT muni_code, rank, month, sex, population FROM (
  SELECT muni_code, year_month AS month, sex, {_L('persons')} AS population,
         CAST(ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY year_month DESC, sex,
              {_L('persons')} DESC NULLS LAST) AS INTEGER) AS rank
  FROM pop_monthly) WHERE rank <= 24"""

YEAR_ROWS_SQL = """
SELECT muni_code, rank, year, month, sex, population FROM (
  SELECT muni_code, cal_year AS year, year_month AS month, sex, persons AS population,
         CAST(ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY year_month, sex, persons) AS INTEGER) AS rank
  FROM pop_monthly WHERE cal_year = '2020') WHERE rank <= 12"""


# ---------------------------------------------------------------------------
# The original comparison queries as written, for parity checks. Each joins
# two tables on period and sums afterwards, which repeats one side's rows per
# row of the other; ``joined_sums`` reproduces those numbers from per-side
# aggregates. Use the aligned jobs above for correct figures.


def vital_monthly_as_written(spark: SparkSession, data_dir: str, n: int = RECENT) -> DataFrame:
    """Population with births and deaths summed after joining every sex row to every vital row."""
    pop = load(spark, data_dir, "pop_monthly")
    vital = load(spark, data_dir, "vital_monthly")
    value = parse_long("persons")
    total = member_is("sex", TOTAL)
    sums = joined_sums(
        pop, vital, ["muni_code", "cal_year", "year_month"], ["muni_code", "cal_year", "year_month"],
        right_sums={
            "births": F.when(member_is("kind", BIRTH) & total, value).otherwise(F.lit(0)),
            "deaths": F.when(member_is("kind", DEATH) & total, value).otherwise(F.lit(0)),
        },
        left_maxes={"population": F.when(total, value)},
        right_zero_unmatched=["births", "deaths"],
    ).select("muni_code", F.col("cal_year").alias("year"), F.col("year_month").alias("month"),
             "population", "births", "deaths")
    w = Window.partitionBy("muni_code").orderBy("year", "month")
    with_change = sums.withColumn("change", F.col("population") - F.lag("population").over(w))
    ranked = latest_per_key(with_change, ["muni_code"], [F.col("year").desc(), F.col("month").desc()], n)
    return ranked.select("muni_code", "year", "month", "population", "births", "deaths", "change")


def _fire_accidents_as_written(spark: SparkSession, data_dir: str, total_only: bool) -> DataFrame:
    fire = load(spark, data_dir, "fire_monthly")
    acc = load(spark, data_dir, "accidents_monthly")
    stat = parse_long("stat_value")
    is_total = member_is("kind", FIRE_TOTAL)
    if total_only:
        left = {"fires": F.when(is_total, parse_long("fire_count")).otherwise(F.lit(0)),
                "damage": F.when(is_total, parse_long("damage_yen")).otherwise(F.lit(0))}
    else:
        left = {"fires": parse_long("fire_count")}
    right = {"accidents": F.when(member_is("accident_stat", ACCIDENTS), stat).otherwise(F.lit(0))}
    if total_only:
        right["deaths"] = F.when(member_is("accident_stat", DEATHS), stat).otherwise(F.lit(0))
    return joined_sums(
        fire, acc, ["muni_code", "cal_year", "year_month"], ["muni_code", "cal_year"],
        left_sums=left, right_sums=right, right_zero_unmatched=list(right),
    ).withColumnRenamed("cal_year", "year")


def fire_vs_accidents_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires and damage from 計 beside accidents and deaths, summed after a monthly join."""
    return _fire_accidents_as_written(spark, data_dir, True).select(
        "muni_code", "year", "fires", "damage", "accidents", "deaths")


def fire_vs_accidents_all_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires over all kinds beside accidents, summed after a monthly join."""
    return _fire_accidents_as_written(spark, data_dir, False).select("muni_code", "year", "fires", "accidents")


def population_vs_waste_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and collected waste joined on calendar year = fiscal year and month, then summed."""
    pop = load(spark, data_dir, "pop_monthly")
    waste = load(spark, data_dir, "waste_monthly")
    sums = joined_sums(
        pop, waste, ["muni_code", "cal_year", "year_month"], ["muni_code", "cal_year"],
        left_sums={"pop_sum": F.when(member_is("sex", TOTAL), parse_long("persons")).otherwise(F.lit(0))},
        right_sums={"tonnes": F.when(member_is("waste_flow", COLLECTED), parse_decimal("tonnes")).otherwise(F.lit(0))},
        right_keys=["muni_code", "fiscal_year", "year_month"],
        right_zero_unmatched=["tonnes"],
    )
    return sums.select(
        "muni_code", F.col("cal_year").alias("year"),
        (F.col("pop_sum") / F.lit(12)).alias("mean_population"), F.col("tonnes").cast("double").alias("tonnes"),
    )


def venues_annual_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Museum and zoo visitors summed after joining each museum row to the month's zoo rows."""
    museum = load(spark, data_dir, "museum_monthly")
    zoo = load(spark, data_dir, "zoo_monthly")
    return joined_sums(
        museum, zoo, ["muni_code", "fiscal_year", "year_month"], ["muni_code", "fiscal_year"],
        left_sums={"museum": parse_long("persons")}, right_sums={"zoo": parse_long("visitors")},
    ).select("muni_code", "fiscal_year", "museum", "zoo")


VITAL_MONTHLY_AS_WRITTEN_SQL = f"""
WITH g AS (
  SELECT p.muni_code, p.cal_year AS year, p.year_month AS month,
         MAX(CASE WHEN {_M('p.sex', TOTAL)} THEN {_L('p.persons')} END) AS population,
         SUM(CASE WHEN {_M('v.kind', BIRTH)} AND {_M('v.sex', TOTAL)} THEN {_L('v.persons')} ELSE 0 END) AS births,
         SUM(CASE WHEN {_M('v.kind', DEATH)} AND {_M('v.sex', TOTAL)} THEN {_L('v.persons')} ELSE 0 END) AS deaths
  FROM pop_monthly p LEFT JOIN vital_monthly v
    ON p.muni_code = v.muni_code AND p.cal_year = v.cal_year AND p.year_month = v.year_month
  GROUP BY 1, 2, 3),
c AS (SELECT *, population - LAG(population) OVER (PARTITION BY muni_code ORDER BY year, month) AS change FROM g)
SELECT muni_code, year, month, population, births, deaths, change FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY year DESC, month DESC) AS r FROM c) WHERE r <= 24"""

FIRE_VS_ACCIDENTS_AS_WRITTEN_SQL = f"""
SELECT f.muni_code, f.cal_year AS year,
  SUM(CASE WHEN {_M('f.kind', FIRE_TOTAL)} THEN {_L('f.fire_count')} ELSE 0 END) AS fires,
  SUM(CASE WHEN {_M('f.kind', FIRE_TOTAL)} THEN {_L('f.damage_yen')} ELSE 0 END) AS damage,
  SUM(CASE WHEN {_M('t.accident_stat', ACCIDENTS)} THEN {_L('t.stat_value')} ELSE 0 END) AS accidents,
  SUM(CASE WHEN {_M('t.accident_stat', DEATHS)} THEN {_L('t.stat_value')} ELSE 0 END) AS deaths
FROM fire_monthly f LEFT JOIN accidents_monthly t
  ON f.muni_code = t.muni_code AND f.cal_year = t.cal_year AND f.year_month = t.year_month
GROUP BY 1, 2"""

FIRE_VS_ACCIDENTS_ALL_AS_WRITTEN_SQL = f"""
SELECT f.muni_code, f.cal_year AS year, SUM({_L('f.fire_count')}) AS fires,
  SUM(CASE WHEN {_M('t.accident_stat', ACCIDENTS)} THEN {_L('t.stat_value')} ELSE 0 END) AS accidents
FROM fire_monthly f LEFT JOIN accidents_monthly t
  ON f.muni_code = t.muni_code AND f.cal_year = t.cal_year AND f.year_month = t.year_month
GROUP BY 1, 2"""

POPULATION_VS_WASTE_AS_WRITTEN_SQL = f"""
SELECT p.muni_code, p.cal_year AS year,
  SUM(CASE WHEN {_M('p.sex', TOTAL)} THEN {_L('p.persons')} ELSE 0 END) / 12.0 AS mean_population,
  CAST(SUM(CASE WHEN {_M('w.waste_flow', COLLECTED)} THEN {_D('w.tonnes')} ELSE 0 END) AS DOUBLE) AS tonnes
FROM pop_monthly p LEFT JOIN waste_monthly w
  ON p.muni_code = w.muni_code AND p.cal_year = w.fiscal_year AND p.year_month = w.year_month
GROUP BY 1, 2"""

VENUES_ANNUAL_AS_WRITTEN_SQL = f"""
SELECT m.muni_code, m.fiscal_year, SUM({_L('m.persons')}) AS museum, SUM({_L('z.visitors')}) AS zoo
FROM museum_monthly m LEFT JOIN zoo_monthly z
  ON m.muni_code = z.muni_code AND m.fiscal_year = z.fiscal_year AND m.year_month = z.year_month
GROUP BY 1, 2"""
