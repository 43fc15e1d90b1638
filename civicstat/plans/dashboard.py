"""Yearly datasets behind the statistics dashboard.

Each function reads the tables it needs from ``data_dir`` and returns one
chart's data for a text year range (``start`` to ``end`` inclusive). Members
are chosen explicitly: a stored total (総数) is read on its own, parts are read
without it, and tables without a total member are summed over every member.
Everything stays in Spark; nothing is finished in pandas on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.functions.sql_text import decimal_sql, long_sql, member_sql, trim_sql
from civicstat.functions.text import parse_decimal, parse_long, strip_ws
from civicstat.operators.series import member_is, sum_where, year_range
from civicstat.sources.tables import load

DEFAULT_START = "2015"
DEFAULT_END = "2021"

# Category members as published.
TOTAL = "総数"
SEX_PARTS = ("男", "女")
BIRTH, DEATH = "出生", "死亡"
MOVE_IN, MOVE_OUT = "転入", "転出"
PASS, NON_PASS = "定期", "定期外"
FIRE_KINDS_SHOWN = ("建物", "車両", "林野", "その他")
ACCIDENTS, DEATHS, INJURIES = "件数", "死者", "傷者"
COLLECTED = "収集および搬入量"
JOB_RATIO, PLACEMENT_RATE, FILL_RATE = "有効求人倍率", "就職率", "充足率"


def _range(spark: SparkSession, data_dir: str, table: str, year_col: str, start: str, end: str) -> DataFrame:
    return year_range(load(spark, data_dir, table), year_col, start, end)


def pop_mean_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Mean monthly total population per municipality and calendar year.

    The mean is over the months present, not over twelve.
    """
    df = _range(spark, data_dir, "pop_monthly", "cal_year", start, end).filter(member_is("sex", TOTAL))
    return df.groupBy("muni_code", F.col("cal_year").alias("year")).agg(
        F.avg(parse_long("persons")).alias("mean_population")
    )


def pop_mean_by_year_sex(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Mean monthly population per municipality, calendar year and sex (parts only)."""
    df = _range(spark, data_dir, "pop_monthly", "cal_year", start, end).filter(member_is("sex", *SEX_PARTS))
    return df.groupBy("muni_code", F.col("cal_year").alias("year"), strip_ws("sex").alias("sex")).agg(
        F.avg(parse_long("persons")).alias("mean_population")
    )


def _vital_kinds_by_year(spark: SparkSession, data_dir: str, kinds: tuple[str, ...], start: str, end: str) -> DataFrame:
    df = (
        _range(spark, data_dir, "vital_monthly", "cal_year", start, end)
        .filter(member_is("sex", TOTAL))
        .filter(member_is("kind", *kinds))
    )
    return df.groupBy("muni_code", F.col("cal_year").alias("year"), strip_ws("kind").alias("kind")).agg(
        F.sum(parse_long("persons")).alias("people")
    )


def births_deaths_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Births and deaths per municipality and calendar year, total sex only."""
    return _vital_kinds_by_year(spark, data_dir, (BIRTH, DEATH), start, end)


def moves_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """People moving in and out per municipality and calendar year, total sex only."""
    return _vital_kinds_by_year(spark, data_dir, (MOVE_IN, MOVE_OUT), start, end)


def tram_monthly_average(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Tram riders and revenue per month: the fiscal year's total over twelve.

    The divisor is twelve even for a partial year, as the dashboard shows it.
    """
    df = _range(spark, data_dir, "tram_monthly", "fiscal_year", start, end).filter(member_is("ticket_type", TOTAL))
    return df.groupBy("muni_code", "fiscal_year").agg(
        (F.sum(parse_long("riders")) / F.lit(12)).alias("riders_per_month"),
        (F.sum(parse_long("fare_revenue_yen")) / F.lit(12)).alias("revenue_per_month"),
    )


def tram_riders_by_ticket(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Tram riders per municipality, fiscal year and ticket type, without the stored total."""
    df = _range(spark, data_dir, "tram_monthly", "fiscal_year", start, end).filter(member_is("ticket_type", PASS, NON_PASS))
    return df.groupBy("muni_code", "fiscal_year", strip_ws("ticket_type").alias("ticket")).agg(
        F.sum(parse_long("riders")).alias("riders")
    )


def airport_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Airport passengers per municipality and fiscal year, boarding and alighting together."""
    df = _range(spark, data_dir, "airport_monthly", "fiscal_year", start, end)
    return df.groupBy("muni_code", "fiscal_year").agg(F.sum(parse_long("persons")).alias("passengers"))


def fires_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Fire count and damage per municipality and calendar year over every kind.

    A published 計 row is added like any other kind, as the dashboard does.
    """
    df = _range(spark, data_dir, "fire_monthly", "cal_year", start, end)
    return df.groupBy("muni_code", F.col("cal_year").alias("year")).agg(
        F.sum(parse_long("fire_count")).alias("fires"),
        F.sum(parse_long("damage_yen")).alias("damage"),
    )


def fires_by_kind(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Fires and damage per municipality, calendar year and kind for four named kinds."""
    df = _range(spark, data_dir, "fire_monthly", "cal_year", start, end).filter(member_is("kind", *FIRE_KINDS_SHOWN))
    return df.groupBy("muni_code", F.col("cal_year").alias("year"), strip_ws("kind").alias("kind")).agg(
        F.sum(parse_long("fire_count")).alias("fires"),
        F.sum(parse_long("damage_yen")).alias("damage"),
    )


def fires_rollup(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Fires and damage per municipality and year by kind, with all-kind subtotals, in one pass.

    ``rollup`` returns both grains from one aggregation: rows with a kind,
    and rows whose kind is NULL holding the year's total over every kind
    (a published 計 row included, as in ``fires_by_year``).
    """
    df = _range(spark, data_dir, "fire_monthly", "cal_year", start, end)
    rolled = df.rollup("muni_code", F.col("cal_year").alias("year"), strip_ws("kind").alias("kind")).agg(
        F.sum(parse_long("fire_count")).alias("fires"),
        F.sum(parse_long("damage_yen")).alias("damage"),
    )
    return rolled.filter(F.col("muni_code").isNotNull() & F.col("year").isNotNull())


def accidents_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Traffic accidents, deaths and injuries per municipality and year, over all stations.

    A statistic with no row in the group reads 0; one whose rows hold no
    readable value reads NULL.
    """
    df = _range(spark, data_dir, "accidents_monthly", "cal_year", start, end)
    value = parse_long("stat_value")
    return df.groupBy("muni_code", F.col("cal_year").alias("year")).agg(
        sum_where(member_is("accident_stat", ACCIDENTS), value).alias("accidents"),
        sum_where(member_is("accident_stat", DEATHS), value).alias("deaths"),
        sum_where(member_is("accident_stat", INJURIES), value).alias("injuries"),
    )


def museum_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Museum visitors per municipality and fiscal year, all classes and ages."""
    df = _range(spark, data_dir, "museum_monthly", "fiscal_year", start, end)
    return df.groupBy("muni_code", "fiscal_year").agg(F.sum(parse_long("persons")).alias("visitors"))


def zoo_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Zoo visitors per municipality and fiscal year."""
    df = _range(spark, data_dir, "zoo_monthly", "fiscal_year", start, end)
    return df.groupBy("muni_code", "fiscal_year").agg(F.sum(parse_long("visitors")).alias("visitors"))


def venues_long(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Museum and zoo yearly visitors in long form, for fiscal years both report.

    Each venue is aggregated alone and the two yearly series are inner-joined,
    so neither side's rows multiply the other's.
    """
    museum = museum_by_year(spark, data_dir, start, end).withColumnRenamed("visitors", "museum")
    zoo = zoo_by_year(spark, data_dir, start, end).withColumnRenamed("visitors", "zoo")
    both = museum.join(zoo, ["muni_code", "fiscal_year"], "inner")
    return both.unpivot(["muni_code", "fiscal_year"], ["museum", "zoo"], "venue", "visitors")


def spend_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Household spending per municipality and calendar year over all categories."""
    df = _range(spark, data_dir, "spend_monthly", "cal_year", start, end)
    return df.groupBy("muni_code", F.col("cal_year").alias("year")).agg(F.sum(parse_long("spend_yen")).alias("yen"))


def top_spend_latest_year(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, k: int = 8
) -> DataFrame:
    """The ``k`` largest major spending categories of each municipality's newest year.

    Ties are broken by category name; categories with no readable value rank
    last.
    """
    df = _range(spark, data_dir, "spend_monthly", "cal_year", start, end)
    yearly = df.groupBy("muni_code", F.col("cal_year").alias("year"), strip_ws("major_item").alias("category")).agg(
        F.sum(parse_long("spend_yen")).alias("yen")
    )
    newest = yearly.groupBy("muni_code").agg(F.max("year").alias("year"))
    latest = yearly.join(newest, ["muni_code", "year"], "left_semi")
    w = Window.partitionBy("muni_code").orderBy(F.col("yen").desc_nulls_last(), F.col("category").asc())
    return (
        latest.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("muni_code", "rank", "year", "category", "yen")
    )


def waste_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Collected waste tonnage per municipality and fiscal year over all kinds."""
    df = _range(spark, data_dir, "waste_monthly", "fiscal_year", start, end).filter(member_is("waste_flow", COLLECTED))
    return df.groupBy("muni_code", "fiscal_year").agg(F.sum(parse_decimal("tonnes")).cast("double").alias("tonnes"))


def waste_top_kinds(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, k: int = 5
) -> DataFrame:
    """Collected waste per year for each municipality's ``k`` largest kinds over the range."""
    df = _range(spark, data_dir, "waste_monthly", "fiscal_year", start, end).filter(member_is("waste_flow", COLLECTED))
    yearly = df.groupBy("muni_code", "fiscal_year", strip_ws("kind").alias("kind")).agg(
        F.sum(parse_decimal("tonnes")).alias("tonnes")
    )
    totals = yearly.groupBy("muni_code", "kind").agg(F.sum("tonnes").alias("total"))
    w = Window.partitionBy("muni_code").orderBy(F.col("total").desc_nulls_last(), F.col("kind").asc())
    top = totals.withColumn("kind_rank", F.row_number().over(w)).filter(F.col("kind_rank") <= k).select("muni_code", "kind")
    return yearly.join(top, ["muni_code", "kind"], "left_semi").select(
        "muni_code", "fiscal_year", "kind", F.col("tonnes").cast("double").alias("tonnes")
    )


def job_ratio_monthly(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Job-openings ratio per municipality and month within a fiscal-year range.

    Repeated and revised figures of a month are averaged.
    """
    df = _range(spark, data_dir, "jobs_monthly", "fiscal_year", start, end).filter(member_is("kind", JOB_RATIO))
    return df.groupBy("muni_code", "fiscal_year", F.col("year_month").alias("month")).agg(
        F.avg(parse_decimal("ratio")).cast("double").alias("ratio")
    )


def job_ratio_recent(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    """The latest ``n`` monthly job-openings ratios of each municipality."""
    monthly = job_ratio_monthly(spark, data_dir, "0000", "9999")
    w = Window.partitionBy("muni_code").orderBy(F.col("month").desc(), F.col("fiscal_year").desc())
    return (
        monthly.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("muni_code", "rank", "fiscal_year", "month", "ratio")
    )


def placement_fill_rates(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Placement and fill rates side by side per municipality and month."""
    df = _range(spark, data_dir, "jobs_monthly", "fiscal_year", start, end).filter(member_is("kind", PLACEMENT_RATE, FILL_RATE))
    value = parse_decimal("ratio")
    return df.groupBy("muni_code", "fiscal_year", F.col("year_month").alias("month")).agg(
        F.avg(F.when(member_is("kind", PLACEMENT_RATE), value)).cast("double").alias("placement_rate"),
        F.avg(F.when(member_is("kind", FILL_RATE), value)).cast("double").alias("fill_rate"),
    )


def water_by_purpose(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Water volume per municipality, fiscal year and purpose."""
    df = _range(spark, data_dir, "water_yearly", "fiscal_year", start, end)
    return df.groupBy("muni_code", "fiscal_year", strip_ws("purpose").alias("purpose")).agg(
        F.sum(parse_long("volume_m3")).alias("volume_m3"),
        F.sum(parse_long("connections")).alias("connections"),
    )


def water_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Total water volume per municipality and fiscal year, all purposes."""
    df = _range(spark, data_dir, "water_yearly", "fiscal_year", start, end)
    return df.groupBy("muni_code", "fiscal_year").agg(F.sum(parse_long("volume_m3")).alias("volume_m3"))


def art_by_year(spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Art museum visitors per municipality and fiscal year."""
    df = _range(spark, data_dir, "art_monthly", "fiscal_year", start, end)
    return df.groupBy("muni_code", "fiscal_year").agg(F.sum(parse_long("visitors")).alias("visitors"))


# DuckDB statements of each job's result, over tables registered under their names,
# for the default range 2015-2021. Tests compare each job with its statement.
_L, _D, _M, _T = long_sql, decimal_sql, member_sql, trim_sql
_IN_RANGE = "BETWEEN '2015' AND '2021'"

POP_MEAN_BY_YEAR_SQL = f"""
SELECT muni_code, cal_year AS year, AVG({_L('persons')}) AS mean_population
FROM pop_monthly WHERE cal_year {_IN_RANGE} AND {_M('sex', TOTAL)}
GROUP BY 1, 2"""

POP_MEAN_BY_YEAR_SEX_SQL = f"""
SELECT muni_code, cal_year AS year, {_T('sex')} AS sex, AVG({_L('persons')}) AS mean_population
FROM pop_monthly WHERE cal_year {_IN_RANGE} AND {_M('sex', *SEX_PARTS)}
GROUP BY 1, 2, 3"""

BIRTHS_DEATHS_BY_YEAR_SQL = f"""
SELECT muni_code, cal_year AS year, {_T('kind')} AS kind, SUM({_L('persons')}) AS people
FROM vital_monthly WHERE cal_year {_IN_RANGE} AND {_M('sex', TOTAL)} AND {_M('kind', BIRTH, DEATH)}
GROUP BY 1, 2, 3"""

MOVES_BY_YEAR_SQL = f"""
SELECT muni_code, cal_year AS year, {_T('kind')} AS kind, SUM({_L('persons')}) AS people
FROM vital_monthly WHERE cal_year {_IN_RANGE} AND {_M('sex', TOTAL)} AND {_M('kind', MOVE_IN, MOVE_OUT)}
GROUP BY 1, 2, 3"""

TRAM_MONTHLY_AVERAGE_SQL = f"""
SELECT muni_code, fiscal_year, SUM({_L('riders')}) / 12.0 AS riders_per_month,
       SUM({_L('fare_revenue_yen')}) / 12.0 AS revenue_per_month
FROM tram_monthly WHERE fiscal_year {_IN_RANGE} AND {_M('ticket_type', TOTAL)}
GROUP BY 1, 2"""

TRAM_RIDERS_BY_TICKET_SQL = f"""
SELECT muni_code, fiscal_year, {_T('ticket_type')} AS ticket, SUM({_L('riders')}) AS riders
FROM tram_monthly WHERE fiscal_year {_IN_RANGE} AND {_M('ticket_type', PASS, NON_PASS)}
GROUP BY 1, 2, 3"""

AIRPORT_BY_YEAR_SQL = f"""
SELECT muni_code, fiscal_year, SUM({_L('persons')}) AS passengers
FROM airport_monthly WHERE fiscal_year {_IN_RANGE} GROUP BY 1, 2"""

FIRES_BY_YEAR_SQL = f"""
SELECT muni_code, cal_year AS year, SUM({_L('fire_count')}) AS fires, SUM({_L('damage_yen')}) AS damage
FROM fire_monthly WHERE cal_year {_IN_RANGE} GROUP BY 1, 2"""

FIRES_BY_KIND_SQL = f"""
SELECT muni_code, cal_year AS year, {_T('kind')} AS kind,
       SUM({_L('fire_count')}) AS fires, SUM({_L('damage_yen')}) AS damage
FROM fire_monthly WHERE cal_year {_IN_RANGE} AND {_M('kind', *FIRE_KINDS_SHOWN)}
GROUP BY 1, 2, 3"""

ACCIDENTS_BY_YEAR_SQL = f"""
SELECT muni_code, cal_year AS year,
  CASE WHEN BOOL_OR({_M('accident_stat', ACCIDENTS)})
       THEN SUM(CASE WHEN {_M('accident_stat', ACCIDENTS)} THEN {_L('stat_value')} END) ELSE 0 END AS accidents,
  CASE WHEN BOOL_OR({_M('accident_stat', DEATHS)})
       THEN SUM(CASE WHEN {_M('accident_stat', DEATHS)} THEN {_L('stat_value')} END) ELSE 0 END AS deaths,
  CASE WHEN BOOL_OR({_M('accident_stat', INJURIES)})
       THEN SUM(CASE WHEN {_M('accident_stat', INJURIES)} THEN {_L('stat_value')} END) ELSE 0 END AS injuries
FROM accidents_monthly WHERE cal_year {_IN_RANGE} GROUP BY 1, 2"""

MUSEUM_BY_YEAR_SQL = f"""
SELECT muni_code, fiscal_year, SUM({_L('persons')}) AS visitors
FROM museum_monthly WHERE fiscal_year {_IN_RANGE} GROUP BY 1, 2"""

ZOO_BY_YEAR_SQL = f"""
SELECT muni_code, fiscal_year, SUM({_L('visitors')}) AS visitors
FROM zoo_monthly WHERE fiscal_year {_IN_RANGE} GROUP BY 1, 2"""

VENUES_LONG_SQL = f"""
WITH m AS ({MUSEUM_BY_YEAR_SQL}), z AS ({ZOO_BY_YEAR_SQL})
SELECT m.muni_code, m.fiscal_year, 'museum' AS venue, m.visitors FROM m JOIN z USING (muni_code, fiscal_year)
UNION ALL
SELECT z.muni_code, z.fiscal_year, 'zoo' AS venue, z.visitors FROM m JOIN z USING (muni_code, fiscal_year)"""

SPEND_BY_YEAR_SQL = f"""
SELECT muni_code, cal_year AS year, SUM({_L('spend_yen')}) AS yen
FROM spend_monthly WHERE cal_year {_IN_RANGE} GROUP BY 1, 2"""

TOP_SPEND_LATEST_YEAR_SQL = f"""
WITH y AS (
  SELECT muni_code, cal_year AS year, {_T('major_item')} AS category, SUM({_L('spend_yen')}) AS yen
  FROM spend_monthly WHERE cal_year {_IN_RANGE} GROUP BY 1, 2, 3),
newest AS (SELECT muni_code, MAX(year) AS year FROM y GROUP BY 1),
r AS (
  SELECT y.*, CAST(ROW_NUMBER() OVER (PARTITION BY y.muni_code ORDER BY yen DESC NULLS LAST, category) AS INTEGER) AS rank
  FROM y JOIN newest USING (muni_code, year))
SELECT muni_code, rank, year, category, yen FROM r WHERE rank <= 8"""

WASTE_BY_YEAR_SQL = f"""
SELECT muni_code, fiscal_year, CAST(SUM({_D('tonnes')}) AS DOUBLE) AS tonnes
FROM waste_monthly WHERE fiscal_year {_IN_RANGE} AND {_M('waste_flow', COLLECTED)}
GROUP BY 1, 2"""

WASTE_TOP_KINDS_SQL = f"""
WITH y AS (
  SELECT muni_code, fiscal_year, {_T('kind')} AS kind, SUM({_D('tonnes')}) AS tonnes
  FROM waste_monthly WHERE fiscal_year {_IN_RANGE} AND {_M('waste_flow', COLLECTED)}
  GROUP BY 1, 2, 3),
t AS (SELECT muni_code, kind, SUM(tonnes) AS total FROM y GROUP BY 1, 2),
top AS (
  SELECT muni_code, kind FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY total DESC NULLS LAST, kind) AS r FROM t)
  WHERE r <= 5)
SELECT y.muni_code, y.fiscal_year, y.kind, CAST(y.tonnes AS DOUBLE) AS tonnes
FROM y JOIN top USING (muni_code, kind)"""

FIRES_ROLLUP_SQL = f"""
SELECT * FROM (
  SELECT muni_code, cal_year AS year, {_T('kind')} AS kind,
         SUM({_L('fire_count')}) AS fires, SUM({_L('damage_yen')}) AS damage
  FROM fire_monthly WHERE cal_year {_IN_RANGE}
  GROUP BY ROLLUP (muni_code, cal_year, {_T('kind')}))
WHERE muni_code IS NOT NULL AND year IS NOT NULL"""

JOB_RATIO_MONTHLY_SQL = f"""
SELECT muni_code, fiscal_year, year_month AS month, CAST(AVG({_D('ratio')}) AS DOUBLE) AS ratio
FROM jobs_monthly WHERE fiscal_year {_IN_RANGE} AND {_M('kind', JOB_RATIO)} GROUP BY ALL"""

JOB_RATIO_RECENT_SQL = f"""
WITH m AS (SELECT muni_code, fiscal_year, year_month AS month, CAST(AVG({_D('ratio')}) AS DOUBLE) AS ratio
  FROM jobs_monthly WHERE {_M('kind', JOB_RATIO)} GROUP BY ALL)
SELECT muni_code, CAST(ROW_NUMBER() OVER (PARTITION BY muni_code ORDER BY month DESC, fiscal_year DESC) AS INTEGER) AS rank,
       fiscal_year, month, ratio
FROM m QUALIFY rank <= 24"""

PLACEMENT_FILL_RATES_SQL = f"""
SELECT muni_code, fiscal_year, year_month AS month,
       CAST(AVG({_D('ratio')}) FILTER ({_M('kind', PLACEMENT_RATE)}) AS DOUBLE) AS placement_rate,
       CAST(AVG({_D('ratio')}) FILTER ({_M('kind', FILL_RATE)}) AS DOUBLE) AS fill_rate
FROM jobs_monthly WHERE fiscal_year {_IN_RANGE} AND {_M('kind', PLACEMENT_RATE, FILL_RATE)} GROUP BY ALL"""

WATER_BY_PURPOSE_SQL = f"""
SELECT muni_code, fiscal_year, {_T('purpose')} AS purpose, SUM({_L('volume_m3')}) AS volume_m3,
       SUM({_L('connections')}) AS connections
FROM water_yearly WHERE fiscal_year {_IN_RANGE} GROUP BY ALL"""

WATER_BY_YEAR_SQL = f"""
SELECT muni_code, fiscal_year, SUM({_L('volume_m3')}) AS volume_m3
FROM water_yearly WHERE fiscal_year {_IN_RANGE} GROUP BY ALL"""

ART_BY_YEAR_SQL = f"""
SELECT muni_code, fiscal_year, SUM({_L('visitors')}) AS visitors
FROM art_monthly WHERE fiscal_year {_IN_RANGE} GROUP BY ALL"""
