"""A semantic model of the statistical tables and the queries it drives.

The model names each table's dimensions (period keys and category members),
its facts (typed readings of text measures, each with a default aggregation)
and its metrics (named aggregates), with synonyms that questions use for them.
It also declares primary keys and one relationship, which the checks below
turn into row-level reports. The model is plain data: every query is built
from it with DataFrame expressions, with no SQL text in between.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.sql_text import (
    NUMBER_PATTERN_SQL,
    decimal_sql,
    long_sql,
    member_sql,
    number_text_sql,
    trim_sql,
)
from civicstat.functions.text import classify_measure, parse_decimal, parse_long, strip_ws
from civicstat.sources.tables import load


@dataclass(frozen=True)
class Dimension:
    name: str
    column: str
    trimmed: bool = False
    synonyms: tuple[str, ...] = ()
    total_member: str | None = None
    parts: tuple[str, ...] = ()
    description: str = ""

    def expr(self) -> Column:
        col = strip_ws(self.column) if self.trimmed else F.col(self.column)
        return col.alias(self.name, metadata={"comment": self.description}) if self.description else col.alias(self.name)


@dataclass(frozen=True)
class Fact:
    name: str
    column: str
    whole: bool = True
    default_agg: str | None = "sum"  # None where values of different members have different units
    synonyms: tuple[str, ...] = ()
    description: str = ""

    def value(self) -> Column:
        return parse_long(self.column) if self.whole else parse_decimal(self.column)

    def expr(self) -> Column:
        v = self.value()
        typed = v if self.whole else v.cast("double")
        return typed.alias(self.name, metadata={"comment": self.description}) if self.description else typed.alias(self.name)


@dataclass(frozen=True)
class Metric:
    """A named aggregate of a fact, optionally over one dimension's members only.

    ``members`` is (dimension name, values): a metric such as total
    population reads only the stored total member, so it never adds a total
    to its own parts.
    """

    name: str
    fact: str
    agg: str = "sum"
    synonyms: tuple[str, ...] = ()
    members: tuple[str, tuple[str, ...]] | None = None


@dataclass(frozen=True)
class LogicalTable:
    name: str
    table: str
    dimensions: tuple[Dimension, ...]
    facts: tuple[Fact, ...]
    metrics: tuple[Metric, ...] = ()
    primary_key: tuple[str, ...] = ()

    def dimension(self, name: str) -> Dimension:
        return next(d for d in self.dimensions if d.name == name)

    def fact(self, name: str) -> Fact:
        return next(f for f in self.facts if f.name == name)

    def metric(self, name: str) -> Metric:
        return next(m for m in self.metrics if m.name == name)


@dataclass(frozen=True)
class Relationship:
    name: str
    from_table: str
    from_columns: tuple[str, ...]
    to_table: str
    to_columns: tuple[str, ...]


@dataclass(frozen=True)
class SemanticModel:
    tables: dict[str, LogicalTable]
    relationships: tuple[Relationship, ...] = field(default_factory=tuple)


def _period(year_col: str, year_syn: tuple[str, ...]) -> tuple[Dimension, ...]:
    return (
        Dimension("muni_code", "muni_code", synonyms=("全国地方公共団体コード", "municipality code")),
        Dimension("muni_name", "muni_name", synonyms=("地方公共団体名", "municipality")),
        Dimension(year_col, year_col, synonyms=year_syn),
        Dimension("month", "year_month", synonyms=("月次", "month", "monthly")),
    )


MONTH_KEY = ("muni_code", "fiscal_year", "year_month")
CAL_YEAR = ("年次", "calendar year")
FISCAL_YEAR = ("年度", "fiscal year")

# The statistical tables as the model describes them. Synonyms are the published
# column headers and member names, and English words for the same things.
MODEL = SemanticModel(
    tables={
        "pop": LogicalTable(
            "pop", "pop_monthly",
            _period("cal_year", CAL_YEAR) + (
                Dimension("sex", "sex", True, ("性別", "men and women"), "総数", ("男", "女")),
            ),
            (Fact("population", "persons", default_agg="avg", synonyms=("人口", "residents", "inhabitants")),),
            (Metric("total_population", "population", synonyms=("all residents",), members=("sex", ("総数",))),),
        ),
        "vital": LogicalTable(
            "vital", "vital_monthly",
            _period("cal_year", CAL_YEAR) + (
                Dimension("kind", "kind", True, ("種別", "kind of event")),
                Dimension("sex", "sex", True, ("性別",), "総数", ("男", "女")),
            ),
            (Fact("people", "persons", synonyms=("出生", "死亡", "転入", "転出", "婚姻", "離婚", "births", "deaths")),),
        ),
        "tram": LogicalTable(
            "tram", "tram_monthly",
            _period("fiscal_year", FISCAL_YEAR) + (
                Dimension("ticket", "ticket_type", True, ("定期", "定期外", "season ticket"), "総数", ("定期", "定期外"),
                          description="Ticket type: 総数 is the stored total of 定期 (season) and 定期外 (other)"),
            ),
            (
                Fact("riders", "riders", synonyms=("乗車人数", "tram passengers"),
                     description="Tram riders (persons); sum the total member, never total and parts together"),
                Fact("revenue", "fare_revenue_yen", synonyms=("乗車料収入", "fares"),
                     description="Fare revenue (yen)"),
            ),
            (
                Metric("tram_ridership_total", "riders", synonyms=("all tram passengers",), members=("ticket", ("総数",))),
                Metric("tram_revenue_total", "revenue", synonyms=("all fares",), members=("ticket", ("総数",))),
            ),
        ),
        "airport": LogicalTable(
            "airport", "airport_monthly",
            _period("fiscal_year", FISCAL_YEAR) + (
                Dimension("direction", "board_alight", True, ("乗客", "降客", "boarding")),
            ),
            (Fact("passengers", "persons", synonyms=("空港の人数", "air passengers")),),
        ),
        "waste": LogicalTable(
            "waste", "waste_monthly",
            _period("fiscal_year", FISCAL_YEAR) + (
                Dimension("flow", "waste_flow", True, ("収集および搬入量", "処理量")),
                Dimension("kind", "kind", True, ("種別", "kind of waste")),
            ),
            (Fact("tonnes", "tonnes", whole=False, synonyms=("ごみの数量", "garbage", "waste")),),
        ),
        "fire": LogicalTable(
            "fire", "fire_monthly",
            _period("cal_year", CAL_YEAR) + (Dimension("kind", "kind", True, ("種別", "kind of fire")),),
            (
                Fact("fires", "fire_count", synonyms=("件数", "火事の件数")),
                Fact("damage", "damage_yen", synonyms=("損害額", "fire damage")),
                Fact("burnt_area", "burnt_area", whole=False, default_agg=None, synonyms=("焼損面積", "area burnt")),
            ),
            (
                Metric("fire_incidents_total", "fires", synonyms=("number of fires",)),
                Metric("fire_damage_yen", "damage", synonyms=("cost of fires",)),
            ),
        ),
        "accidents": LogicalTable(
            "accidents", "accidents_monthly",
            _period("cal_year", CAL_YEAR) + (
                Dimension("precinct", "precinct", True, ("管轄", "police station")),
                Dimension("statistic", "accident_stat", True, ("死者", "傷者", "killed", "injured")),
            ),
            (Fact("value", "stat_value", synonyms=("件数", "事故の件数", "road accidents")),),
        ),
        "museum": LogicalTable(
            "museum", "museum_monthly",
            _period("fiscal_year", FISCAL_YEAR) + (
                Dimension("exhibit_class", "exhibit_class", True, ("分類", "kind of exhibition")),
                Dimension("visitor_age", "visitor_age", True, ("大人", "小中学生", "adults", "pupils")),
            ),
            (Fact("visitors", "persons", synonyms=("博物館の人数", "museum visitors")),),
            (Metric("museum_visitors_total", "visitors", synonyms=("all museum visitors",)),),
            primary_key=("muni_code", "fiscal_year", "year_month", "exhibit_class", "visitor_age"),
        ),
        "zoo": LogicalTable(
            "zoo", "zoo_monthly",
            _period("fiscal_year", FISCAL_YEAR),
            (
                Fact("open_days", "open_days", synonyms=("開園日数", "days open")),
                Fact("visitors", "visitors", synonyms=("入園者総数", "zoo visitors")),
                Fact("daily_average", "visitors_per_day", whole=False, default_agg="avg",
                     synonyms=("1日平均入園者", "visitors per day")),
            ),
            (
                Metric("visitors", "visitors", synonyms=("all zoo visitors",)),
                Metric("open_days", "open_days", synonyms=("all days open",)),
            ),
            primary_key=("muni_code", "fiscal_year", "year_month"),
        ),
        "spend": LogicalTable(
            "spend", "spend_monthly",
            _period("cal_year", CAL_YEAR) + (
                Dimension("major_item", "major_item", True, ("大項目", "spending category")),
                Dimension("minor_item", "minor_item", True, ("中項目", "spending item")),
            ),
            (Fact("yen", "spend_yen", synonyms=("支出", "household spending")),),
        ),
        "tram_ops": LogicalTable(
            "tram_ops", "tram_ops_monthly",
            _period("fiscal_year", FISCAL_YEAR),
            (
                Fact("distance", "distance_1000km", whole=False, synonyms=("運転キロ数", "tram distance"),
                     description="Distance run (thousand km)"),
                Fact("route_length", "route_km", whole=False, default_agg="avg", synonyms=("営業路線", "route length")),
                Fact("cars", "cars_owned", default_agg="avg", synonyms=("在籍車両数", "tram cars")),
            ),
            (Metric("tram_distance_total", "distance", synonyms=("distance run",)),),
        ),
        "jobs": LogicalTable(
            "jobs", "jobs_monthly",
            _period("fiscal_year", FISCAL_YEAR) + (
                Dimension("indicator", "kind", True, ("有効求人倍率", "就職率", "充足率", "job market")),
            ),
            (Fact("ratio", "ratio", whole=False, default_agg="avg", synonyms=("比率", "job openings ratio")),),
        ),
        "water": LogicalTable(
            "water", "water_yearly",
            _period("fiscal_year", FISCAL_YEAR)[:-1] + (Dimension("purpose", "purpose", True, ("用途", "use of water")),),
            (
                Fact("connections", "connections", synonyms=("延戸(件)数", "water connections")),
                Fact("volume", "volume_m3", synonyms=("水量", "water volume")),
            ),
            (Metric("water_volume_total", "volume", synonyms=("all water",)),),
        ),
        "art": LogicalTable(
            "art", "art_monthly",
            _period("fiscal_year", FISCAL_YEAR),
            (Fact("visitors", "visitors", synonyms=("入館者総数", "art museum visitors")),),
        ),
    },
    relationships=(
        Relationship("museum_to_zoo", "museum", MONTH_KEY, "zoo", MONTH_KEY),
        # Every monthly table knows the population of its months; this links any two of them.
        *[
            Relationship(f"{name}_to_pop", name, ("muni_code", "year_month"), "pop", ("muni_code", "year_month"))
            for name in (
                "vital", "tram", "tram_ops", "airport", "waste", "fire", "accidents", "museum", "zoo", "art", "spend", "jobs"
            )
        ],
        *[
            Relationship(f"water_to_{name}", "water", ("muni_code", "fiscal_year"), name, ("muni_code", "fiscal_year"))
            for name in ("tram", "tram_ops", "airport", "waste", "museum", "zoo", "art", "jobs")
        ],
    ),
)

# The tables whose measure cells are audited.
AUDITED = ("pop", "vital", "tram", "airport", "waste", "fire", "accidents", "museum", "zoo", "spend")


def _agg(fn: str, value: Column) -> Column:
    if fn == "sum":
        return F.sum(value)
    if fn == "avg":
        return F.avg(value)
    if fn == "max":
        return F.max(value)
    if fn == "min":
        return F.min(value)
    raise ValueError(f"unknown aggregation {fn!r}")


def logical_table(spark: SparkSession, data_dir: str, model: SemanticModel, name: str) -> DataFrame:
    """One row per raw row, shown as the model's named dimensions and typed facts."""
    lt = model.tables[name]
    df = load(spark, data_dir, lt.table)
    return df.select(*[d.expr() for d in lt.dimensions], *[f.expr() for f in lt.facts])


def metric_query(
    spark: SparkSession,
    data_dir: str,
    model: SemanticModel,
    name: str,
    dimensions: list[str],
    metrics: list[str] = (),
    facts: list[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Named metrics, and facts under their default aggregation, at any grain."""
    lt = model.tables[name]
    df = load(spark, data_dir, lt.table)
    if where is not None:
        df = df.filter(where)
    aggs = []
    for m in metrics:
        metric = lt.metric(m)
        value = lt.fact(metric.fact).value()
        if metric.members is not None:
            dim, values = metric.members
            value = F.when(strip_ws(lt.dimension(dim).column).isin(list(values)), value)
        aggs.append(_agg(metric.agg, value).alias(metric.name))
    for f in facts:
        fact = lt.fact(f)
        agg = _agg(fact.default_agg, fact.value())
        aggs.append((agg if fact.whole and fact.default_agg == "sum" else agg.cast("double")).alias(fact.name))
    return df.groupBy(*[lt.dimension(d).expr() for d in dimensions]).agg(*aggs)


def related_query(
    spark: SparkSession,
    data_dir: str,
    model: SemanticModel,
    left: tuple[str, list[str]],
    right: tuple[str, list[str]],
    dimensions: list[str],
    how: str = "left",
) -> DataFrame:
    """Facts of two related tables at one grain, each aggregated alone, then joined.

    ``left`` and ``right`` are (table, facts); output fact columns are named
    ``<table>_<fact>``. Aggregating before the join keeps either side's rows
    from multiplying the other's sums.
    """
    sides = []
    for table, facts in (left, right):
        agg = metric_query(spark, data_dir, model, table, dimensions, facts=facts)
        sides.append(agg.select(*dimensions, *[F.col(f).alias(f"{table}_{f}") for f in facts]))
    return sides[0].join(sides[1], dimensions, how)


def join_keys(model: SemanticModel, start: str, end: str) -> dict[str, str]:
    """The columns of table ``end`` that those of ``start`` equal, over the shortest chain of relationships.

    Relationships hold in both directions. Tables between the two only hand
    the columns on; a chain that loses one of them is none.
    """
    links: dict[str, list[tuple[str, dict[str, str]]]] = {}
    for r in model.relationships:
        links.setdefault(r.from_table, []).append((r.to_table, dict(zip(r.from_columns, r.to_columns))))
        links.setdefault(r.to_table, []).append((r.from_table, dict(zip(r.to_columns, r.from_columns))))
    reached = [(other, keys) for other, keys in links.get(start, ())]
    seen = set()
    for table, keys in reached:  # grows while it is read, nearest tables first
        if table == end:
            return keys
        for other, step in links.get(table, ()):
            if other != start and set(keys.values()) <= set(step) and (other, *sorted(keys)) not in seen:
                seen.add((other, *sorted(keys)))
                reached.append((other, {own: step[theirs] for own, theirs in keys.items()}))
    raise ValueError(f"no declared relationship leads from {start} to {end}")


def query_across(
    spark: SparkSession,
    data_dir: str,
    model: SemanticModel,
    facts: Mapping[str, Sequence[str]],
    dimensions: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Facts of several tables side by side, joined as the model relates the tables.

    ``facts`` names the facts wanted of each table; the dimensions are the
    first table's. The result has the dimensions and a column
    ``<table>_<fact>`` for each fact, under its default aggregation over the
    periods that all tables have (with ``how="left"``, that the first has).

    Each table is reduced to one row per key before it is joined, so no row
    can repeat another table's values. A dimension that splits such a row,
    like a category of the first table, is refused.
    """
    first, *others = facts
    base = model.tables[first]
    keys = {name: join_keys(model, first, name) for name in others}
    grain = sorted(set().union(*keys.values())) if others else [base.dimension(d).column for d in dimensions]
    fixed = {*grain, "muni_code", *(("cal_year", "fiscal_year") if "year_month" in grain else ())}
    for name in dimensions:
        if base.dimension(name).column not in fixed:
            raise ValueError(f"{name} splits the rows that {first} shares with {', '.join(others)}")

    def reduced(name: str, columns: Sequence[str], *more: Column) -> DataFrame:
        table = model.tables[name]
        sums = [
            agg
            for f in facts[name]
            for agg in (F.sum(table.fact(f).value()).alias(f"{name}_{f}"), F.count(table.fact(f).value()).alias(f"{name}_{f}_n"))
        ]
        return load(spark, data_dir, table.table).groupBy(*columns).agg(*more, *sums)

    shown = [F.max(base.dimension(d).column).alias(f"{d}_shown") for d in dimensions]
    joined = reduced(first, grain, *shown)
    for name in others:
        side = reduced(name, list(keys[name].values()))
        side = side.select(*[F.col(theirs).alias(own) for own, theirs in keys[name].items()], *side.columns[len(keys[name]):])
        joined = joined.join(side, list(keys[name]), how)
    totals = []
    for name, wanted in facts.items():
        for f in wanted:
            fact, total = model.tables[name].fact(f), F.sum(f"{name}_{f}")
            if fact.default_agg == "avg":
                total = total.cast("double") / F.nullif(F.sum(f"{name}_{f}_n"), F.lit(0))
            elif fact.default_agg != "sum":
                raise ValueError(f"{f} has no default aggregation")
            totals.append((total if fact.whole else total.cast("double")).alias(f"{name}_{f}"))
    return joined.groupBy(*[F.col(f"{d}_shown").alias(d) for d in dimensions]).agg(*totals)


def logical_tram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed view of the tram table: dimensions and integer facts for every raw row."""
    return logical_table(spark, data_dir, MODEL, "tram")


def zoo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zoo visitors and open days (summed metrics) and mean daily visitors per fiscal year."""
    return metric_query(
        spark, data_dir, MODEL, "zoo", ["muni_code", "fiscal_year"],
        metrics=["visitors", "open_days"], facts=["daily_average"],
    )


def measure_cast_audit(spark: SparkSession, data_dir: str, model: SemanticModel = MODEL) -> DataFrame:
    """How each measure column of the statistical tables reads.

    Every fact column is classified cell by cell as clean, cleaned, missing
    or invalid; counts are per table and column, and add up to the row count.
    """
    parts = []
    for lt in (model.tables[name] for name in AUDITED):
        columns = sorted({f.column for f in lt.facts})
        df = load(spark, data_dir, lt.table).select(*columns)
        long = df.unpivot([], columns, "column_name", "cell").select(
            F.lit(lt.table).alias("table_name"), "column_name", classify_measure("cell").alias("state")
        )
        parts.append(long)
    cells = reduce(DataFrame.unionByName, parts)
    return cells.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("state") == "clean").alias("clean"),
        F.count_if(F.col("state") == "cleaned").alias("cleaned"),
        F.count_if(F.col("state") == "missing").alias("missing"),
        F.count_if(F.col("state") == "invalid").alias("invalid"),
    )


def key_violations(spark: SparkSession, data_dir: str, model: SemanticModel = MODEL) -> DataFrame:
    """Key values of tables with a declared primary key that occur in more than one row.

    ``distinct_rows`` of 1 means the repeats are exact copies; more means
    conflicting revisions of one key.
    """
    parts = []
    for lt in model.tables.values():
        if not lt.primary_key:
            continue
        df = load(spark, data_dir, lt.table)
        grouped = df.groupBy(*lt.primary_key).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*[F.col(c) for c in df.columns]).alias("distinct_rows"),
        )
        parts.append(
            grouped.filter(F.col("rows") > 1).select(
                F.lit(lt.table).alias("table_name"),
                F.array(*[F.col(c) for c in lt.primary_key]).alias("key"),
                "rows",
                "distinct_rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_periods(spark: SparkSession, data_dir: str, model: SemanticModel = MODEL) -> DataFrame:
    """Museum months whose declared reference to the zoo's monthly row finds no zoo row."""
    rel = next(r for r in model.relationships if r.name == "museum_to_zoo")
    src = load(spark, data_dir, model.tables[rel.from_table].table)
    dst = load(spark, data_dir, model.tables[rel.to_table].table)
    triples = src.groupBy(*rel.from_columns).agg(F.count(F.lit(1)).alias("museum_rows"))
    cond = [triples[a] == dst[b] for a, b in zip(rel.from_columns, rel.to_columns)]
    orphans = triples.join(dst.select(*rel.to_columns), cond, "left_anti")
    return orphans.select("muni_code", "fiscal_year", F.col("year_month").alias("month"), "museum_rows")


# Groups whose stored total must equal the sum of its parts:
# (table, measure column, total member column, extra grouping column, kinds).
TOTAL_CHECKS = (
    ("pop_monthly", "persons", "sex", ("総数", ("男", "女")), None, ()),
    ("tram_monthly", "riders", "ticket_type", ("総数", ("定期", "定期外")), None, ()),
    ("vital_monthly", "persons", "sex", ("総数", ("男", "女")), "kind", ("出生", "死亡", "転入", "転出")),
)


def total_member_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months where a stored total member differs from the sum of its parts.

    A total with no readable value against readable parts (or the reverse)
    counts as a difference.
    """
    parts_out = []
    for table, measure, member_col, (total, members), kind_col, kinds in TOTAL_CHECKS:
        df = load(spark, data_dir, table)
        member = strip_ws(member_col)
        df = df.filter(member.isin(total, *members))
        kind = F.lit("")
        if kind_col:
            df = df.filter(strip_ws(kind_col).isin(*kinds))
            kind = strip_ws(kind_col)
        value = parse_long(measure)
        grouped = df.groupBy("muni_code", F.col("year_month").alias("month"), kind.alias("kind")).agg(
            F.sum(F.when(member == total, value)).alias("total"),
            F.sum(F.when(member.isin(*members), value)).alias("parts"),
        )
        parts_out.append(
            grouped.filter(~F.col("total").eqNullSafe(F.col("parts"))).select(
                F.lit(table).alias("table_name"), "muni_code", "month", "kind", "total", "parts"
            )
        )
    return reduce(DataFrame.unionByName, parts_out)


# DuckDB statements of each job's result, over tables registered under their names.
_L, _D, _M, _T = long_sql, decimal_sql, member_sql, trim_sql

LOGICAL_TRAM_SQL = f"""
SELECT muni_code, muni_name, fiscal_year, year_month AS month, {_T('ticket_type')} AS ticket,
       {_L('riders')} AS riders, {_L('fare_revenue_yen')} AS revenue
FROM tram_monthly"""

ZOO_METRICS_SQL = f"""
SELECT muni_code, fiscal_year, SUM({_L('visitors')}) AS visitors, SUM({_L('open_days')}) AS open_days,
       CAST(AVG({_D('visitors_per_day')}) AS DOUBLE) AS daily_average
FROM zoo_monthly GROUP BY 1, 2"""


def _audit_sql(table: str, column: str) -> str:
    num = NUMBER_PATTERN_SQL
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS cells,
  COUNT(*) FILTER (WHERE regexp_full_match({column}, '{num}')) AS clean,
  COUNT(*) FILTER (WHERE NOT regexp_full_match({column}, '{num}')
                   AND regexp_full_match({number_text_sql(column)}, '{num}')) AS cleaned,
  COUNT(*) FILTER (WHERE NOT regexp_full_match({number_text_sql(column)}, '{num}')
                   AND {_T(column)} IN ('', '-')) AS missing,
  COUNT(*) FILTER (WHERE NOT regexp_full_match({number_text_sql(column)}, '{num}')
                   AND {_T(column)} NOT IN ('', '-')) AS invalid
FROM {table}"""


MEASURE_CAST_AUDIT_SQL = "\nUNION ALL".join(
    _audit_sql(MODEL.tables[name].table, c) for name in AUDITED for c in sorted({f.column for f in MODEL.tables[name].facts})
)

KEY_VIOLATIONS_SQL = """
SELECT 'museum_monthly' AS table_name, [muni_code, fiscal_year, year_month, exhibit_class, visitor_age] AS key,
       COUNT(*) AS rows, COUNT(DISTINCT (muni_code, muni_name, fiscal_year, year_month, exhibit_class, visitor_age, persons)) AS distinct_rows
FROM museum_monthly GROUP BY muni_code, fiscal_year, year_month, exhibit_class, visitor_age HAVING COUNT(*) > 1
UNION ALL
SELECT 'zoo_monthly', [muni_code, fiscal_year, year_month], COUNT(*),
       COUNT(DISTINCT (muni_code, muni_name, fiscal_year, year_month, open_days, visitors, visitors_per_day))
FROM zoo_monthly GROUP BY muni_code, fiscal_year, year_month HAVING COUNT(*) > 1"""

ORPHAN_PERIODS_SQL = """
SELECT m.muni_code, m.fiscal_year, m.year_month AS month, COUNT(*) AS museum_rows
FROM museum_monthly m
WHERE NOT EXISTS (SELECT 1 FROM zoo_monthly z WHERE z.muni_code = m.muni_code
                  AND z.fiscal_year = m.fiscal_year AND z.year_month = m.year_month)
GROUP BY 1, 2, 3"""


def _total_sql(table: str, measure: str, member_col: str, total: str, members: tuple[str, ...],
               kind_col: str | None, kinds: tuple[str, ...]) -> str:
    kind = _T(kind_col) if kind_col else "''"
    kind_filter = f"AND {_M(kind_col, *kinds)}" if kind_col else ""
    return f"""
SELECT '{table}' AS table_name, muni_code, month, kind, total, parts FROM (
  SELECT muni_code, year_month AS month, {kind} AS kind,
         SUM(CASE WHEN {_T(member_col)} = '{total}' THEN {_L(measure)} END) AS total,
         SUM(CASE WHEN {_M(member_col, *members)} THEN {_L(measure)} END) AS parts
  FROM {table} WHERE {_M(member_col, total, *members)} {kind_filter}
  GROUP BY 1, 2, 3)
WHERE total IS DISTINCT FROM parts"""


TOTAL_MEMBER_CHECK_SQL = "\nUNION ALL".join(
    _total_sql(t, m, c, total, members, k, kinds) for t, m, c, (total, members), k, kinds in TOTAL_CHECKS
)
