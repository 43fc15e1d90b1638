"""Profile the columns of many tables and publish the tables with what was found.

Every column's counts, frequent values and quantiles come from sketches that
tasks fill on their own and merge afterwards. A table is read once for all its
columns, and neither its number of rows nor of different values matters to the
memory that a profile takes.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.text import parse_decimal, strip_ws
from civicstat.plans.semantic import MODEL
from civicstat.session import work_dir
from civicstat.sources.catalog import column_comments, publish_table
from civicstat.sources.tables import load

FREQUENT = 0.045  # share of a column's values from which one counts as frequent
TRACKED = 20_000  # values the sketch follows; its counts are off by less than a thousandth of the rows
QUANTILE_ACCURACY = 10_000  # ranks are off by at most one in so many
DISTINCT_ERROR = 0.02  # relative standard deviation of the count of different values

PROFILE = ("rows", "missing", "distinct_values", "frequent", "median", "p95")


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of text: column_name and the columns of PROFILE.

    Empty cells and '-' are missing. Quantiles are those of the values that
    read as numbers, null if none does. ``frequent`` is sorted, most frequent
    value first.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(strip_ws(F.col(f"`{c}`")), F.lit("")).alias("cell")) for c in df.columns])).alias("c"))
    value = F.when(~F.col("c.cell").isin("", "-"), F.col("c.cell"))
    values = cells.select("c.column_name", value.alias("value"), parse_decimal(value).cast("double").alias("number"))
    found = values.groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count("value").alias("known"),
        F.approx_count_distinct("value", DISTINCT_ERROR).alias("distinct_values"),
        F.expr(f"approx_top_k(value, {int(1 / FREQUENT) + 1}, {TRACKED}) FILTER (WHERE value IS NOT NULL)").alias("top"),
        F.percentile_approx("number", [0.5, 0.95], QUANTILE_ACCURACY).alias("quantiles"),
    )
    top = F.filter("top", lambda t: t["count"] >= F.lit(FREQUENT) * F.col("known"))
    return found.select(
        "column_name",
        "rows",
        (F.col("rows") - F.col("known")).alias("missing"),
        "distinct_values",
        F.coalesce(F.transform(top, lambda t: t["item"]), F.array().cast("array<string>")).alias("frequent"),
        F.get("quantiles", F.lit(0)).alias("median"),
        F.get("quantiles", F.lit(1)).alias("p95"),
    )


def describe(profile: Mapping) -> str:
    """A sentence or two on a column, from its profile."""
    known = profile["rows"] - profile["missing"]
    if not known:
        return "No values"
    text = f"About {profile['distinct_values']} different values"
    if profile["frequent"]:
        text += f", most often {', '.join(profile['frequent'][:3])}"
    if profile["median"] is not None:
        text += f"; median {profile['median']}, 95% are at most {profile['p95']}"
    return text + (f"; {profile['missing']} of {profile['rows']} cells are empty" if profile["missing"] else "")


def publish_described(spark: SparkSession, tables: Mapping[str, DataFrame], database: str, folder: str) -> DataFrame:
    """Profile the tables and publish them in ``database``, their columns' comments drawn from their data.

    Returns table_name, column_name, the columns of PROFILE and the
    description, as the catalog gives it back.
    """
    profiles = reduce(DataFrame.union, [profile_columns(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()])
    path = os.path.join(folder, "profiles")
    profiles.write.parquet(path)
    stored = spark.read.parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    comments: dict[str, dict[str, str]] = {name: {} for name in tables}
    for row in stored.collect():  # one row per column
        comments[row["table_name"]][row["column_name"]] = describe(row.asDict())
    described = []
    for name, df in tables.items():
        publish_table(df, f"{database}.{name}", os.path.join(folder, name), comments[name])
        described += [(name, c, text) for c, text in column_comments(spark.table(f"`{database}`.`{name}`")).items()]
    texts = spark.createDataFrame(described, "table_name string, column_name string, description string")
    return stored.join(texts, ["table_name", "column_name"], "left").select("table_name", "column_name", *PROFILE, "description")


def describe_columns(spark: SparkSession, data_dir: str, database: str = "municipal_statistics") -> DataFrame:
    """Profile every column of the statistical tables and publish them with descriptions."""
    tables = {t.table: load(spark, data_dir, t.table) for t in MODEL.tables.values()}
    return publish_described(spark, tables, database, work_dir(spark, "described"))
