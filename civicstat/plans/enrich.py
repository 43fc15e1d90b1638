"""Catalog enrichment: fill in table and column descriptions for loaded tables.

Metadata is handled as tables, and every object is enriched in one job:

1. ``describe_objects``: a snapshot of table and column metadata, columns in
   ordinal order, with their current comments;
2. ``needs_work``: the tables to process (all when overwriting, else those
   with a blank table comment or any blank column comment);
3. ``generate``: a description of each selected table and column from its
   metadata and a profile of its data, computed by Spark;
4. ``translate``: descriptions translated once per distinct text;
5. ``merge``: new comments where overwriting or where the old one is blank;
   generated columns that do not exist become warnings, and a failure of one
   table does not stop the others;
6. ``summary``: totals, updates from successful tables, errors and warnings.

The generator and translator are plug-ins. The defaults are deterministic:
the generator fills English templates from the profile, and the translator
renders those templates in Japanese. A model-backed plug-in receives the same
inputs as a pandas batch on the executors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from civicstat.functions.text import is_blank, strip_ws
from civicstat.session import work_dir
from civicstat.sources.tables import load, materialize

STATISTICAL_TABLES = (
    "pop_monthly", "vital_monthly", "tram_monthly", "airport_monthly", "waste_monthly",
    "fire_monthly", "accidents_monthly", "museum_monthly", "zoo_monthly", "spend_monthly",
)

OBJECT_SCHEMA = "table_name string, column_name string, ordinal_position int, table_comment string, column_comment string"

GENERATED = StructType([
    StructField("TABLE", ArrayType(StructType([StructField("description", StringType())]))),
    StructField("COLUMNS", ArrayType(StructType([
        StructField("name", StringType()), StructField("description", StringType()),
    ]))),
])


# ---------------------------------------------------------------- metadata


def describe_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Table and column metadata of the given DataFrames, one row per column.

    Column comments come from field metadata (``comment``); a stored table
    carries no table comment of its own.
    """
    rows = []
    for name, df in tables.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, field.name, pos, None, field.metadata.get("comment")))
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


def describe_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Metadata snapshot of the tables and views of one catalog database.

    Table and column comments come from the catalog; the listing is
    metadata, bounded by the number of objects, not by their data.
    """
    rows = []
    for table in spark.catalog.listTables(database):
        if table.isTemporary:
            continue
        for pos, col in enumerate(spark.catalog.listColumns(table.name, database), start=1):
            rows.append((table.name, col.name, pos, table.description, col.description))
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


def describe_objects(spark: SparkSession, data_dir: str, tables: Sequence[str] = STATISTICAL_TABLES) -> DataFrame:
    """Metadata snapshot of the statistical tables, columns in ordinal order."""
    return describe_tables(spark, {t: load(spark, data_dir, t) for t in tables})


def select_work(objects: DataFrame, overwrite: bool = False) -> DataFrame:
    """Per table: whether it needs descriptions, and how many column comments are blank."""
    per_table = objects.groupBy("table_name").agg(
        F.bool_or(is_blank("table_comment")).alias("blank_table"),
        F.count_if(is_blank("column_comment")).alias("blank_columns"),
    )
    needs = F.lit(bool(overwrite)) | F.col("blank_table") | (F.col("blank_columns") > 0)
    return per_table.select("table_name", needs.alias("needs_work"), F.col("blank_columns").cast("long"))


def needs_work(spark: SparkSession, data_dir: str, overwrite: bool = False) -> DataFrame:
    """The statistical tables whose descriptions must be generated."""
    return select_work(describe_objects(spark, data_dir), overwrite)


# -------------------------------------------------------------- generation


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: filled cells, approximate distinct values, smallest and largest value.

    Each table is unpivoted to (column, value) and aggregated with partial
    aggregation, so a table is scanned once whatever its width.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        cast = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
        long = cast.unpivot([], cols, "column_name", "value")
        parts.append(
            long.groupBy("column_name").agg(
                F.count_if(~is_blank("value")).alias("filled"),
                F.approx_count_distinct("value").alias("distinct"),
                F.min(F.when(~is_blank("value"), F.col("value"))).alias("smallest"),
                F.max(F.when(~is_blank("value"), F.col("value"))).alias("largest"),
            ).withColumn("table_name", F.lit(name))
        )
    return reduce(DataFrame.unionByName, parts)


# English templates of the default generator.
TABLE_TEMPLATE = "Table {table} with {columns} columns: {kind}."
COLUMN_TEMPLATE = "{meaning}. {filled} filled values, about {distinct} distinct, ranging from {smallest} to {largest}."
COLUMN_TEMPLATE_EMPTY = "{meaning}. No filled values."

# Meanings of the shared column names of the statistical tables.
COLUMN_MEANINGS = {
    "muni_code": "Six-digit local government code",
    "muni_name": "Name of the municipality",
    "cal_year": "Calendar year",
    "fiscal_year": "Fiscal year, April to March",
    "year_month": "Month as YYYY-MM",
}


def _table_kind(name: str) -> str:
    return "monthly statistics as published, all values as text" if name.endswith("_monthly") else "loaded data"


def template_generator(payload: pd.DataFrame) -> pd.Series:
    """Default generator: one JSON answer per table from its metadata and profile.

    ``payload`` has table_name and columns (a list of dicts with name,
    filled, distinct, smallest, largest).
    """
    answers = []
    for table, columns in zip(payload["table_name"], payload["columns"]):
        cols = sorted(list(columns), key=lambda c: c["ordinal_position"])
        described = []
        for c in cols:
            meaning = COLUMN_MEANINGS.get(c["name"], f"Column {c['name']}")
            if c["filled"]:
                text = COLUMN_TEMPLATE.format(meaning=meaning, filled=c["filled"], distinct=c["distinct"],
                                              smallest=c["smallest"], largest=c["largest"])
            else:
                text = COLUMN_TEMPLATE_EMPTY.format(meaning=meaning)
            described.append({"name": c["name"], "description": text})
        table_text = TABLE_TEMPLATE.format(table=table, columns=len(cols), kind=_table_kind(table))
        answers.append(json.dumps({"TABLE": [{"description": table_text}], "COLUMNS": described}, ensure_ascii=False))
    return pd.Series(answers, dtype=object)


def generate(
    tables: dict[str, DataFrame],
    objects: DataFrame,
    work: DataFrame,
    generator: Callable[[pd.DataFrame], pd.Series] = template_generator,
    use_data: bool = True,
) -> DataFrame:
    """Generated descriptions of the selected tables: table_name, column_name (NULL for the table), description, error.

    The generator runs once per table on the executors; a table whose
    generator call fails gets one row with the error and no descriptions.
    """
    selected = objects.join(work.filter("needs_work").select("table_name"), "table_name", "left_semi")
    if use_data:
        prof = profile_columns(tables)
        cols = selected.join(prof, ["table_name", "column_name"], "left")
    else:
        cols = selected.select("*", *[F.lit(None).cast(t).alias(n) for n, t in
                                      (("filled", "long"), ("distinct", "long"), ("smallest", "string"), ("largest", "string"))])
    per_table = cols.groupBy("table_name").agg(
        F.collect_list(F.struct(
            F.col("column_name").alias("name"), "ordinal_position",
            F.coalesce("filled", F.lit(0)).alias("filled"), F.coalesce("distinct", F.lit(0)).alias("distinct"),
            "smallest", "largest",
        )).alias("columns")
    )

    @F.pandas_udf("answer string, error string")
    def call(table_name: pd.Series, columns: pd.Series) -> pd.DataFrame:
        answers, errors = [], []
        for t, c in zip(table_name, columns):
            try:
                answers.append(generator(pd.DataFrame({"table_name": [t], "columns": [c]})).iloc[0])
                errors.append(None)
            except Exception as exc:
                answers.append(None)
                errors.append(f"{type(exc).__name__}: {exc}"[:500])
        return pd.DataFrame({"answer": answers, "error": errors})

    answered = per_table.select("table_name", call("table_name", "columns").alias("r"))
    parsed = answered.select("table_name", F.from_json("r.answer", GENERATED).alias("g"), F.col("r.error").alias("error"))
    table_rows = parsed.select(
        "table_name", F.lit(None).cast("string").alias("column_name"),
        F.element_at("g.TABLE", 1)["description"].alias("description"), "error",
    )
    column_rows = parsed.select("table_name", F.explode("g.COLUMNS").alias("c"), "error").select(
        "table_name", F.col("c.name").alias("column_name"), F.col("c.description").alias("description"), "error"
    )
    return table_rows.unionByName(column_rows)


def generate_descriptions(spark: SparkSession, data_dir: str, tables: Sequence[str] = ("pop_monthly",)) -> DataFrame:
    """Generated English descriptions of the selected statistical tables and their columns."""
    frames = {t: load(spark, data_dir, t) for t in tables}
    objects = describe_tables(spark, frames)
    return generate(frames, objects, select_work(objects))


# ------------------------------------------------------------- translation

# Japanese renderings of the generator's English templates, as regular
# expressions with their replacement, applied in order.
JA_PHRASES = (
    (r"^Table (.+) with (\d+) columns: monthly statistics as published, all values as text\.$",
     r"\1 は \2 列の月次統計表です（公開時のまま、値はすべて文字列）。"),
    (r"^Table (.+) with (\d+) columns: loaded data\.$", r"\1 は \2 列の取り込みデータです。"),
    (r"^Six-digit local government code\. ", "全国地方公共団体コード（6桁）。"),
    (r"^Name of the municipality\. ", "地方公共団体名。"),
    (r"^Calendar year\. ", "年次（暦年）。"),
    (r"^Fiscal year, April to March\. ", "年度（4月から翌年3月）。"),
    (r"^Month as YYYY-MM\. ", "月次（YYYY-MM）。"),
    (r"^Column (\S+)\. ", r"列 \1。"),
    (r"(\d+) filled values, about (\d+) distinct, ranging from (.*) to (.*)\.$",
     r"値あり \1 件、異なる値 約 \2 種、範囲 \3 ～ \4。"),
    (r"No filled values\.$", "値なし。"),
)


def glossary_translator(texts: pd.Series) -> pd.Series:
    """Default translator: renders the generator's templates in Japanese.

    Text that matches no template is returned unchanged.
    """
    out = []
    for t in texts:
        if not isinstance(t, str):
            out.append(t)
            continue
        s = t
        for pattern, repl in JA_PHRASES:
            s = re.sub(pattern, repl, s)
        out.append(s)
    return pd.Series(out, dtype=object)


def translate(df: DataFrame, column: str = "description",
              translator: Callable[[pd.Series], pd.Series] = glossary_translator) -> DataFrame:
    """Replace ``column`` by its translation.

    Each distinct non-blank text is translated once and joined back. Blank
    input passes through unchanged, and a blank translation falls back to
    the input.
    """
    distinct = df.select(F.col(column).alias("source")).filter(~is_blank("source")).distinct()

    @F.pandas_udf(StringType())
    def call(texts: pd.Series) -> pd.Series:
        return translator(texts)

    translated = distinct.select("source", call("source").alias("translated"))
    joined = df.join(translated, df[column].eqNullSafe(translated["source"]), "left")
    result = F.coalesce(F.when(~is_blank("translated"), F.col("translated")), F.col(column))
    return joined.select(*[result.alias(c) if c == column else F.col(c) for c in df.columns])


def translate_descriptions(spark: SparkSession, data_dir: str, tables: Sequence[str] = ("pop_monthly",)) -> DataFrame:
    """Generated descriptions translated from English to Japanese."""
    return translate(generate_descriptions(spark, data_dir, tables))


# ------------------------------------------------------------------- merge


def merge(objects: DataFrame, generated: DataFrame, overwrite: bool = False) -> DataFrame:
    """Decide every comment: table_name, column_name, old_comment, new_comment, action, message.

    action is 'update' where the generated text replaces the old comment
    (overwriting, or the old one blank), 'keep' otherwise, 'warning' for a
    generated column that the table lacks (names compared upper-cased), and
    'error' for a table whose generation failed.
    """
    tables = objects.groupBy("table_name").agg(F.first("table_comment", ignorenulls=True).alias("old_comment"))
    cols = objects.select("table_name", "column_name", F.col("column_comment").alias("old_comment"))
    gen_tables = generated.filter(F.col("column_name").isNull() & F.col("error").isNull()).select(
        "table_name", F.col("description").alias("generated"))
    gen_cols = generated.filter(F.col("column_name").isNotNull()).select(
        "table_name", F.col("column_name").alias("gen_name"), F.col("description").alias("generated"))
    errors = generated.filter(F.col("error").isNotNull()).select("table_name", "error").distinct()

    def decide(df: DataFrame) -> DataFrame:
        take = F.col("generated").isNotNull() & ~is_blank("generated") & (F.lit(bool(overwrite)) | is_blank("old_comment"))
        return df.select(
            "table_name", "column_name", "old_comment",
            F.when(take, F.col("generated")).otherwise(F.col("old_comment")).alias("new_comment"),
            F.when(take, F.lit("update")).otherwise(F.lit("keep")).alias("action"),
            F.lit(None).cast("string").alias("message"),
        )

    table_rows = decide(
        tables.join(gen_tables, "table_name", "inner").withColumn("column_name", F.lit(None).cast("string"))
    )
    matched = cols.join(
        gen_cols, (cols.table_name == gen_cols.table_name) & (F.upper(cols.column_name) == F.upper(gen_cols.gen_name)), "inner"
    ).select(cols.table_name, cols.column_name, cols.old_comment, gen_cols.generated)
    column_rows = decide(matched)
    unknown = gen_cols.join(
        cols, (gen_cols.table_name == cols.table_name) & (F.upper(gen_cols.gen_name) == F.upper(cols.column_name)), "left_anti"
    ).select(
        "table_name", F.col("gen_name").alias("column_name"), F.lit(None).cast("string").alias("old_comment"),
        F.lit(None).cast("string").alias("new_comment"), F.lit("warning").alias("action"),
        F.concat(F.lit("generated column does not exist: "), F.col("gen_name")).alias("message"),
    )
    error_rows = errors.select(
        "table_name", F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("old_comment"),
        F.lit(None).cast("string").alias("new_comment"), F.lit("error").alias("action"), F.col("error").alias("message"),
    )
    return table_rows.unionByName(column_rows).unionByName(unknown).unionByName(error_rows)


def untouched_comments(objects: DataFrame, generated: DataFrame) -> DataFrame:
    """The comments of tables for which nothing was generated, as 'keep' decisions."""
    rest = objects.join(generated.select("table_name").distinct(), "table_name", "left_anti")
    of_table = rest.groupBy("table_name").agg(F.first("table_comment", ignorenulls=True).alias("old_comment"))
    comments = of_table.withColumn("column_name", F.lit(None).cast("string")).unionByName(
        rest.select("table_name", "column_name", F.col("column_comment").alias("old_comment"))
    )
    return comments.where(~is_blank("old_comment")).select(
        "table_name", "column_name", "old_comment", F.col("old_comment").alias("new_comment"),
        F.lit("keep").alias("action"), F.lit(None).cast("string").alias("message"),
    )


def merge_comments(spark: SparkSession, data_dir: str, tables: Sequence[str] = ("pop_monthly",),
                   overwrite: bool = False) -> DataFrame:
    """Generated, translated descriptions merged into the tables' comments."""
    frames = {t: load(spark, data_dir, t) for t in tables}
    objects = describe_tables(spark, frames)
    work = select_work(objects, overwrite)
    return merge(objects, translate(generate(frames, objects, work)), overwrite)


def summarize(objects: DataFrame, work: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row: tables total, processed and skipped; table and column updates from
    tables without errors; errors; warnings."""
    failed = decisions.filter(F.col("action") == "error").select("table_name").distinct()
    ok = decisions.join(failed, "table_name", "left_anti")
    counts = ok.agg(
        F.count_if((F.col("action") == "update") & F.col("column_name").isNull()).alias("table_updates"),
        F.count_if((F.col("action") == "update") & F.col("column_name").isNotNull()).alias("column_updates"),
        F.count_if(F.col("action") == "warning").alias("warnings"),
    ).withColumn("one", F.lit(1))
    work_counts = work.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("needs_work").alias("processed"),
        F.count_if(~F.col("needs_work")).alias("skipped"),
    ).withColumn("one", F.lit(1))
    error_count = failed.agg(F.count(F.lit(1)).alias("errors")).withColumn("one", F.lit(1))
    return work_counts.join(counts, "one").join(error_count, "one").select(
        "total", "processed", "skipped", "table_updates", "column_updates", "errors", "warnings"
    )


def enrichment_summary(spark: SparkSession, data_dir: str, tables: Sequence[str] = ("pop_monthly",),
                       overwrite: bool = False) -> DataFrame:
    """Summary of a description run over the selected tables."""
    frames = {t: load(spark, data_dir, t) for t in tables}
    objects = describe_tables(spark, frames)
    work = select_work(objects, overwrite)
    decisions = merge(objects, translate(generate(frames, objects, work)), overwrite)
    return summarize(objects, work, decisions)


def enrich(
    spark: SparkSession,
    frames: dict[str, DataFrame],
    output: str,
    overwrite: bool = False,
    use_data: bool = True,
    generator: Callable[[pd.DataFrame], pd.Series] = template_generator,
    translator: Callable[[pd.Series], pd.Series] = glossary_translator,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Whole description job; writes the comment decisions to ``output`` and returns the summary.

    ``existing`` holds the comments recorded by an earlier run (the table
    written to ``output``); they seed the metadata so that a rerun without
    ``overwrite`` only fills what is still blank.
    """
    objects = describe_tables(spark, frames)
    if existing is not None:
        cols = existing.filter(F.col("column_name").isNotNull()).select(
            "table_name", "column_name", F.col("new_comment").alias("recorded"))
        tabs = existing.filter(F.col("column_name").isNull()).select(
            "table_name", F.col("new_comment").alias("recorded_table"))
        objects = objects.join(cols, ["table_name", "column_name"], "left").join(tabs, "table_name", "left").select(
            "table_name", "column_name", "ordinal_position",
            F.coalesce("recorded_table", "table_comment").alias("table_comment"),
            F.coalesce("recorded", "column_comment").alias("column_comment"),
        )
    work = select_work(objects, overwrite)
    # Stored once, so that every later step reads the same text and no model is called twice.
    generated = materialize(
        translate(generate(frames, objects, work, generator, use_data), translator=translator),
        work_dir(spark, "generated"),
    )
    decisions = merge(objects, generated, overwrite).unionByName(untouched_comments(objects, generated))
    decisions.write.mode("overwrite").parquet(output)
    stored = spark.read.parquet(output)
    return summarize(objects, work, stored)


def enrich_catalog(spark: SparkSession, data_dir: str,
                   tables: Sequence[str] = ("pop_monthly", "vital_monthly", "tram_monthly"),
                   output: str | None = None, overwrite: bool = False) -> DataFrame:
    """Describe, translate, validate and store comments of the given tables; returns the summary."""
    frames = {t: load(spark, data_dir, t) for t in tables}
    return enrich(spark, frames, output or work_dir(spark, "descriptions"), overwrite)


def comment_text(df: DataFrame) -> DataFrame:
    """Comments as trimmed text, for display."""
    return df.withColumn("new_comment", strip_ws("new_comment"))
