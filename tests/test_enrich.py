"""Catalog enrichment: work selection, generation, translation, merge truth table, reruns."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicstat.plans import enrich


def _frames(spark, sf_small):
    return {t: spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("pop_monthly", "zoo_monthly")}


def test_describe_objects_lists_columns_in_order(spark, sf_small):
    rows = enrich.describe_objects(spark, sf_small).collect()
    pop = [r for r in rows if r.table_name == "pop_monthly"]
    assert [r.column_name for r in sorted(pop, key=lambda r: r.ordinal_position)] == [
        "muni_code", "muni_name", "cal_year", "year_month", "sex", "persons"]
    assert all(r.table_comment is None and r.column_comment is None for r in rows)
    assert len({r.table_name for r in rows}) == 10


@pytest.mark.parametrize("overwrite", [False, True])
def test_needs_work_truth_table(spark, overwrite):
    objects = spark.createDataFrame([
        ("a", "x", 1, "set", "set"),
        ("b", "x", 1, "  ", "set"),
        ("c", "x", 1, "set", None),
        ("c", "y", 2, "set", "set"),
    ], enrich.OBJECT_SCHEMA)
    got = {r.table_name: (r.needs_work, r.blank_columns) for r in enrich.select_work(objects, overwrite).collect()}
    assert got == {"a": (overwrite, 0), "b": (True, 0), "c": (True, 1)}


def test_merge_keeps_only_set_comments_unless_overwriting(spark):
    objects = spark.createDataFrame([
        ("t", "a", 1, None, None), ("t", "b", 2, None, " "), ("t", "c", 3, None, "old"),
        ("t", "町字ID", 4, None, None),
    ], enrich.OBJECT_SCHEMA)
    generated = spark.createDataFrame([
        ("t", None, "table text", None), ("t", "a", "new a", None), ("t", "B", "new b", None),
        ("t", "c", "new c", None), ("t", "町字", "made-up name", None),
    ], "table_name string, column_name string, description string, error string")
    for overwrite in (False, True):
        got = {(r.column_name, r.action): r.new_comment for r in enrich.merge(objects, generated, overwrite).collect()}
        assert got[(None, "update")] == "table text"
        assert got[("a", "update")] == "new a"
        assert got[("b", "update")] == "new b"
        if overwrite:
            assert got[("c", "update")] == "new c"
        else:
            assert got[("c", "keep")] == "old"
        assert ("町字", "warning") in got
        assert not any(k[0] == "町字ID" and k[1] == "update" for k in got)


def test_translation_passes_blank_and_falls_back_on_empty_output(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), ("b",)], "description string")

    def translator(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: "" if t == "b" else f"ja:{t}")

    got = sorted("<null>" if r.description is None else r.description
                 for r in enrich.translate(df, translator=translator).collect())
    assert got == ["", "<null>", "b", "ja:a"]


def test_generator_failure_is_isolated(spark, sf_small):
    frames = _frames(spark, sf_small)
    objects = enrich.describe_tables(spark, frames)

    def flaky(payload: pd.DataFrame) -> pd.Series:
        if payload["table_name"].iloc[0] == "zoo_monthly":
            raise RuntimeError("made-up generator failure")
        return enrich.template_generator(payload)

    gen = enrich.generate(frames, objects, enrich.select_work(objects), flaky)
    decisions = enrich.merge(objects, gen)
    summary = enrich.summarize(objects, enrich.select_work(objects), decisions).collect()[0]
    assert summary.errors == 1 and summary.table_updates == 1 and summary.column_updates == 6
    assert summary.total == 2 and summary.processed == 2 and summary.skipped == 0


def test_rerun_without_overwrite_changes_nothing(spark, sf_small, scratch_dir):
    frames = _frames(spark, sf_small)
    first = enrich.enrich(spark, frames, scratch_dir + "/run1").collect()[0]
    assert first.table_updates == 2 and first.column_updates == 13
    recorded = spark.read.parquet(scratch_dir + "/run1")
    second = enrich.enrich(spark, frames, scratch_dir + "/run2", existing=recorded).collect()[0]
    assert (second.processed, second.skipped, second.table_updates, second.column_updates) == (0, 2, 0, 0)
    kept = spark.read.parquet(scratch_dir + "/run2")
    assert kept.count() == 15 and kept.filter(F.col("action") == "update").count() == 0
    third = enrich.enrich(spark, frames, scratch_dir + "/run3", existing=kept).collect()[0]
    assert (third.processed, third.skipped) == (0, 2)


def test_default_translation_renders_templates(spark, sf_small):
    rows = enrich.translate_descriptions(spark, sf_small).collect()
    assert rows and all("値" in r.description or "列" in r.description for r in rows)


def test_describe_catalog_reads_stored_comments(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS enrich_test")
    spark.sql("DROP TABLE IF EXISTS enrich_test.t")
    spark.sql("CREATE TABLE enrich_test.t (a STRING COMMENT 'first', `年次` STRING) USING parquet COMMENT 'made-up table'")
    rows = enrich.describe_catalog(spark, "enrich_test").collect()
    got = {(r.column_name, r.ordinal_position, r.table_comment, r.column_comment) for r in rows}
    assert got == {("a", 1, "made-up table", "first"), ("年次", 2, "made-up table", None)}
    work = enrich.select_work(enrich.describe_catalog(spark, "enrich_test")).collect()
    assert [(r.needs_work, r.blank_columns) for r in work] == [(True, 1)]
