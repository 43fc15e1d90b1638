"""Streaming ingest: downloads arrive as a stream, outcomes and tables stay current.

The listing pages are a static input. Each micro-batch of new downloads is
reduced to the latest download per resource, compared with the download the
status table already records, and only resources with a newer download are
re-judged. Their status rows are replaced bucket by bucket (see
``civicstat.streaming.refresh``); the parsed records of the batch are stored
under the batch id; every table name those resources feed is rewritten from
its current winner (the OK resource with the largest listing position); and
the catalog is rebuilt from the status table. After all downloads have been
processed the status rows and tables equal those of the batch ingest of the
whole download table.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.text import strip_ws
from civicstat.plans.ingest import catalog_of, parsed_fetches, write_winners
from civicstat.session import work_dir
from civicstat.sources import portal
from civicstat.sources.table_writer import retire_table
from civicstat.sources.tables import load, materialize
from civicstat.streaming.refresh import BUCKET, current_rows, path_exists, replace_keys, run_available

STATUS_SCHEMA = (
    "resource_id string, table_name string, status string, rows long, message string, "
    "fetched_at timestamp, fetch_id long, position long, batch long"
)


def read_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Current ingest status rows (placeholders removed)."""
    stored = current_rows(spark, os.path.join(warehouse, "ingest_status"), STATUS_SCHEMA + f", {BUCKET} int")
    return stored.filter(F.col("resource_id").isNotNull()).drop(BUCKET)


def ingest_stream(
    spark: SparkSession,
    pages: DataFrame,
    source_dir: str,
    warehouse: str,
    file_glob: str = "*.parquet",
    checkpoint: str | None = None,
    name_map: Mapping[str, str] | None = None,
    buckets: int = 32,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every download now in ``source_dir``; returns the current status rows."""
    progress = checkpoint or os.path.join(warehouse, "_checkpoint")
    status_path = os.path.join(warehouse, "ingest_status")
    resources = portal.manifest(pages)
    resources_path = os.path.join(warehouse, "_manifest")
    resources.write.mode("overwrite").parquet(resources_path)
    resources = spark.read.parquet(resources_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest_in_batch = batch.groupBy("resource_id").agg(
            F.max(F.struct("fetched_at", "fetch_id")).alias("k"))
        recorded = read_status(spark, warehouse).select(
            "resource_id", F.struct("fetched_at", "fetch_id").alias("seen"))
        newer = latest_in_batch.join(recorded, "resource_id", "left").filter(
            F.col("seen").isNull() | (F.col("k") > F.col("seen"))
        ).select(F.col("k.fetch_id").alias("fetch_id"))
        fetches = batch.join(newer, "fetch_id", "left_semi")
        parsed_dir = os.path.join(progress, "parsed", f"batch={batch_id}")
        if not path_exists(spark, os.path.join(parsed_dir, "_SUCCESS")):
            parsed = parsed_fetches(resources, fetches, name_map).join(
                fetches.select("fetch_id", "fetched_at"), "fetch_id")
            parsed.write.mode("overwrite").parquet(parsed_dir)
        parsed = spark.read.parquet(parsed_dir)
        rows = parsed.select(
            "resource_id", "table_name", "status", "rows", "message", "fetched_at", "fetch_id", "position",
            F.lit(batch_id).cast("long").alias("batch"),
        )
        replace_keys(spark, rows, rows.select("resource_id"), status_path, "resource_id", buckets, batch_id,
                     STATUS_SCHEMA, os.path.join(progress, "staging"))
        _rewrite_tables(spark, warehouse, progress, parsed, batch_id)
        _rewrite_catalog(spark, warehouse, resources)

    run_available(spark, source_dir, file_glob, progress, apply, max_files_per_trigger)
    return read_status(spark, warehouse).select("resource_id", "table_name", "status", "rows", "message")


def _rewrite_tables(spark: SparkSession, warehouse: str, progress: str, parsed: DataFrame, batch_id: int) -> None:
    """Rewrite, in one job, every table a batch's resources feed from its current winner.

    A table whose last good file was replaced by a failed or empty one has no
    winner any more and moves to ``retired``.
    """
    fed = parsed.where("table_name <> ''").select("table_name").distinct()
    good = read_status(spark, warehouse).where("status = 'OK'").join(fed, "table_name", "left_semi")
    winners = materialize(
        good.groupBy("table_name").agg(F.max_by(F.struct("fetch_id", "batch", "rows"), F.col("position")).alias("w")).select("table_name", "w.*"),
        os.path.join(progress, "winners", f"batch={batch_id}"),
    )
    tables = os.path.join(warehouse, "tables")
    for dead in fed.join(winners, "table_name", "left_anti").collect():  # tables that this batch ended
        retire_table(tables, dead.table_name, os.path.join(warehouse, "retired"))
    batches = [r.source for r in winners.select(F.col("batch").alias("source")).distinct().collect()]
    if batches:
        stored = spark.read.parquet(*[os.path.join(progress, "parsed", f"batch={b}") for b in sorted(batches)])
        headers = stored.select("table_name", "fetch_id", F.transform("header", lambda c: strip_ws(c)).alias("header"))
        write_winners(stored, winners.join(headers, ["table_name", "fetch_id"]), tables)


def _rewrite_catalog(spark: SparkSession, warehouse: str, resources: DataFrame) -> None:
    if resources.filter(F.col("is_csv")).isEmpty():
        return
    status = read_status(spark, warehouse)
    catalog = catalog_of(resources, status)
    catalog.write.mode("overwrite").parquet(os.path.join(warehouse, "dataset_catalog"))


def ingest_files_stream(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest the stored downloads as a stream against the stored listing pages."""
    target = warehouse or work_dir(spark, "stream-warehouse")
    pages = load(spark, data_dir, "portal_pages")
    return ingest_stream(spark, pages, data_dir, target, file_glob="landed_files.parquet")
