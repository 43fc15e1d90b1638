"""Incremental chunk table: documents arrive as a stream, chunks stay in step.

Each micro-batch splits its documents with the same rules as the batch job
(size 500, overlap 50, near-empty pieces dropped) and replaces all earlier
pieces of those documents, so a document arriving again with the same id
replaces its old chunks. The final table equals the batch chunk table of all
documents, however often the stream is stopped and restarted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.plans.documents import chunk_rows, embed_text
from civicstat.session import work_dir
from civicstat.streaming.refresh import BUCKET, current_rows, replace_keys, run_available

CHUNK_SCHEMA = "chunk_id string, file_name string, chunk_index long, chunk_text string"
INDEX_SCHEMA = CHUNK_SCHEMA + ", lang string, source string, embedding array<float>"


def read_chunks(spark: SparkSession, table_path: str) -> DataFrame:
    """The chunk table as readers see it (placeholder rows removed)."""
    stored = current_rows(spark, table_path, CHUNK_SCHEMA + f", {BUCKET} int")
    return stored.filter(F.col("chunk_id").isNotNull()).select("chunk_id", "file_name", "chunk_index", "chunk_text")


def refresh_chunks(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    file_glob: str = "*.parquet",
    checkpoint: str | None = None,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the chunk table at ``table_path`` up to date with the documents stream."""

    progress = checkpoint or table_path + "_checkpoint"

    def apply(batch: DataFrame, batch_id: int) -> None:
        docs = batch.groupBy("doc_id").agg(F.max_by("text", F.struct("arrived", "text")).alias("text"))
        chunks = chunk_rows(docs, name_col="doc_id", text_col="text")
        keys = docs.select(F.col("doc_id").cast("string").alias("file_name"))
        replace_keys(spark, chunks, keys, table_path, "file_name", buckets, batch_id, CHUNK_SCHEMA,
                     os.path.join(progress, "staging"))

    run_available(spark, source_dir, file_glob, progress, apply, max_files_per_trigger, arrived="arrived")
    return read_chunks(spark, table_path)


def refresh_search_index(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    file_glob: str = "*.parquet",
    checkpoint: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Keep a searchable index (chunks with lang, source and embedding) in step with arriving documents.

    Only the chunks of arriving documents are embedded; the rest of the
    index is left as stored.
    """
    progress = checkpoint or table_path + "_checkpoint"

    def apply(batch: DataFrame, batch_id: int) -> None:
        docs = batch.groupBy("doc_id").agg(F.max_by(F.struct("text", "lang", "source"), F.struct("arrived", "text")).alias("d")).select(
            "doc_id", "d.text", "d.lang", "d.source")
        chunks = chunk_rows(docs, name_col="doc_id", text_col="text", keep=["lang", "source"])
        rows = chunks.withColumn("embedding", embed_text(F.col("chunk_text")))
        keys = docs.select(F.col("doc_id").cast("string").alias("file_name"))
        replace_keys(spark, rows, keys, table_path, "file_name", buckets, batch_id, INDEX_SCHEMA,
                     os.path.join(progress, "staging"))

    run_available(spark, source_dir, file_glob, progress, apply, arrived="arrived")
    stored = current_rows(spark, table_path, INDEX_SCHEMA + f", {BUCKET} int")
    return stored.filter(F.col("chunk_id").isNotNull()).drop(BUCKET)


def refresh_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Chunk table kept in step with the documents table read as a stream."""
    target = output or os.path.join(work_dir(spark, "chunk-index"), "chunks")
    return refresh_chunks(spark, data_dir, target, file_glob="documents.parquet")


def refresh_document_index(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Searchable document index (chunks, lang, source, embedding) kept in step with the documents stream."""
    target = output or os.path.join(work_dir(spark, "document-index"), "index")
    return refresh_search_index(spark, data_dir, target, file_glob="documents.parquet")
