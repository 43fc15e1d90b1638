"""A document index kept in step with a feed of new, edited and deleted documents.

The index is append-only. Every micro-batch adds one folder with the documents
it changed: a mark per document (its version, and whether it was deleted) and
the pieces of its new text. Nothing stored earlier is read or rewritten, so a
small batch costs what it changes, whatever the size of the index.

Readers merge: of all marks of a document the one with the newest version
counts, and only the pieces of that mark's batch are shown. The order in which
changes arrive therefore makes no difference. A replayed batch overwrites its
own folder with the same rows. Compaction writes the merged index to a new
folder, with the marks that later, older changes must still lose against.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators.splitting import text_windows
from civicstat.streaming.refresh import path_exists, run_available

BASE = -1  # batch number of the documents that are there before the feed starts

VERSIONS = (
    "doc_id long, changed_at timestamp, change_id long, deleted boolean, "
    "chunk_index long, chunk_text string, batch long"
)


def _batch_path(index: str, batch: int) -> str:
    return os.path.join(index, f"batch={batch}")


def _write_batch(documents: DataFrame, index: str, batch: int) -> None:
    """Store the mark and the pieces of each document (doc_id, changed_at, change_id, deleted, text)."""
    marks = documents.drop("text").withColumn("chunk_index", F.lit(None).cast("long")).withColumn("chunk_text", F.lit(None).cast("string"))
    pieces = text_windows(documents.where(~F.col("deleted")), "text")
    columns = [c.split()[0] for c in VERSIONS.split(", ")[:-1]]
    marks.unionByName(pieces).select(*columns).write.mode("overwrite").parquet(_batch_path(index, batch))


def start_index(documents: DataFrame, index: str) -> None:
    """Store the documents (doc_id, text) that no change has touched yet, once."""
    if not path_exists(documents.sparkSession, os.path.join(_batch_path(index, BASE), "_SUCCESS")):
        untouched = documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.lit(None).cast("timestamp").alias("changed_at"),
            F.lit(None).cast("long").alias("change_id"),
            F.lit(False).alias("deleted"),
            "text",
        )
        _write_batch(untouched, index, BASE)


def add_changes(changes: DataFrame, read_texts: Callable[[DataFrame], DataFrame], index: str, batch: int) -> None:
    """Add one batch of changes (doc_id, changed_at, change_id, deleted) to the index.

    A document's newest change counts: the latest ``changed_at``, then the
    largest ``change_id``; a deletion wins a tie. Changes without a document
    id or time do nothing. ``read_texts`` gets these newest changes, one per
    document, and returns them with a ``text`` column; documents it leaves out
    stay as they are.
    """
    version = F.struct("changed_at", "change_id", "deleted")
    newest = changes.dropna(subset=["doc_id", "changed_at"]).groupBy("doc_id").agg(F.max(version).alias("v")).select("doc_id", "v.*")
    _write_batch(read_texts(newest), index, batch)


def _versions(spark: SparkSession, index: str) -> DataFrame:
    return spark.read.schema(VERSIONS).option("basePath", index).parquet(index)


def _newest_marks(versions: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("batch", "changed_at", "change_id", "deleted"), F.struct("changed_at", "change_id", "deleted"))
    return versions.where("chunk_index is null").groupBy("doc_id").agg(newest.alias("m")).select("doc_id", "m.*")


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """The index as it stands: doc_id, chunk_index, chunk_text and the change each piece comes from."""
    versions = _versions(spark, index)
    shown = _newest_marks(versions).where("not deleted").select("doc_id", "batch")
    return (
        versions.where("chunk_index is not null").join(shown, ["doc_id", "batch"])
        .select("doc_id", "chunk_index", "chunk_text", "change_id")
    )


def compact_index(spark: SparkSession, index: str, output: str) -> DataFrame:
    """Write the merged index to the new folder ``output``, which then takes further batches.

    Continue with ``output`` and the feed's old progress folder. Marks of
    deleted documents stay, so that an older change arriving late cannot bring
    them back.
    """
    versions = _versions(spark, index)
    newest = _newest_marks(versions)
    kept = versions.join(newest.select("doc_id", "batch"), ["doc_id", "batch"])
    kept.select(*[c.split()[0] for c in VERSIONS.split(", ")[:-1]]).write.parquet(_batch_path(output, BASE))
    return read_index(spark, output)


def sync_index(
    spark: SparkSession,
    feed_dir: str,
    file_glob: str,
    as_changes: Callable[[DataFrame], DataFrame],
    read_texts: Callable[[DataFrame], DataFrame],
    index: str,
    progress: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every change now in the feed and return the index.

    ``as_changes`` turns the feed's rows into the columns that ``add_changes``
    takes. Progress is kept in the folder ``progress``: calling again takes
    only what arrived since, and an interrupted run resumes.
    """

    def apply(rows: DataFrame, batch: int) -> None:
        add_changes(as_changes(rows), read_texts, index, batch)

    run_available(spark, feed_dir, file_glob, progress, apply, max_files_per_trigger)
    return read_index(spark, index)
