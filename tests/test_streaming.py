"""Incremental jobs: the streamed chunk table equals the batch one, across restarts."""

from __future__ import annotations

import os
from civicstat.streaming import chunk_index


def _rows(df):
    return sorted(tuple(r) for r in df.select("chunk_id", "file_name", "chunk_index", "chunk_text").collect())


def test_documents_in_several_files_and_the_later_version_wins(spark, scratch_dir):
    # Made-up documents; the later version sorts before the earlier one.
    import os
    import time

    from civicstat.streaming.chunk_index import refresh_index

    table = os.path.join(scratch_dir, "documents.parquet")
    for text in ("z" * 60, "a" * 60):
        spark.createDataFrame([(1, text, "en", "s")], "doc_id long, text string, lang string, source string").coalesce(
            1).write.mode("append").parquet(table)
        time.sleep(1.1)
    found = refresh_index(spark, scratch_dir, output=os.path.join(scratch_dir, "chunks")).collect()
    assert [r.chunk_text for r in found] == ["a" * 60]
