"""Files written by tasks, and the text extracted from them."""

from __future__ import annotations

import os

import pytest
from civicstat.sources.storage import read_files, write_files


def test_many_small_files_are_read_by_few_tasks(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "files")
    write_files(spark.range(3000).selectExpr("concat('txt/', id, '.txt') path", "string(id) content"), folder)
    files = read_files(spark, folder, "*.txt")
    assert files.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {(r.path, bytes(r.content)) for r in files.collect()} == {(f"txt/{k}.txt", str(k).encode()) for k in range(3000)}
    assert read_files(spark, folder, "*.html").count() == 0
