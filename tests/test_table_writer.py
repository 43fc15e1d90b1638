"""Many tables written by one job, and a streamed ingest that gives a table up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from civicstat.streaming.ingest_stream import ingest_stream


def _read(spark, folder: str, name: str) -> tuple[list, list]:
    table = spark.read.parquet(os.path.join(folder, name))
    return table.columns, sorted((list(r) for r in table.collect()), key=str)


def test_a_table_whose_last_file_fails_is_given_up(spark, scratch_dir):
    # Made-up listing and downloads: two resources, of which one is fetched again and fails.
    resources = [{"id": r, "name": f"{r}.csv", "format": "CSV", "url": f"http://x/{r}"} for r in ("GONE_1", "KEPT_1")]
    body = json.dumps({"success": True, "result": {"count": 1, "results": [
        {"name": "p", "title": "t", "organization": {"name": "o"}, "resources": resources}]}})
    pages = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), body)], "page_id long, page_no int, fetched_at timestamp, body string")
    schema = "fetch_id long, resource_id string, org_code string, url string, fetched_at timestamp, http_status int, error string, content binary"
    source, warehouse = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "wh")

    def land(*rows):
        spark.createDataFrame([(i, r, "o", "u", dt.datetime(2024, 1, i), s, None, c) for i, r, s, c in rows], schema).coalesce(1).write.mode(
            "append").parquet(source)
        return {r.resource_id: r.status for r in ingest_stream(spark, pages, source, warehouse).collect()}

    assert set(land((1, "GONE_1", 200, b"a\n1\n"), (2, "KEPT_1", 200, b"a\n1\n")).values()) == {"OK"}
    assert len(os.listdir(os.path.join(warehouse, "tables"))) == 2
    assert land((3, "GONE_1", 404, None)) == {"GONE_1": "ERROR", "KEPT_1": "OK"}
    assert os.listdir(os.path.join(warehouse, "tables")) == ["KEPT"]
    land((4, "GONE_1", 200, b"a\n2\n"))
    assert _read(spark, os.path.join(warehouse, "tables"), "GONE") == (["a"], [["2"]])
