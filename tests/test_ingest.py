"""Ingest: listing manifest, table naming, decoding, CSV records, status and catalog.

Listing pages and downloaded files below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest

T0 = dt.datetime(2026, 1, 1)


def _page(page_id, page_no, packages, minutes=0):
    body = {"success": True, "result": {"count": len(packages), "results": packages}}
    return (page_id, page_no, T0 + dt.timedelta(minutes=minutes), json.dumps(body, ensure_ascii=page_id % 2 == 0))


def _pkg(name, resources, title="title", org="600001"):
    return {"name": name, "title": title, "organization": {"name": org}, "resources": resources}


def _res(rid, name, fmt="CSV", url="https://example.jp/x.csv"):
    r = {"id": rid, "name": name, "url": url}
    if fmt is not None:
        r["format"] = fmt
    return r


def _write_inputs(spark, folder, pages, landed):
    spark.createDataFrame(pages, "page_id long, page_no int, fetched_at timestamp, body string").write.parquet(
        os.path.join(folder, "portal_pages.parquet"))
    spark.createDataFrame(
        landed,
        "fetch_id long, resource_id string, org_code string, url string, fetched_at timestamp, "
        "http_status int, error string, content binary",
    ).write.parquet(os.path.join(folder, "landed_files.parquet"))


@pytest.fixture()
def portal_dir(spark, scratch_dir):
    pkg1 = _pkg("600001-tram-0001", [
        _res("r1", "t11051_x.CSV"),
        _res("r2", "T11051_other.csv"),
        _res("r3", "sheet.xlsx", fmt="XLSX"),
        _res("r4", "blank.csv", url="   "),
        _res("r5", "nofmt.csv", fmt=None),
    ])
    pkg2 = _pkg("123-foo-", [_res("r6", "一覧.csv", fmt="csv"), _res("r7", "ab12_x.csv", fmt="Csv")])
    pkg3 = _pkg("600002-pop", [_res("r8", "T02031_pop.csv"), _res("r9", "bad.csv"), _res("r10", "gone.csv")])
    pages = [
        _page(1, 1, [pkg1]),
        _page(2, 1, [pkg1], minutes=5),          # the same page fetched again
        _page(3, 2, [pkg1, pkg2, pkg3]),         # paging drift repeats pkg1
    ]
    utf8 = "年次,月次,人数\r\n2020,2020-01,1\r\n".encode("utf-8")
    landed = [
        (1, "r1", "600001", "u", T0, 200, None, "年度,①\r\n2020,5\r\n".encode("cp932")),
        (2, "r2", "600001", "u", T0, 200, None, "﻿年度,①\r\n2021,6\r\n2022,7\n".encode("utf-8")),
        (3, "r6", "123", "u", T0, 200, None, "a,b\n".encode("utf-8")),                 # header only
        (4, "r7", "600001", "u", T0, 200, None, "a,b\n\n".encode("utf-8")),            # header and a blank line
        (5, "r8", "600002", "u", T0, 200, None, utf8),
        (6, "r8", "600002", "u", T0 + dt.timedelta(days=1), 200, None,
         "年次,月次,人数\n2020,2020-02,2\n2020,2020-03,3\n".encode("utf-8-sig")),      # later fetch wins
        (7, "r9", "600002", "u", T0, 200, None, bytes([0x81, 0x20])),                  # undecodable
        (8, "r10", "600002", "u", T0, 404, None, b"<html>404</html>"),
    ]
    _write_inputs(spark, scratch_dir, pages, landed)
    return scratch_dir


def test_positions_are_consecutive_in_order(spark):
    from civicstat.operators.ordering import with_position

    df = spark.range(0, 5000).selectExpr("id", "cast((id * 7919) % 5000 as long) AS k").repartition(7)
    got = with_position(df, ["k"], partitions=5).collect()
    assert sorted(r.position for r in got) == list(range(5000))
    assert all(r.position == r.k for r in got)


def test_column_names_differ_without_regard_to_case():
    from civicstat.sources.tables import unique_names

    for header in (["A", "a"], ["a", "a", "a_2"], ["", "column_1", ""], ["x", "X", "x_2", "X_2"]):
        names = unique_names(header)
        assert len({n.lower() for n in names}) == len(header) and names[0] == (header[0] or names[0])
