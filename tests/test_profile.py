"""Column profiles against exact counts, and tables in the catalog."""

from __future__ import annotations

import os

import duckdb
import pytest

from civicstat.plans.profile import describe_columns, publish_described
from civicstat.sources.catalog import add_rows, column_comments, publish_table


def _exact(folder: str, table: str, column: str) -> tuple:
    path = os.path.join(folder, f"{table}.parquet")
    cells = [r[0] for r in duckdb.sql(f"SELECT {column} FROM read_parquet('{path}')").fetchall()]
    values = [c.strip() for c in cells if c.strip() not in ("", "-")]
    numbers = []
    for value in values:
        try:
            numbers.append(float(value.replace(",", "")))  # reads full-width digits, too
        except ValueError:
            pass
    return len(cells), values, sorted(numbers)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_profiles_keep_their_bounds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = describe_columns(spark, folder, "profile_test").collect()
    assert len({r.table_name for r in rows}) == 14 and len({(r.table_name, r.column_name) for r in rows}) == len(rows)
    for row in rows:
        total, values, numbers = _exact(folder, row.table_name, row.column_name)
        assert (row.rows, row.missing) == (total, total - len(values))
        assert abs(row.distinct_values - len(set(values))) <= 0.1 * len(set(values))
        shares = {v: values.count(v) / len(values) for v in set(values)} if len(set(values)) < 500 else {}
        if shares:
            assert {v for v, s in shares.items() if s >= 0.05} <= set(row.frequent) <= {v for v, s in shares.items() if s >= 0.04}
        for found, share in ((row.median, 0.5), (row.p95, 0.95)):
            assert (found is None) == (not numbers)
            if numbers:
                slack = max(1, 0.01 * len(numbers))
                at = share * len(numbers)
                low, high = numbers[int(max(at - slack - 1, 0))], numbers[int(min(at + slack, len(numbers) - 1))]
                assert low <= found <= high
        named = row.frequent or ([str(row.median)] if row.median is not None else [""])
        assert row.description and any(v in row.description for v in named)


def test_empty_table_and_awkward_names(spark, scratch_dir):
    table = spark.createDataFrame([(None, "-"), (None, " 　")], "`人数【人】` string, `a.b` string")
    found = publish_described(spark, {"odd": table, "none": table.limit(0)}, "profile_odd", scratch_dir).collect()
    assert {(r.table_name, r.column_name, r.rows, r.missing) for r in found if r.table_name == "odd"} == {("odd", "人数【人】", 2, 2), ("odd", "a.b", 2, 2)}
    assert spark.table("profile_odd.none").count() == 0


def test_omitted_columns_get_their_default(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS catalog_test")
    rows = spark.createDataFrame([("a", "new", 1)], "name string, state string, n int")
    publish_table(rows, "catalog_test.t", os.path.join(scratch_dir, "t"), {"state": "Made-up 'state'"}, {"state": "'open'"})
    add_rows(spark.createDataFrame([(2, "b")], "n int, name string"), "catalog_test.t")
    table = spark.table("catalog_test.t")
    assert sorted(tuple(r) for r in table.collect()) == [("a", "new", 1), ("b", "open", 2)]
    assert column_comments(table) == {"state": "Made-up 'state'"}
