"""One CSV file read in parts of every size."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from civicstat.sources.large_csv import load_large_csv


def _file(folder: str, content: str) -> str:
    path = os.path.join(folder, "file.csv")
    with open(path, "w", encoding="utf-8", newline="") as sink:
        sink.write(content)
    return path


def _expected(content: str) -> list[tuple]:
    records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    width = len(records[0])
    return [(k, *(r + [""] * width)[:width]) for k, r in enumerate(records[1:], 1)]


@pytest.mark.parametrize("part", [1, 2, 3, 7, 64, 1000, None])
def test_no_record_is_lost_wherever_parts_meet(spark, scratch_dir, part):
    rng = random.Random(part)
    cells = ["", "a", '""', "\r\n", "\n", "é漢😀", ",", " x ", '"",""\r\n', "\r\n\r\n"]  # made-up awkward fields
    n = 3 if part and part < 7 else 40
    rows = [",".join(f'"{"".join(rng.choices(cells, k=rng.randrange(6)))}"' for _ in range(rng.choice((2, 3, 3, 3, 4)))) for _ in range(n)]
    content = "name,x,x\r\n" + "\r\n".join(rows) + rng.choice(("", "\r\n", "\n\n"))
    table = load_large_csv(spark, _file(scratch_dir, content), os.path.join(scratch_dir, "table"), part)
    assert table.columns == ["record_no", "name", "x", "x_2"]
    assert sorted(tuple(r) for r in table.collect()) == _expected(content)


def test_a_record_longer_than_many_parts_and_blank_lines(spark, scratch_dir):
    content = 'a,b\n\n1,"' + "long \n" * 500 + '"\n\r\n2,plain\n3'
    table = load_large_csv(spark, _file(scratch_dir, content), os.path.join(scratch_dir, "table"), 200)
    assert sorted(tuple(r) for r in table.collect()) == _expected(content)
    assert table.count() == 3


def test_header_alone_and_empty_file(spark, scratch_dir):
    only = load_large_csv(spark, _file(scratch_dir, "\ufeffa,b\r\n"), os.path.join(scratch_dir, "header"))
    assert only.columns == ["record_no", "a", "b"] and only.count() == 0
    empty = load_large_csv(spark, _file(scratch_dir, ""), os.path.join(scratch_dir, "empty"))
    assert empty.columns == ["record_no"] and empty.count() == 0
