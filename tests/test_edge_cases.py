"""Hand-written edge cases: measure casts and the near-empty chunk boundary."""

from __future__ import annotations

from civicstat.functions.text import classify_measure, parse_decimal, parse_long


def test_measure_casts(spark):
    cells = ["3000000000", "12.5", "-12.5", "", "1,234", "１２３", " 45 ", "45　", "-", "abc", "1,2,3", None]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = [r.n for r in df.select(parse_long("v").alias("n")).collect()]
    assert got == [3000000000, 13, -13, None, 1234, 123, 45, 45, None, None, 123, None]
    dec = [r.d for r in df.select(parse_decimal("v", 1).alias("d")).collect()]
    assert str(dec[1]) == "12.5" and dec[3] is None


def test_measure_classes(spark):
    cells = ["12", "+1.5", " 12", "1,234", "１２", "", " - ", "x1", "1.2.3"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = [r.c for r in df.select(classify_measure("v").alias("c")).collect()]
    assert got == ["clean", "clean", "cleaned", "cleaned", "cleaned", "missing", "missing", "invalid", "invalid"]
