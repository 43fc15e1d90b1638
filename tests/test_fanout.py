"""Hand-computed totals, parts, fan-out, means and changes on made-up tables."""

from __future__ import annotations

import os

from civicstat.plans import analyses, dashboard


def _write(spark, folder, name, rows, cols):
    schema = ", ".join(f"{c} string" for c in cols)
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


TRAM = ["muni_code", "muni_name", "fiscal_year", "year_month", "ticket_type", "riders", "fare_revenue_yen"]
AIR = ["muni_code", "muni_name", "fiscal_year", "year_month", "board_alight", "persons"]
POP = ["muni_code", "muni_name", "cal_year", "year_month", "sex", "persons"]
VITAL = ["muni_code", "muni_name", "cal_year", "year_month", "kind", "sex", "persons"]


def test_totals_fanout_and_share(spark, scratch_dir):
    # Made-up month: total 30 with parts 10 and 20; airport rows 4 and 6.
    _write(spark, scratch_dir, "tram_monthly", [
        ("1", "c", "2020", "2020-05", "総数", "30", "300"),
        ("1", "c", "2020", "2020-05", "定期", "10", "100"),
        ("1", "c", "2020", "2020-05", "定期外　", "20", "200"),
        ("1", "c", "2020", "2020-06", "総数", "0", "0"),
    ], TRAM)
    _write(spark, scratch_dir, "airport_monthly", [
        ("1", "c", "2020", "2020-05", "乗客", "4"), ("1", "c", "2020", "2020-05", "降客", "6"),
    ], AIR)
    annual = analyses.tram_annual(spark, scratch_dir).collect()
    assert [(r.riders, r.revenue) for r in annual] == [(30, 300)]
    aligned = {r.month: (r.riders, r.passengers) for r in analyses.tram_vs_airport(spark, scratch_dir).collect()}
    assert aligned["2020-05"] == (30, 10) and aligned["2020-06"] == (0, None)
    written = {r.month: (r.riders, r.passengers)
               for r in analyses.tram_vs_airport_as_written(spark, scratch_dir).collect()}
    assert written["2020-05"] == (60, 30)
    share = analyses.pass_share(spark, scratch_dir).collect()[0]
    assert (share.total, share.percent) == (30, 33.3)
    ticket = {r.ticket: r.riders for r in dashboard.tram_riders_by_ticket(spark, scratch_dir, "2020", "2020").collect()}
    assert ticket == {"定期": 10, "定期外": 20}


def test_share_is_null_for_zero_total(spark, scratch_dir):
    _write(spark, scratch_dir, "tram_monthly", [("1", "c", "2020", "2020-05", "総数", "0", "0"),
                                                ("1", "c", "2020", "2020-05", "定期", "0", "0")], TRAM)
    assert analyses.pass_share(spark, scratch_dir).collect()[0].percent is None


def test_means_and_changes(spark, scratch_dir):
    # Made-up population: six months of 10, then months 01, 02, 04 with 10, 12, 11.
    rows = [("1", "c", "2019", f"2019-0{m}", "総数", "10") for m in range(1, 7)]
    rows += [("2", "d", "2020", "2020-01", "総数", "10"), ("2", "d", "2020", "2020-02", "総数", "1,2"),
             ("2", "d", "2020", "2020-04", "総数 ", "１１"), ("2", "d", "2020", "2020-04", "男", "-")]
    _write(spark, scratch_dir, "pop_monthly", rows, POP)
    _write(spark, scratch_dir, "vital_monthly", [("2", "d", "2020", "2020-02", "出生", "総数", "3")], VITAL)
    _write(spark, scratch_dir, "waste_monthly", [("1", "c", "2018", "2019-03", "収集および搬入量", "x", "1.5")],
           ["muni_code", "muni_name", "fiscal_year", "year_month", "waste_flow", "kind", "tonnes"])
    means = {r.muni_code: r.mean_population for r in dashboard.pop_mean_by_year(spark, scratch_dir, "2019", "2020").collect()}
    assert means == {"1": 10.0, "2": 11.0}
    monthly = {r.muni_code: r.mean_population for r in analyses.population_vs_waste(spark, scratch_dir).collect()}
    assert monthly["1"] == 5.0
    vital = {r.month: (r.population, r.births, r.change) for r in analyses.vital_monthly(spark, scratch_dir).collect()
             if r.muni_code == "2"}
    assert vital == {"2020-01": (10, 0, None), "2020-02": (12, 3, 2), "2020-04": (11, 0, -1)}
