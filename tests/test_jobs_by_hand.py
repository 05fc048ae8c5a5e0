"""Jobs on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollstats import operators as ops
from rollstats.plans import jobs
from rollstats.schema import REPORT_SCHEMA, STATISTICS_EXPORT_SCHEMA

JULY = lambda day: dt.date(2020, 7, day)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    row = lambda day, name, province, kind, number: (JULY(day), name, province, kind, number, None, None, dt.datetime(2020, 7, day, 12))
    reports = [
        row(1, "A", "P", "Totaal", 10), row(1, "A", "P", "Totaal", 10), row(2, "A", "Q", "Totaal", 4), row(2, "A", None, "Overleden", 1),
        row(5, "A", "P", "Totaal", None), row(2, None, "P", "Ziekenhuisopname", 3), row(2, "", "Q", "Ziekenhuisopname", 2),
    ]
    spark.createDataFrame(reports, REPORT_SCHEMA).write.parquet(f"{folder}/case_reports.parquet")
    export = lambda day, name, cases, mean, deviation: (f"2020-{day}T22:00:00.000Z", name, "P", 0, 0, 0, cases, mean, deviation, 0, 0, 0)
    exports = [
        export("06-29", "Veldhaven", 7, 5, 1), export("06-30", "Veldhaven", 8, 5, 5), export("07-01", "Veldhaven", 0, 10, 1),
        export("07-01", "Veldhaven", 0, 10, 1), export("07-01", "veldhaven", 9, 9, 9), export("07-01", None, 9, 9, 9),
    ]
    names = [f.name for f in STATISTICS_EXPORT_SCHEMA.fields]
    given = [n for m in ("HospitalAdmissions", "Cases", "Deaths") for n in (m, f"{m}Avg", f"{m}StdDev")]
    frame = spark.createDataFrame(exports, ", ".join(["Date string", "Municipality string", "Province string", *[f"{n} long" for n in given]]))
    frame.select(*names).write.parquet(f"{folder}/stat_exports.parquet")
    return folder


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_latest_and_summary(spark, tables):
    assert _rows(jobs.latest_per_municipality(spark, tables), "municipality", "date", "province", "hospital_admissions", "cases", "deaths") == [
        ("", JULY(2), "P", 5, 0, 0), ("A", JULY(5), "P", 0, 0, 0)]
    # Cases of A: 20, 4 and 0. Their mean is 8, and the deviation the root of 74.67.
    assert _rows(jobs.municipality_summary(spark, tables).where("municipality = 'A'"), "n_days", "cases", "cases_avg", "cases_stddev") == [(3, 0, 8, 8)]


def test_totals_of_the_country_and_provinces(spark, tables):
    assert _rows(jobs.national_daily_totals(spark, tables), "date", "hospital_admissions", "cases", "deaths", "n_municipalities") == [
        (JULY(1), 0, 20, 0, 1), (JULY(2), 5, 4, 1, 2), (JULY(5), 0, 0, 0, 1)]
    assert _rows(jobs.province_daily_totals(spark, tables), "province", "date", "hospital_admissions", "cases", "deaths") == [
        ("", JULY(2), 0, 0, 1), ("P", JULY(1), 0, 20, 0), ("P", JULY(2), 3, 0, 0), ("P", JULY(5), 0, 0, 0), ("Q", JULY(2), 2, 4, 0)]


def test_peaks_gaps_conflicts_and_repeats(spark, tables):
    # The window of July 1 alone has the mean 20.
    assert _rows(jobs.peak_windows(spark, tables).where("municipality = 'A'"), "window_end", "cases_avg") == [(JULY(1), 20)]
    assert _rows(jobs.series_gaps(spark, tables), "municipality", "gap_start", "gap_end", "gap_days") == [("A", JULY(3), JULY(4), 2)]
    assert _rows(jobs.province_conflicts(spark, tables), "municipality", "n_provinces", "n_rows") == [("", 2, 2), ("A", 2, 5)]
    assert _rows(jobs.duplicate_reports(spark, tables), "municipality", "date", "number", "copies") == [("A", JULY(1), 10, 2)]


def test_trend_from_reports(spark, tables):
    got = jobs.trend_from_reports(spark, tables, ["A"], "2020-07-02").where(F.col("window_end").between(JULY(2), JULY(5)))
    # July 2: cases 20 and 4, so the mean is 12 and the deviation 8. July 5 adds a day without cases.
    assert _rows(got, "window_end", "date", "cases", "cases_avg", "lower", "upper", "log10_cases") == [
        (JULY(2), JULY(2), 4, 12, 4, 20, pytest.approx(0.60206)), (JULY(3), JULY(2), 4, 12, 4, 20, pytest.approx(0.60206)),
        (JULY(4), JULY(2), 4, 12, 4, 20, pytest.approx(0.60206)), (JULY(5), JULY(5), 0, 8, 0, 16, None)]


def test_a_reader_of_the_date_part_is_one_day_early(spark, tables):
    true = _rows(jobs.trend_report(spark, tables), "date", "cases", "lower", "log10_lower")
    assert true == [(JULY(1), 8, 0, None), (JULY(2), 0, 9, pytest.approx(0.9542425)), (JULY(2), 0, 9, pytest.approx(0.9542425))]
    early = _rows(jobs.trend_report_as_notebook(spark, tables), "date", "cases")
    assert early == [(JULY(1), 0), (JULY(1), 0)]


def test_long_form_of_the_trend(spark, tables):
    got = jobs.trend_long_form(spark, tables).where("Municipality = 'Veldhaven'")
    assert _rows(got, "date", "Measurement", "Value") == [
        (JULY(1), "Cases", 8), (JULY(1), "CasesAvg", 5), *[(JULY(2), "Cases", 0)] * 2, *[(JULY(2), "CasesAvg", 10)] * 2]


def test_levels_of_many_ranges(spark):
    names = [f"{chr(65 + i % 50)}{i}é" for i in range(5000)] + ["", "zz"]
    levels = ops.ordered_levels(spark.createDataFrame([(n,) for n in names + names] + [(None,)], "name string"), "name").collect()
    ordered = sorted(names, key=str.encode)
    assert sorted((r.level, r.name) for r in levels) == list(enumerate(ordered, start=1))
