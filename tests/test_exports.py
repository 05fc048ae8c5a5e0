"""CSV exports: exact cell text, one header line, instant text for dates;
and reading exported statistics back."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from rollstats import operators as ops
from rollstats.plans import jobs
from rollstats.sources import exports


def test_daily_export_round_trip_keeps_text(spark):
    # Made-up names with the characters that need care in CSV.
    names = ["'s-Hertogenbosch", 'Nuenen, "Gerwen"', " lead and trail ", "Súdwest-Fryslân", "", "multi\nline"]
    rows = [(dt.date(2020, 1, 15), n, "Prov, \"x\"", "Totaal", i - 2) for i, n in enumerate(names)]
    reports = spark.createDataFrame(rows, "date date, municipality string, province string, type string, number int")
    daily = ops.daily_totals(reports)
    path = os.path.join(tempfile.mkdtemp(prefix="export-test-"), "daily")
    exports.export_daily_totals(daily, path)
    back = exports.read_daily_export(spark, path).collect()
    got = sorted((r.Date, r.Municipality, r.Province, r.Cases) for r in back)
    want = sorted(("2020-01-14T22:00:00.000Z", n, 'Prov, "x"', str(i - 2)) for i, n in enumerate(names))
    assert got == want
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(os.path.join(path, "part-*"))))
    assert text.count("Date,Municipality,Province,HospitalAdmissions,Cases,Deaths") == 1
    assert text.startswith("Date,Municipality,Province,HospitalAdmissions,Cases,Deaths\n")


def test_statistics_export_matches_statistics(spark, sf_small):
    back = jobs.statistics_export(spark, sf_small)
    stats = jobs.rolling_statistics(spark, sf_small)
    assert back.count() == stats.count()
    summer = back.where(F.col("Date").startswith("2020-06-30")).first()
    assert summer.Date == "2020-06-30T22:00:00.000Z"


def test_readback_restores_true_report_date(spark):
    rows = [("2020-06-30T22:00:00.000Z", None, None, 1, 1, 0, 2, 3, 1, 0, 0, 0),
            ("2020-12-31T22:00:00.000Z", "A", "P", 1, 1, 0, 2, 3, 1, 0, 0, 0)]
    schema = ", ".join(f"{c} {'string' if c in ('Date', 'Municipality', 'Province') else 'long'}"
                       for c in ["Date", "Municipality", "Province", "HospitalAdmissions", "HospitalAdmissionsAvg",
                                 "HospitalAdmissionsStdDev", "Cases", "CasesAvg", "CasesStdDev", "Deaths",
                                 "DeathsAvg", "DeathsStdDev"])
    typed = exports.typed_statistics(spark.createDataFrame(rows, schema)).collect()
    assert [(r.date, r.municipality, r.province) for r in typed] == [
        (dt.date(2020, 7, 1), "", ""), (dt.date(2021, 1, 1), "A", "P")]


def test_readback_fails_on_bad_instant(spark):
    import pytest

    df = spark.createDataFrame([("2020-07-01",)], "Date string")
    for c in ["Municipality", "Province"]:
        df = df.withColumn(c, F.lit("x"))
    for c in ["HospitalAdmissions", "HospitalAdmissionsAvg", "HospitalAdmissionsStdDev", "Cases", "CasesAvg",
              "CasesStdDev", "Deaths", "DeathsAvg", "DeathsStdDev"]:
        df = df.withColumn(c, F.lit(0).cast("long"))
    with pytest.raises(Exception):
        exports.typed_statistics(df).collect()


def test_trend_report_band_logs_and_order(spark, sf_small):
    rows = jobs.trend_report(spark, sf_small).collect()
    assert rows, "the trend keys are present in every export"
    keys = [(r.municipality, r.date) for r in rows]
    assert keys == sorted(keys)
    for r in rows:
        assert r.lower == r.cases_avg - (r.upper - r.cases_avg) or r.upper - r.cases_avg == r.cases_avg - r.lower
        assert (r.log10_lower is None) == (r.lower <= 0)
        assert r.date >= dt.date(2020, 7, 1)
