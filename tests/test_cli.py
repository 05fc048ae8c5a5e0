"""The file-to-file job: report CSV files in, statistics CSV out."""

from __future__ import annotations

import os
import tempfile

import pytest

from rollstats.plans import jobs
from rollstats.plans.cli import rolling_statistics_files, trend_report_files
from rollstats.sources import exports
from rollstats.sources.report_csv import read_report_csv

# A made-up report file.
GOOD = "\n".join([
    "Datum,Gemeentenaam,Provincienaam,Type,Aantal,AantalCumulatief,Extra",
    "2020-07-01,Alpha,North,Totaal,10,10,x",
    "2020-07-02,Alpha,North,Totaal,20,30,x",
    '2020-07-02,"Nuenen, ""Gerwen""",South,Overleden,,,x',
]) + "\n"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_to_csv(spark):
    root = tempfile.mkdtemp(prefix="cli-test-")
    _write(os.path.join(root, "in"), "a.csv", GOOD)
    rolling_statistics_files(spark, os.path.join(root, "in"), os.path.join(root, "out"))
    back = exports.read_statistics_export(spark, os.path.join(root, "out")).collect()
    assert len(back) == 8 + 7
    first = [r for r in back if r.Date == "2020-06-30T22:00:00.000Z"]
    assert [(r.Municipality, r.Cases, r.CasesAvg) for r in first] == [("Alpha", "10", "10")]
    assert any(r.Municipality == 'Nuenen, "Gerwen"' for r in back)
    trend_report_files(spark, os.path.join(root, "out"), os.path.join(root, "trend"), ["Alpha"], "2020-07-01")
    assert spark.read.csv(os.path.join(root, "trend"), header=False).count() == 8 + 1


def test_each_file_binds_by_its_own_header(spark):
    root = tempfile.mkdtemp(prefix="cli-test-")
    _write(root, "a.csv", "Datum,Gemeentenaam,Provincienaam,Type,Aantal,AantalCumulatief\n2020-07-01,A,P,Totaal,1,100\n")
    _write(root, "b.csv", 'Type,AantalCumulatief,Aantal,X,Provincienaam,Gemeentenaam,Datum\r\nTotaal,200,2,,Q,"B\n""b""",2020-07-02\r\n')
    _write(root, "c.csv", "Datum,Gemeentenaam,Provincienaam,Type,Aantal,AantalCumulatief")
    got = sorted((str(r.date), r.municipality, r.province, r.number, r.number_cumulative) for r in read_report_csv(spark, root).collect())
    assert got == [("2020-07-01", "A", "P", 1, 100), ("2020-07-02", 'B\n"b"', "Q", 2, 200)]


def test_statistics_folders_lose_no_row(spark, sf_small):
    frame = exports.statistics_export_frame(jobs.rolling_statistics(spark, sf_small)).repartition(6)
    expected = sorted(map(str, exports.typed_statistics(frame).collect()))
    one, each = (os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "out") for _ in range(2))
    exports.write_csv_folder(frame, one)
    frame.select(*reversed(frame.columns)).write.options(**exports.CSV_WRITE_OPTIONS).csv(each, header=True)
    for path in (one, each):
        assert sorted(map(str, exports.typed_statistics(exports.read_statistics_csv(spark, path)).collect())) == expected


@pytest.mark.parametrize("bad", ["2020-07-01,Alpha,North,totaal,1,1,x", "2020-02-30,Alpha,North,Totaal,1,1,x",
                                 "2020-07-01,Alpha,North,Totaal,1.5,1,x", "2020-07-01,Alpha,North,Totaal,1,abc,x",
                                 "2020-07-02,A,P,Totaal", "", '2020-07-01,"Alpha,North,Totaal,1,1,x'])
def test_bad_input_fails_the_job(spark, bad):
    root = tempfile.mkdtemp(prefix="cli-test-")
    _write(root, "a.csv", GOOD + bad + "\n" + GOOD.splitlines()[1])
    with pytest.raises(Exception):
        read_report_csv(spark, root).collect()
