"""Records of files that many tasks read, with quoted line breaks across the borders of their parts. All files are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rollstats.sources.csv_records import read_csv_records
from rollstats.sources.report_csv import read_report_csv, reports_from_contents

HEADER = "Datum,Gemeentenaam,Provincienaam,Type,Aantal,AantalCumulatief"


@pytest.fixture
def small_parts(spark):
    """Files are cut into parts of about 2,000 bytes."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2000")
    yield
    spark.conf.set(key, before)


def _records(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    cell = lambda: rng.choice(["plain", "", '"a, b"', '"""q"""', '"one\ntwo"', '"' + "long\n" * rng.choice([5, 900]) + '"', '"\n\n"'])
    return [f"{i},{cell()},{cell()}" if rng.random() < 0.2 else f"{i},x" for i in range(count)]


@pytest.mark.parametrize("run", [1, 7, 1024])
def test_records_across_parts(spark, tmp_path, small_parts, run):
    files = {f"f{seed}.csv": _records(seed, 400) for seed in range(3)} | {"plain.csv": ["a,b", "", "c"], "one.csv": ['"x\ny"']}
    for name, records in files.items():
        (tmp_path / name).write_bytes(("\n".join(records) + "\n" * (name != "one.csv")).encode())
    got = read_csv_records(spark, str(tmp_path), run)
    rows = got.withColumn("file_name", F.regexp_extract("file_name", "[^/]+$", 0)).orderBy("file_name", "start").collect()
    assert {name: [r.record for r in rows if r.file_name == name] for name in files} == files
    assert len({r.start.block for r in rows if r.file_name == "f0.csv"}) > 3


def test_reports_equal_those_of_whole_files(spark, tmp_path, small_parts):
    rng = random.Random(4)
    names = ["A", '"Over,\nal"', '"De ""Hoek"""', '"x\n\n\ny"', ""]
    record = lambda end: f"2020-07-{rng.randint(1, 31):02d},{rng.choice(names)},P,Totaal,{rng.randint(-3, 99)},{end}"
    texts = {f"{i}.csv": end.join([HEADER, *[record(end and "") for _ in range(300)]]) + end for i, end in enumerate(["\n", "\r\n"])}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    whole = reports_from_contents(spark.createDataFrame(list(texts.items()), "file_name string, content string"))
    assert sorted(read_report_csv(spark, str(tmp_path)).collect(), key=str) == sorted(whole.collect(), key=str)


def test_unbalanced_quotes_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"2\n3,4\n')
    with pytest.raises(Exception, match="unbalanced quotes"):
        read_csv_records(spark, str(tmp_path)).collect()
