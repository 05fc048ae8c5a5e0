"""Rolling statistics on small hand-built report rows, against worked-out
expected rows and against a brute-force model in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from rollstats import operators as ops
from rollstats.schema import MEASURES

COLS = "date string, municipality string, province string, type string, number int"
OUT = ["window_end", "date", "municipality", "province", "n_days",
       "hospital_admissions", "hospital_admissions_avg", "hospital_admissions_stddev",
       "cases", "cases_avg", "cases_stddev", "deaths", "deaths_avg", "deaths_stddev"]


def reports(spark, rows):
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, COLS).withColumn("date", F.to_date("date"))


def stats_rows(spark, rows, **kw):
    df = ops.rolling_statistics(ops.daily_totals(reports(spark, rows)), **kw)
    return sorted(tuple(str(v) for v in r) for r in df.select(*OUT).collect())


def parse(block):
    return sorted(tuple(line.split(",")) for line in block.strip().splitlines())


def test_consecutive_days_warm_up_and_trailing(spark):
    rows = [(f"2020-07-0{d}", "Alpha", "North", "Totaal", 10 * d) for d in range(1, 9)]
    rows += [("2020-07-01", "Alpha", "North", "Ziekenhuisopname", 3), ("2020-07-08", "Alpha", "North", "Ziekenhuisopname", 9),
             ("2020-07-02", "Alpha", "North", "Overleden", 1)]
    expected = """
2020-07-01,2020-07-01,Alpha,North,1,3,3,0,10,10,0,0,0,0
2020-07-02,2020-07-02,Alpha,North,2,0,1,1,20,15,5,1,0,0
2020-07-03,2020-07-03,Alpha,North,3,0,1,1,30,20,8,0,0,0
2020-07-04,2020-07-04,Alpha,North,4,0,0,1,40,25,11,0,0,0
2020-07-05,2020-07-05,Alpha,North,5,0,0,1,50,30,14,0,0,0
2020-07-06,2020-07-06,Alpha,North,6,0,0,1,60,35,17,0,0,0
2020-07-07,2020-07-07,Alpha,North,7,0,0,1,70,40,20,0,0,0
2020-07-08,2020-07-08,Alpha,North,7,9,1,3,80,50,20,0,0,0
2020-07-09,2020-07-08,Alpha,North,6,9,1,3,80,55,17,0,0,0
2020-07-10,2020-07-08,Alpha,North,5,9,1,3,80,60,14,0,0,0
2020-07-11,2020-07-08,Alpha,North,4,9,2,3,80,65,11,0,0,0
2020-07-12,2020-07-08,Alpha,North,3,9,3,4,80,70,8,0,0,0
2020-07-13,2020-07-08,Alpha,North,2,9,4,4,80,75,5,0,0,0
2020-07-14,2020-07-08,Alpha,North,1,9,9,0,80,80,0,0,0,0
"""
    assert stats_rows(spark, rows) == parse(expected)


def test_duplicates_missing_number_gap_and_negative(spark):
    rows = [("2020-07-01", "Beta", "South", "Totaal", 4), ("2020-07-01", "Beta", "South", "Totaal", 4),
            ("2020-07-02", "Beta", "South", "Totaal", None), ("2020-07-05", "Beta", "South", "Totaal", -13)]
    expected = """
2020-07-01,2020-07-01,Beta,South,1,0,0,0,8,8,0,0,0,0
2020-07-02,2020-07-02,Beta,South,2,0,0,0,0,4,4,0,0,0
2020-07-03,2020-07-02,Beta,South,2,0,0,0,0,4,4,0,0,0
2020-07-04,2020-07-02,Beta,South,2,0,0,0,0,4,4,0,0,0
2020-07-05,2020-07-05,Beta,South,3,0,0,0,-13,-1,8,0,0,0
2020-07-06,2020-07-05,Beta,South,3,0,0,0,-13,-1,8,0,0,0
2020-07-07,2020-07-05,Beta,South,3,0,0,0,-13,-1,8,0,0,0
2020-07-08,2020-07-05,Beta,South,2,0,0,0,-13,-6,6,0,0,0
2020-07-09,2020-07-05,Beta,South,1,0,0,0,-13,-13,0,0,0,0
2020-07-10,2020-07-05,Beta,South,1,0,0,0,-13,-13,0,0,0,0
2020-07-11,2020-07-05,Beta,South,1,0,0,0,-13,-13,0,0,0,0
"""
    assert stats_rows(spark, rows) == parse(expected)


def test_empty_and_null_municipality_share_a_key_and_smallest_province(spark):
    rows = [("2020-07-01", "", "South", "Totaal", 2), ("2020-07-01", None, "North", "Totaal", 5),
            ("2020-07-02", "", "West", "Overleden", 1)]
    got = stats_rows(spark, rows)
    assert got[0] == ("2020-07-01", "2020-07-01", "", "North", "1", "0", "0", "0", "7", "7", "0", "0", "0", "0")
    assert got[-1] == ("2020-07-08", "2020-07-02", "", "West", "1", "0", "0", "0", "0", "0", "0", "1", "1", "0")
    assert len(got) == 8


def test_truncation_boundary_is_exact(spark):
    rows = [(f"2020-07-0{d}", "Gamma", "P", "Totaal", n) for d, n in zip(range(1, 6), [0, 0, 5, 0, 0])]
    got = {r[0]: r for r in stats_rows(spark, rows)}
    assert got["2020-07-05"][9:11] == ("1", "2")


def test_values_near_32_bit_limit_do_not_overflow(spark):
    big = 2147483647
    rows = [(f"2020-07-0{d}", "Delta", "P", "Totaal", big) for d in (1, 2, 3)]
    got = {r[0]: r for r in stats_rows(spark, rows)}
    assert got["2020-07-03"][8:11] == (str(big), str(big), "0")
    # Mixed signs near the limit: stddev of (+max, -max) is max.
    rows = [("2020-07-01", "Eps", "P", "Totaal", big), ("2020-07-02", "Eps", "P", "Totaal", -big)]
    got = {r[0]: r for r in stats_rows(spark, rows)}
    assert got["2020-07-02"][8:11] == (str(-big), "0", str(big))


def brute_force(rows, size, slide=1, align=0):
    """Exact window statistics from first principles, in Python."""
    daily = {}
    for d, m, p, t, n in rows:
        key = (m or "", dt.date.fromisoformat(d))
        entry = daily.setdefault(key, {"p": None, "hospital_admissions": 0, "cases": 0, "deaths": 0})
        prov = p or ""
        entry["p"] = prov if entry["p"] is None else min(entry["p"], prov)
        measure = {"Totaal": "cases", "Ziekenhuisopname": "hospital_admissions", "Overleden": "deaths"}[t]
        entry[measure] += n or 0
    out = []
    munis = {m for m, _ in daily}
    for m in munis:
        dates = sorted(d for mm, d in daily if mm == m)
        ends = {d + dt.timedelta(days=k) for d in dates for k in range(size)}
        for e in sorted(ends):
            if ((e - dt.date(1970, 1, 1)).days - align) % slide:
                continue
            inside = [d for d in dates if e - dt.timedelta(days=size - 1) <= d <= e]
            if not inside:
                continue
            last = max(inside)
            n = len(inside)
            row = [str(e), str(last), m, daily[(m, last)]["p"], str(n)]
            for meas in MEASURES:
                xs = [daily[(m, d)][meas] for d in inside]
                s, q = sum(xs), sum(x * x for x in xs)
                avg = (abs(s) // n) * (1 if s >= 0 else -1)
                std = math.isqrt(n * q - s * s) // n
                row += [str(daily[(m, last)][meas]), str(avg), str(std)]
            out.append(tuple(row))
    return sorted(out)


@pytest.mark.parametrize("size,slide", [(7, 1), (14, 1), (7, 7), (3, 2)])
def test_matches_brute_force_on_random_series(spark, size, slide):
    rng = random.Random(size * 100 + slide)
    types = ["Totaal", "Ziekenhuisopname", "Overleden"]
    rows = []
    for m in ["A", "B", "", None, "C "]:
        day = dt.date(2020, 3, 1)
        for _ in range(40):
            day += dt.timedelta(days=rng.choice([1, 1, 1, 2, 3, 9]))
            for _ in range(rng.randint(1, 4)):
                number = rng.choice([None, 0, 1, 5, -3, 120, rng.randint(-50, 5000)])
                rows.append((day.isoformat(), m, rng.choice(["P1", "P2", None]), rng.choice(types), number))
    got = stats_rows(spark, rows, size=size, slide=slide, align=0)
    assert got == brute_force(rows, size, slide, 0)


def test_trailing_rows_are_windows_ending_on_their_date(spark):
    rng = random.Random(7)
    rows = [((dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 60))).isoformat(), rng.choice("XY"),
             "P", "Totaal", rng.randint(-5, 50)) for _ in range(200)]
    daily = ops.daily_totals(reports(spark, rows))
    trailing = ops.trailing_statistics(daily)
    rolling = ops.rolling_statistics(daily).where("window_end = date").drop("window_end")
    a = sorted(map(tuple, trailing.select(*rolling.columns).collect()))
    b = sorted(map(tuple, rolling.collect()))
    assert a == b


def test_float_moments_match_python(spark):
    rows = [("2020-07-01", "Z", "P", "Totaal", 1), ("2020-07-02", "Z", "P", "Totaal", 2),
            ("2020-07-04", "Z", "P", "Totaal", 4)]
    daily = ops.daily_totals(reports(spark, rows))
    got = {str(r["window_end"]): r for r in ops.rolling_moments_float(daily).collect()}
    r = got["2020-07-04"]
    xs = [1, 2, 4]
    mean = sum(xs) / 3
    assert math.isclose(r["cases_mean"], mean, rel_tol=1e-12)
    assert math.isclose(r["cases_stddev_pop"], math.sqrt(sum((x - mean) ** 2 for x in xs) / 3), rel_tol=1e-12)
    assert got["2020-07-01"]["cases_stddev_pop"] == 0.0
