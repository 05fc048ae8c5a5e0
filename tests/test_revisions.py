"""Revised statistics against expected rows worked out by hand."""

from __future__ import annotations

from rollstats.operators import revised_statistics

SCHEMA = "municipality string, window_end string, measure string, province string, current long, avg long, stddev long"


def test_only_changed_values_count(spark):
    old = [("A", "d1", "cases", "P", 5, 5, 0), ("A", "d2", "cases", "P", 5, 5, 0), ("B", "d1", "cases", "P", 1, 1, 0)]
    new = [("A", "d1", "cases", "P", 5, 6, 0), ("A", "d2", "cases", "Q", 5, 5, 0), ("C", "d1", "cases", "P", 1, 1, 0)]
    got = revised_statistics(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA))
    assert [tuple(r) for r in got.collect()] == [("A", "d1", "cases", 5, 5, 5, 6, 0, 0)]
