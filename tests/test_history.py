"""Versions of the statistics equal those computed anew at every publication."""

from __future__ import annotations

import datetime as dt
import random
from rollstats.plans import jobs


def test_last_versions_are_the_statistics(spark, sf_small):
    last = jobs.statistics_history(spark, sf_small).where("valid_to is null").drop("valid_from", "valid_to")
    statistics = jobs.rolling_statistics(spark, sf_small).select(last.columns)
    assert last.exceptAll(statistics).isEmpty() and statistics.exceptAll(last).isEmpty()
