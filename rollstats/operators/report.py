"""Chart-ready trend tables: chosen keys from a cutoff, a mean +- stddev band and logs.

The trend chart shows, per municipality, the latest day's cases as points,
the truncated 7-day mean as a line and a band of one standard deviation
around it, on a base-10 log axis. These operators produce the table behind
it: one date-ordered series per municipality, municipalities in binary order
(the facet order).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstats.functions.values import log10_positive


def keep_keys(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is exactly one of ``keys`` (case-sensitive, untrimmed)."""
    return df.where(F.col(col).isin(list(keys)))


def keep_since(df: DataFrame, col: str, cutoff: str | dt.date) -> DataFrame:
    """Rows dated on or after the cutoff."""
    return df.where(F.col(col) >= F.lit(cutoff).cast("date"))


def stddev_band(df: DataFrame, avg: str, stddev: str, lower: str = "lower", upper: str = "upper") -> DataFrame:
    """avg - stddev and avg + stddev from the truncated integers; lower may be negative."""
    return df.withColumns({lower: F.col(avg) - F.col(stddev), upper: F.col(avg) + F.col(stddev)})


def with_log10(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``log10_<c>`` for each column, NULL where the value is not positive."""
    return df.withColumns({f"log10_{c}": log10_positive(c) for c in cols})


def trend_series(stats: DataFrame, municipalities: Sequence[str], cutoff: str | dt.date,
                 key: str = "municipality", leading: Sequence[str] = ()) -> DataFrame:
    """Trend rows of typed statistics (columns ``date``, key, ``cases``,
    ``cases_avg``, ``cases_stddev``): kept keys from the cutoff, with the band
    and logs. ``leading`` columns are put first. Unordered."""
    kept = keep_since(keep_keys(stats, key, municipalities), "date", cutoff)
    banded = stddev_band(kept, "cases_avg", "cases_stddev")
    logs = ("cases", "cases_avg", "lower", "upper")
    out = with_log10(banded, logs)
    return out.select(*leading, key, "date", "cases", "cases_avg", "lower", "upper", *[f"log10_{c}" for c in logs])


def facet_order(df: DataFrame, key: str = "municipality") -> DataFrame:
    """One date-ordered series per key, keys in binary order (a global sort)."""
    return df.orderBy(F.col(key).asc(), F.col("date").asc())


def long_form(df: DataFrame, ids: Sequence[str], values: Sequence[str],
              name: str = "Measurement", value: str = "Value") -> DataFrame:
    """Stack ``values`` into ``name`` / ``value`` rows, keeping ``ids``."""
    return df.unpivot(list(ids), list(values), name, value)
