"""DataFrame -> DataFrame operators on report rows, daily totals and statistics."""

from rollstats.operators.daily import daily_totals, latest_per_key, national_daily_totals
from rollstats.operators.quality import duplicate_reports, ordered_levels, province_conflicts, series_gaps
from rollstats.operators.report import facet_order, keep_keys, keep_since, long_form, stddev_band, trend_series, with_log10
from rollstats.operators.rolling import (
    rolling_moments_float,
    rolling_statistics,
    statistics_from_sums,
    trailing_statistics,
    window_sums,
)
from rollstats.operators.summary import key_summary, peak_windows, revised_statistics, rising_keys, statistics_long_form

__all__ = [
    "daily_totals",
    "duplicate_reports",
    "facet_order",
    "keep_keys",
    "keep_since",
    "key_summary",
    "latest_per_key",
    "long_form",
    "national_daily_totals",
    "ordered_levels",
    "peak_windows",
    "province_conflicts",
    "revised_statistics",
    "rising_keys",
    "rolling_moments_float",
    "rolling_statistics",
    "series_gaps",
    "statistics_from_sums",
    "statistics_long_form",
    "stddev_band",
    "trailing_statistics",
    "trend_series",
    "window_sums",
    "with_log10",
]
