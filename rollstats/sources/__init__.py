"""Readers and writers: stored tables, report CSV files, feed records, exports."""

from rollstats.sources.exports import (
    export_daily_totals,
    export_statistics,
    read_daily_export,
    read_statistics_csv,
    read_statistics_export,
    typed_statistics,
)
from rollstats.sources.report_csv import read_report_csv
from rollstats.sources.tables import read_case_reports, read_feed_lines, read_stat_exports, read_table

__all__ = [
    "export_daily_totals",
    "export_statistics",
    "read_case_reports",
    "read_daily_export",
    "read_feed_lines",
    "read_report_csv",
    "read_stat_exports",
    "read_statistics_csv",
    "read_statistics_export",
    "read_table",
    "typed_statistics",
]
