"""Batch jobs over a folder of stored tables.

Each job takes a session and the tables folder (``<folder>/<table>.parquet``)
and returns a DataFrame; nothing is collected. Jobs that write files put them
in a new folder below the session's checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstats import operators as ops
from rollstats.operators import lateness
from rollstats.operators.tasks import tasks_for
from rollstats.functions.timefmt import instant_text_date_part, instant_text_to_date
from rollstats.session import scratch_path
from rollstats.sources import exports, feed
from rollstats.sources.report_csv import reports_from_contents
from rollstats.sources.tables import read_case_reports, read_feed_lines, read_report_files, read_stat_exports

# Municipalities and cutoff of the trend chart on the stored tables.
TREND_MUNICIPALITIES = ("Veldhaven", "Oosterbrug", "Kwelderum")
TREND_CUTOFF = "2020-07-01"
# Municipalities of the trend computed straight from the reports.
REPORT_TREND_MUNICIPALITIES = ("Veldhaven", "Zandaveen", 'Veenaveen, "De Hoek"')

KEY = "municipality"
CARRY = ("province",)


def municipality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_totals(read_case_reports(spark, tables_dir), key=KEY, carry="province")


# --- daily totals and per-municipality summaries ----------------------------------------------

def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-to-wide daily totals per municipality and date."""
    return municipality_daily(spark, tables_dir)


def latest_per_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's latest daily row."""
    return ops.latest_per_key(municipality_daily(spark, tables_dir), KEY, CARRY)


def municipality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-history latest counts and truncated moments per municipality."""
    return ops.key_summary(municipality_daily(spark, tables_dir), KEY, CARRY)


def national_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals over all municipalities with the number reporting."""
    return ops.national_daily_totals(read_case_reports(spark, tables_dir), key=KEY)


def province_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per province (each row's own province)."""
    return ops.daily_totals(read_case_reports(spark, tables_dir), key="province", carry=None)


# --- rolling windows ---------------------------------------------------------------------------

def rolling_statistics(spark: SparkSession, tables_dir: str, size: int = 7) -> DataFrame:
    """Latest counts and truncated mean and stddev per municipality and sliding window."""
    return ops.rolling_statistics(municipality_daily(spark, tables_dir), (KEY,), CARRY, size=size)


def fortnight_rolling_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling statistics over 14-day windows sliding by one day."""
    return rolling_statistics(spark, tables_dir, size=14)


def weekly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumbling 7-day windows ending on Thursdays (aligned like the sliding ones)."""
    return ops.rolling_statistics(municipality_daily(spark, tables_dir), (KEY,), CARRY, size=7, slide=7, align=0)


def province_rolling_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling statistics keyed by province."""
    daily = province_daily_totals(spark, tables_dir)
    return ops.rolling_statistics(daily, ("province",), (), size=7)


def national_rolling_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling statistics of the national daily totals."""
    daily = national_daily_totals(spark, tables_dir)
    return ops.rolling_statistics(daily, (), (), size=7)


def rolling_moments_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untruncated rolling mean and population stddev as doubles."""
    return ops.rolling_moments_float(municipality_daily(spark, tables_dir), KEY, size=7)


def trailing_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7-day statistics on each reported day."""
    return ops.trailing_statistics(municipality_daily(spark, tables_dir), KEY, CARRY)


def latest_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7-day statistics on each municipality's latest report date."""
    return ops.trailing_statistics(municipality_daily(spark, tables_dir), KEY, CARRY, latest_only=True)


def peak_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each municipality's window with the highest truncated mean of cases."""
    return ops.peak_windows(rolling_statistics(spark, tables_dir), KEY, "cases")


def statistics_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling statistics stacked by measure."""
    return ops.statistics_long_form(rolling_statistics(spark, tables_dir), KEY, CARRY)


def statistics_revisions(spark: SparkSession, tables_dir: str, cut: str = "2020-12-01 00:00:00+00:00") -> DataFrame:
    """Statistics reported from the rows published before ``cut`` that later
    publications changed, with the old and the new values."""
    reports = read_case_reports(spark, tables_dir)
    known = reports.where(F.col("published_at") < F.lit(cut).cast("timestamp"))
    # The same number of tasks keeps a municipality's old and new statistics in one task.
    tasks = tasks_for(reports)
    old, new = (
        ops.statistics_long_form(ops.rolling_statistics(ops.daily_totals(r, key=KEY, carry="province", tasks=tasks)), KEY, CARRY)
        for r in (known, reports)
    )
    return ops.revised_statistics(old, new, KEY)


def statistics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the rolling statistics over all publications, with the time it was valid."""
    return ops.statistics_history(read_case_reports(spark, tables_dir))


def rising_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each date, the ten municipalities whose 7-day mean of cases rose most in a week."""
    return ops.rising_keys(trailing_statistics(spark, tables_dir), KEY)


def trend_from_reports(spark: SparkSession, tables_dir: str,
                       municipalities: Sequence[str] = REPORT_TREND_MUNICIPALITIES,
                       cutoff: str | dt.date = TREND_CUTOFF) -> DataFrame:
    """Trend rows straight from the reports: statistics over all dates, then
    the chosen municipalities from the cutoff on."""
    stats = rolling_statistics(spark, tables_dir)
    return ops.trend_series(stats, municipalities, cutoff, KEY, leading=("window_end",))


def late_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a zero-lateness report stream (one batch per publication) leaves
    out of at least one window, with how many windows each misses."""
    return lateness.late_report_rows(read_case_reports(spark, tables_dir), delay_days=0, size=7)


def watermark_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a report stream would lose under each watermark delay."""
    return lateness.delay_report(read_case_reports(spark, tables_dir))


# --- data quality ------------------------------------------------------------------------------

def province_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities reported under two or more provinces."""
    return ops.province_conflicts(read_case_reports(spark, tables_dir), KEY, "province")


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows occurring more than once."""
    return ops.duplicate_reports(read_case_reports(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days inside each municipality's series."""
    return ops.series_gaps(municipality_daily(spark, tables_dir), KEY)


# --- exports and the trend chart ---------------------------------------------------------------

def statistics_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the 12-column statistics CSV and return it read back as text."""
    path = path or scratch_path(spark, "statistics-export")
    exports.export_statistics(rolling_statistics(spark, tables_dir), path)
    return exports.read_statistics_export(spark, path)


def daily_totals_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the 6-column daily totals CSV and return it read back as text."""
    path = path or scratch_path(spark, "daily-export")
    exports.export_daily_totals(municipality_daily(spark, tables_dir), path)
    return exports.read_daily_export(spark, path)


def statistics_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported statistics as typed rows with the true report date."""
    return exports.typed_statistics(read_stat_exports(spark, tables_dir))


def municipality_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct municipalities of the exports with their facet position."""
    return ops.ordered_levels(read_stat_exports(spark, tables_dir), "Municipality").withColumnRenamed(
        "Municipality", "municipality"
    )


def trend_report(spark: SparkSession, tables_dir: str,
                 municipalities: Sequence[str] = TREND_MUNICIPALITIES,
                 cutoff: str | dt.date = TREND_CUTOFF) -> DataFrame:
    """Trend series from exported statistics, ordered for the chart facets."""
    typed = exports.typed_statistics(read_stat_exports(spark, tables_dir))
    return ops.facet_order(ops.trend_series(typed, municipalities, cutoff, KEY))


def trend_report_as_notebook(spark: SparkSession, tables_dir: str,
                             municipalities: Sequence[str] = TREND_MUNICIPALITIES,
                             cutoff: str | dt.date = TREND_CUTOFF) -> DataFrame:
    """As trend_report, but with dates read from the first ten characters of
    the UTC text, as a reader that ignores the time of day sees them (one day
    before the true report date)."""
    raw = read_stat_exports(spark, tables_dir)
    typed = exports.typed_statistics(raw, date=instant_text_date_part("Date"))
    return ops.facet_order(ops.trend_series(typed, municipalities, cutoff, KEY))


def trend_long_form(spark: SparkSession, tables_dir: str,
                    municipalities: Sequence[str] = TREND_MUNICIPALITIES,
                    cutoff: str | dt.date = TREND_CUTOFF) -> DataFrame:
    """Trend rows with Cases and CasesAvg stacked into Measurement / Value;
    the other export columns are kept, Date as the report date."""
    checked = exports.checked_exports(read_stat_exports(spark, tables_dir))
    dated = checked.withColumn("date", instant_text_to_date("Date"))
    kept = ops.keep_since(ops.keep_keys(dated, "Municipality", municipalities), "date", cutoff)
    ids = ["date", "Municipality", "Province", "HospitalAdmissions", "HospitalAdmissionsAvg",
           "HospitalAdmissionsStdDev", "CasesStdDev", "Deaths", "DeathsAvg", "DeathsStdDev"]
    return ops.long_form(kept, ids, ["Cases", "CasesAvg"])


# --- raw report files --------------------------------------------------------------------------

def validate_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem that rejects a raw report file."""
    return feed.validate_report_files(read_feed_lines(spark, tables_dir))


def file_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw report file: publication date, header, counts and validity."""
    return feed.file_validation_summary(read_feed_lines(spark, tables_dir))


# --- whole report files ------------------------------------------------------------------------

def csv_scan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed report rows of whole CSV files; any bad record fails the run."""
    return reports_from_contents(read_report_files(spark, tables_dir))


def csv_rolling_statistics(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Report CSV files in, statistics CSV out, returned read back as text."""
    path = path or scratch_path(spark, "csv-statistics")
    exports.export_statistics(ops.rolling_statistics(ops.daily_totals(csv_scan_reports(spark, tables_dir))), path)
    return exports.read_statistics_export(spark, path)


def csv_trend_report(spark: SparkSession, tables_dir: str,
                     municipalities: Sequence[str] = TREND_MUNICIPALITIES,
                     cutoff: str | dt.date = TREND_CUTOFF) -> DataFrame:
    """The trend series of report CSV files, by way of the exported statistics folder."""
    path = scratch_path(spark, "csv-statistics")
    csv_rolling_statistics(spark, tables_dir, path)
    typed = exports.typed_statistics(exports.read_statistics_csv(spark, path))
    return ops.facet_order(ops.trend_series(typed, municipalities, cutoff, KEY))
