"""Command-line jobs, for ``spark-submit`` or ``python -m rollstats.plans.cli``.

    rolling-statistics --input REPORT_CSV_PATH --output FOLDER [--size 7]
        Read report CSV files (header-bound columns, bad input fails the job),
        compute the rolling statistics and write the 12-column CSV export.

    trend-report --input STATISTICS_CSV_PATH --output FOLDER
        [--municipality NAME ...] [--cutoff yyyy-MM-dd]
        Read statistics CSV files and write the chart-ready trend table as CSV.

Paths may be any file system Spark can reach (local, HDFS, object stores).
"""

from __future__ import annotations

import argparse

from rollstats import operators as ops
from rollstats.plans.jobs import TREND_CUTOFF, TREND_MUNICIPALITIES
from rollstats.session import build_session
from rollstats.sources import exports
from rollstats.sources.report_csv import read_report_csv


def rolling_statistics_files(spark, input_path: str, output_path: str, size: int = 7) -> None:
    reports = read_report_csv(spark, input_path)
    stats = ops.rolling_statistics(ops.daily_totals(reports), size=size)
    exports.export_statistics(stats, output_path)


def trend_report_files(spark, input_path: str, output_path: str, municipalities, cutoff) -> None:
    typed = exports.typed_statistics(exports.read_statistics_csv(spark, input_path))
    trend = ops.facet_order(ops.trend_series(typed, municipalities, cutoff))
    text = trend.select(*[trend[c].cast("string").alias(c) for c in trend.columns])
    exports.write_csv_folder(text, output_path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rollstats")
    sub = parser.add_subparsers(dest="job", required=True)
    roll = sub.add_parser("rolling-statistics")
    roll.add_argument("--input", required=True)
    roll.add_argument("--output", required=True)
    roll.add_argument("--size", type=int, default=7)
    trend = sub.add_parser("trend-report")
    trend.add_argument("--input", required=True)
    trend.add_argument("--output", required=True)
    trend.add_argument("--municipality", action="append")
    trend.add_argument("--cutoff", default=TREND_CUTOFF)
    args = parser.parse_args(argv)
    spark = build_session(f"rollstats-{args.job}")
    if args.job == "rolling-statistics":
        rolling_statistics_files(spark, args.input, args.output, args.size)
    else:
        trend_report_files(spark, args.input, args.output, args.municipality or list(TREND_MUNICIPALITIES), args.cutoff)


if __name__ == "__main__":
    main()
