"""Readers for the stored tables a job starts from.

A tables folder holds one Parquet dataset per table, named
``<folder>/<table>.parquet``. Only the columns a job selects are read
(Parquet column pruning) and filters on them are pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed report rows: date, municipality, province, type, number,
    number_cumulative, municipality_code, published_at."""
    return read_table(spark, tables_dir, "case_reports")


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw report CSV files, one row per CSV record: file_name, record_no, record."""
    return read_table(spark, tables_dir, "feed_lines")


def read_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole report CSV files, one row per file: file_name, content."""
    return read_table(spark, tables_dir, "report_files")


def read_stat_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rolling statistics as read back with their header (12 columns)."""
    return read_table(spark, tables_dir, "stat_exports")
