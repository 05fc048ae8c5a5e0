"""Intermediate tables and small column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstats.session import scratch_path
from rollstats.sources.tables import read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Cuts the lineage with files that every executor can reach, so a lost
    executor never causes the steps before it to run again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def whole_text(column: str | Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def unsigned_hex(column: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))
