"""Data-quality views of the report rows: repeats, province conflicts, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollstats.functions.measures import key_text
from rollstats.session import scratch_path

REPORT_VALUE_COLUMNS = ("date", "municipality", "province", "type", "number", "number_cumulative")


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Groups of report rows equal in all six report values (NULL equal to NULL),
    with at least two rows: the values, the copy count and the first and last
    publication instants."""
    return (
        reports.groupBy(*REPORT_VALUE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
        .where(F.col("copies") >= 2)
    )


def province_conflicts(reports: DataFrame, key: str = "municipality", attr: str = "province") -> DataFrame:
    """Keys whose rows carry at least two distinct non-NULL values of ``attr``.

    Rows are first counted per ``(key, value)``, so only distinct values (not
    rows) reach the per-key list.
    """
    per_value = reports.groupBy(key_text(key).alias(key), F.col(attr)).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_value.groupBy(key)
        .agg(
            F.count(attr).cast("int").alias(f"n_{attr}s"),
            F.sort_array(F.collect_list(attr)).alias(f"{attr}s"),
            F.sum("_rows").alias("n_rows"),
        )
        .where(F.col(f"n_{attr}s") >= 2)
    )


def series_gaps(dates: DataFrame, key: str = "municipality") -> DataFrame:
    """Maximal runs of missing calendar dates between a key's first and last
    present dates: gap_start, gap_end (inclusive) and gap_days.

    ``dates`` holds present ``(key, date)`` pairs, such as the daily totals.
    """
    w = Window.partitionBy(key).orderBy("date")
    nxt = F.lead("date").over(w)
    with_next = dates.select(key, "date", nxt.alias("_next"))
    return with_next.where(F.datediff("_next", "date") > 1).select(
        key,
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "date") - 1).cast("int").alias("gap_days"),
    )


def ordered_levels(df: DataFrame, col: str, name: str = "level") -> DataFrame:
    """Distinct values of ``col`` (NULL as '') with their 1-based position in
    ascending binary order.

    The distinct values are range-partitioned and written once with their
    partition's number, so that all later steps see the same ranges. They are
    numbered inside each partition; the per-partition counts (one row per
    partition) are turned into offsets and broadcast back. No step gathers all
    values in one task.
    """
    keys = df.select(key_text(col).alias(col)).distinct()
    path = scratch_path(df.sparkSession, "levels")
    keys.repartitionByRange(col).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.schema(f"`{col}` string, _part int").parquet(path)
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(col)))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_part").select(col, (F.col("_off") + F.col("_pos")).cast("int").alias(name))
