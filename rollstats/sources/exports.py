"""CSV exports of daily totals and rolling statistics, and reading them back.

Writing: every cell is text; dates become the UTC instant text of their
midnight at +02:00; empty text is an empty (unquoted) cell; cells holding a
comma, double quote or line break are quoted with inner quotes doubled; no
whitespace is trimmed. The data is written in parallel, one file per task,
and the folder holds exactly one header line: the header is its own first
part file, so concatenating the part files in name order gives one CSV file.

Reading back an export of this library strips that header row; reading
exports from elsewhere binds the 12 statistics columns by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstats.functions.timefmt import format_instant, instant_text_to_date, is_instant_text
from rollstats.schema import (
    EXPORT_MEASURE_NAMES,
    MEASURES,
    STATISTICS_EXPORT_SCHEMA,
    daily_export_columns,
    statistics_export_columns,
)

# Writer options that keep cell text exactly as it is.
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reader options matching CSV_WRITE_OPTIONS; quoted line breaks need multiLine.
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def statistics_export_frame(stats: DataFrame, key: str = "municipality", carry: str = "province") -> DataFrame:
    """The 12 text columns of a statistics export from a statistics table."""
    cols = [format_instant("date").alias("Date"), F.col(key).alias("Municipality"), F.col(carry).alias("Province")]
    for m in MEASURES:
        name = EXPORT_MEASURE_NAMES[m]
        cols += [F.col(m).cast("string").alias(name), F.col(f"{m}_avg").cast("string").alias(f"{name}Avg"),
                 F.col(f"{m}_stddev").cast("string").alias(f"{name}StdDev")]
    return stats.select(*cols)


def daily_export_frame(daily: DataFrame, key: str = "municipality", carry: str = "province") -> DataFrame:
    """The 6 text columns of a daily totals export from a daily totals table."""
    cols = [format_instant("date").alias("Date"), F.col(key).alias("Municipality"), F.col(carry).alias("Province")]
    cols += [F.col(m).cast("string").alias(EXPORT_MEASURE_NAMES[m]) for m in MEASURES]
    return daily.select(*cols)


def write_csv_folder(frame: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write text columns as a CSV folder whose first part file is the one header line."""
    spark = frame.sparkSession
    schema = T.StructType([T.StructField(c, T.StringType()) for c in frame.columns])
    header = spark.createDataFrame([tuple(frame.columns)], schema)
    header.union(frame.select(*[F.col(c).cast("string") for c in frame.columns])).write.mode(mode).options(
        **CSV_WRITE_OPTIONS
    ).csv(path, header=False)


def read_csv_folder(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a folder written by ``write_csv_folder`` back as text cells.

    The header row is dropped (the first column of a data row never equals its
    own name) and empty cells come back as ''.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path, header=False)
    first = columns[0]
    return raw.where(F.col(first).isNull() | (F.col(first) != F.lit(first))).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]
    )


def export_statistics(stats: DataFrame, path: str, key: str = "municipality", carry: str = "province") -> None:
    write_csv_folder(statistics_export_frame(stats, key, carry), path)


def export_daily_totals(daily: DataFrame, path: str, key: str = "municipality", carry: str = "province") -> None:
    write_csv_folder(daily_export_frame(daily, key, carry), path)


def read_statistics_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a statistics export written by this library as its 12 text columns."""
    return read_csv_folder(spark, path, statistics_export_columns())


def read_daily_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a daily totals export written by this library as its 6 text columns."""
    return read_csv_folder(spark, path, daily_export_columns())


def read_statistics_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read statistics CSV files, binding the 12 columns by header name and
    casting them to the export schema.

    Files may each start with a header, or one header line may stand for the
    whole folder. A file without a header takes the folder's only layout; if
    the layouts differ it fails the read, as does a missing column.
    """
    names = statistics_export_columns()
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path, header=False)
    rows = raw.select(F.col("_metadata.file_path").alias("_file"), F.array(*raw.columns).alias("_cells"))
    is_header = F.forall(F.array(*map(F.lit, names)), lambda n: F.coalesce(F.array_contains(F.col("_cells"), n), F.lit(False)))
    headers = rows.where(is_header).select("_file", F.col("_cells").alias("_names")).distinct()
    layouts = [r["_names"] for r in headers.select("_names").distinct().limit(2).collect()]
    if not layouts:
        raise ValueError(f"no header with the columns {names} in {path}")
    data = rows.where(~is_header)
    if len(layouts) == 1:
        bound = data.withColumn("_names", F.array(*map(F.lit, layouts[0])))
    else:
        bound = data.join(headers, "_file", "left").withColumn(
            "_names", F.coalesce("_names", F.raise_error(F.concat(F.lit("no header in "), "_file")).cast("array<string>"))
        )
    cell = lambda name: F.element_at("_cells", F.array_position("_names", name).cast("int"))
    return bound.select(*[cell(f.name).cast(f.dataType).alias(f.name) for f in STATISTICS_EXPORT_SCHEMA.fields])


def checked_exports(exports: DataFrame) -> DataFrame:
    """The export rows, failing the job on Date text that is not an export instant."""
    bad = F.col("Date").isNull() | ~is_instant_text("Date")
    message = F.concat(F.lit("not an export instant: "), F.coalesce(F.col("Date"), F.lit("NULL")))
    return exports.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def typed_statistics(exports: DataFrame, date: Column | None = None) -> DataFrame:
    """Typed rows of an export with the true report date.

    ``date`` defaults to the date part of the Date instant moved to +02:00
    (2020-06-30T22:00:00.000Z is 2020-07-01). Date text that is not an instant
    of the export form fails the job. NULL municipality or province become ''.
    """
    checked = checked_exports(exports)
    date = instant_text_to_date("Date") if date is None else date
    cols = [date.alias("date"),
            F.coalesce(F.col("Municipality"), F.lit("")).alias("municipality"),
            F.coalesce(F.col("Province"), F.lit("")).alias("province")]
    for m in MEASURES:
        name = EXPORT_MEASURE_NAMES[m]
        cols += [F.col(name).cast("long").alias(m), F.col(f"{name}Avg").cast("long").alias(f"{m}_avg"),
                 F.col(f"{name}StdDev").cast("long").alias(f"{m}_stddev")]
    return checked.select(*cols)
