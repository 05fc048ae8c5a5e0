"""Records of CSV files of any size, found by many tasks at once.

A quoted cell can hold line breaks, so whether a line starts a record depends on
the number of quotes before it in the file. Counting them needs no order of work:

1. The files are read as lines, by as many tasks as they have blocks, and stored
   with their numbers. (A later scan could cut the files at other places.)
2. Each run of about ``RUN`` lines gets the parity of its quotes, and the running
   parity over a file's runs tells which runs begin inside a quoted cell.
3. In runs that neither begin inside one nor hold a line with an odd number of
   quotes, every line is a record. Only the lines of the other runs are shuffled:
   each finds the line that its record started on, perhaps in an earlier run, and
   the lines of a record are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstats.session import scratch_path

RUN = 1024
_RUN_KEY = ["file_name", "block", "run"]


def _stored_lines(spark: SparkSession, path: str, run: int) -> DataFrame:
    """file_name, block (where the task's part of the file begins), line (rising in a block), run, odd, text."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    numbered = lines.select("*", F.floor(F.col("line") / run).alias("run"), (quotes % 2).alias("odd"))
    stored = scratch_path(spark, "csv-lines")
    numbered.write.parquet(stored)
    return spark.read.schema(numbered.schema).parquet(stored)


def _runs_with_long_records(lines: DataFrame) -> DataFrame:
    """The runs that begin inside a quoted cell (``inside`` is 1) or hold a line with an odd number of quotes."""
    runs = lines.groupBy(*_RUN_KEY).agg(F.sum("odd").alias("odd_lines"))
    in_file = Window.partitionBy("file_name")
    before = in_file.orderBy("block", "run").rowsBetween(Window.unboundedPreceding, -1)
    counted = runs.select(
        "*", (F.coalesce(F.sum("odd_lines").over(before), F.lit(0)) % 2).alias("inside"), F.sum("odd_lines").over(in_file).alias("in_file")
    )
    message = F.concat(F.lit("unbalanced quotes in "), "file_name")
    balanced = F.when(F.col("in_file") % 2 == 0, F.lit(True)).otherwise(F.raise_error(message))
    return counted.where(((F.col("odd_lines") > 0) | (F.col("inside") == 1)) & balanced).select(*_RUN_KEY, "inside")


def _put_together(lines: DataFrame) -> DataFrame:
    """The records of lines with ``inside``, whether their run begins inside a quoted cell."""
    in_run = Window.partitionBy(*_RUN_KEY).orderBy("line")
    odd_before = F.coalesce(F.sum("odd").over(in_run.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.struct("block", "line")
    starts = lines.withColumn("start", F.when((F.col("inside") + odd_before) % 2 == 0, place))
    found = starts.withColumn("start", F.last("start", ignorenulls=True).over(in_run))
    earlier = Window.partitionBy("file_name").orderBy("block", "run").rowsBetween(Window.unboundedPreceding, -1)
    last = found.groupBy(*_RUN_KEY).agg(F.max("start").alias("last"))
    carried = last.select(*_RUN_KEY, F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    parts = found.join(carried, _RUN_KEY).withColumn("start", F.coalesce("start", "carried"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    return parts.groupBy("file_name", "start").agg(F.array_join(ordered["text"], "\n").alias("record"))


def read_csv_records(spark: SparkSession, path: str, run: int = RUN) -> DataFrame:
    """The records of all files under ``path``: file_name, start (where it begins; rises through a file), record.

    Lines end with a line feed, and a carriage return before it stays in the
    record. The end of a file's last line starts no record; an empty line is an
    empty record. A file with an odd number of double quotes fails the read. Only a
    single record has to fit into memory.
    """
    lines = _stored_lines(spark, path, run)
    long_runs = _runs_with_long_records(lines)
    single = lines.join(long_runs, _RUN_KEY, "left_anti").select("file_name", F.struct("block", "line").alias("start"), F.col("text").alias("record"))
    return single.unionByName(_put_together(lines.join(long_runs, _RUN_KEY)))

