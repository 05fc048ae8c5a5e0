"""How many tasks share the rows of a job.

By itself, Spark merges shuffle partitions until each holds tens of compressed
megabytes. Report rows shrink to a few bytes each, so such a partition takes
gigabytes once its rows are sorted, summed and turned into windows. These jobs
therefore deal their rows to a number of tasks that grows with the rows, and a
task's memory stays the same however large the tables are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000
# Fewer rows than this aren't worth a task of their own.
LEAST_ROWS = 20_000
# Up to so many partitions, Spark writes rows straight to their partition's file;
# with more it first gathers them in memory. Packed files give scans many rows a task.
DIRECT_PARTITIONS = 200


def tasks_for(rows: DataFrame) -> int:
    """Number of tasks for work on these rows; counts them."""
    return tasks_for_count(rows.sparkSession, rows.count())


def tasks_for_count(spark: SparkSession, count: int) -> int:
    """Number of tasks for work on so many rows."""
    spread = min(spark.sparkContext.defaultParallelism, count // LEAST_ROWS)
    return max(1, spread, -(-count // ROWS_PER_TASK))


def deal_scanned(rows: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """Rows just read, dealt to tasks by the columns."""
    return rows.repartition(min(tasks, DIRECT_PARTITIONS), *columns)
