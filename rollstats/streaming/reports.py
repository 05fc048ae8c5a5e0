"""Rolling statistics and daily totals over report files as they arrive.

A window is closed once an earlier publication held a report dated more than
the allowed delay after the window's end. It is then written once and never
changed; rows published later are left out of it, but still count in those of
their windows that are open. Lateness is judged by ``published_at``, so it makes
no difference how many publications a micro-batch holds, or whether one
publication is spread over several. Publications are expected in order: a row
that turns up after its windows were written is left out of them.

Between micro-batches the stream keeps only what open windows need: the rows of
their days, summed per publication, and the greatest dates of the publications.
Everything else is left out of the next batch's state, so the state is bounded by
the delay and doesn't grow with the stream. There are two copies of it: a batch
reads the one that the batch before it wrote and replaces the other. A batch that
runs again after a failure so finds the same state as before, and replaces its own
output; nothing is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollstats.operators import lateness
from rollstats.operators.tasks import tasks_for_count
from rollstats.schema import MEASURES, REPORT_SCHEMA
from rollstats.sources.maintained import read_maintained, replace_partitions

_OPEN = ", ".join(["published_at timestamp, date date, municipality string, province string", *[f"{m} long" for m in MEASURES], "batch_id long"])
_PUBLICATIONS = "published_at timestamp, date date, batch_id long"


@dataclass(frozen=True)
class WindowJob:
    """What a report stream computes: ``of_sums(sums, delay_days=, marks=)`` turns rows
    summed by publication into one row per key and window, whose last day is in column ``end``."""

    of_sums: Callable[..., DataFrame]
    end: str
    size: int
    delay_days: int

    def result(self, reports: DataFrame, **lateness_of: object) -> DataFrame:
        """The same for report rows."""
        return self.of_sums(lateness.summed_by_publication(reports), **lateness_of)


def rolling_statistics_job(delay_days: int = 60, size: int = 7) -> WindowJob:
    def of_sums(sums: DataFrame, **lateness_of: object) -> DataFrame:
        # A summed row stands for a report row of each measure.
        tasks = tasks_for_count(sums.sparkSession, len(MEASURES) * sums.count())
        return lateness.statistics_of_publications(sums, tasks, size=size, **lateness_of)

    return WindowJob(of_sums, "window_end", size, delay_days)


def daily_totals_job(delay_days: int = 0) -> WindowJob:
    return WindowJob(lateness.days_of_publications, "date", 1, delay_days)


def read_report_files(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of typed report rows from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _state_path(table_dir: str, name: str, batch_id: int) -> str:
    return f"{table_dir}/{name}-{batch_id % 2}"


def _state(spark: SparkSession, table_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """The open rows and publications that a batch left."""
    tables = (("open", _OPEN), ("publications", _PUBLICATIONS))
    if batch_id < 0:
        return tuple(spark.createDataFrame([], schema).drop("batch_id") for _, schema in tables)
    read = [spark.read.schema(schema).parquet(_state_path(table_dir, name, batch_id)) for name, schema in tables]
    return tuple(table.where(F.col("batch_id") == batch_id).drop("batch_id") for table in read)


def _first_open(marks: DataFrame, job: WindowJob) -> dt.date | None:
    """The earliest window end that is open for whatever is published next."""
    seen = marks.agg(F.max("_seen_max")).first()[0]
    return seen and seen - dt.timedelta(days=job.delay_days)


def _keep_state(rows: DataFrame, publications: DataFrame, first_open: dt.date | None, job: WindowJob, table_dir: str, batch_id: int) -> None:
    """Store what the windows from ``first_open`` on need."""
    if first_open:
        rows = rows.where(F.col("date") > first_open - dt.timedelta(days=job.size))
    keep = lambda table, name: table.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        _state_path(table_dir, name, batch_id)
    )
    keep(rows, "open")
    oldest, last = rows.agg(F.min("published_at")).first()[0], publications.agg(F.max("published_at")).first()[0]
    if last:
        # Of the publications before the oldest open row's, only the greatest date matters.
        before = F.col("published_at") < F.lit(min(oldest or last, last))
        past = publications.where(before).agg(F.max("published_at").alias("published_at"), F.max("date").alias("date"))
        publications = publications.where(~before).unionByName(past.where("published_at is not null"))
    keep(publications, "publications")


def start_report_stream(reports: DataFrame, job: WindowJob, table_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the job over a stream of report rows; ``read_closed`` has its output."""
    spark = reports.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        open_rows, publications = _state(spark, table_dir, batch_id - 1)
        start = _first_open(lateness.arrival_watermarks(publications), job)
        # The reports are read and summed once; all that follows starts from the stored sums.
        rows = open_rows.unionByName(lateness.summed_by_publication(batch)).persist()
        publications = publications.unionByName(rows.select("published_at", "date"))
        publications = publications.groupBy("published_at").agg(F.max("date").alias("date")).persist()
        try:
            marks = lateness.arrival_watermarks(publications)
            stop = _first_open(marks, job)
            windows = job.of_sums(rows, delay_days=job.delay_days, marks=marks)
            closed = windows.where(F.col(job.end) < stop) if stop else windows.limit(0)
            _write_closed(closed.where(F.col(job.end) >= start) if start else closed, table_dir, batch_id)
            _keep_state(rows, publications, stop, job, table_dir, batch_id)
        finally:
            rows.unpersist()
            publications.unpersist()

    writer = reports.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(**trigger) if trigger else writer).start()


def flush(spark: SparkSession, table_dir: str, job: WindowJob) -> None:
    """Write the windows that are still open, as they stand, once the stream has ended.

    If the stream is started again after all, its next batch replaces them."""
    stored = [p for slot in (0, 1) if (p := _last_batch(spark, table_dir, slot)) is not None]
    if not stored:
        return
    rows, publications = _state(spark, table_dir, max(stored))
    marks = lateness.arrival_watermarks(publications)
    start = _first_open(marks, job)
    windows = job.of_sums(rows, delay_days=job.delay_days, marks=marks)
    _write_closed(windows.where(F.col(job.end) >= start) if start else windows, table_dir, max(stored) + 1)


def _write_closed(windows: DataFrame, table_dir: str, batch_id: int) -> None:
    numbered = windows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    replace_partitions(numbered, f"{table_dir}/closed", ["batch_id"], [(batch_id,)])


def _last_batch(spark: SparkSession, table_dir: str, slot: int) -> int | None:
    publications = read_maintained(spark, _state_path(table_dir, "publications", slot), _PUBLICATIONS, "batch_id")
    return publications.agg(F.max("batch_id")).first()[0]


def read_closed(spark: SparkSession, table_dir: str, job: WindowJob) -> DataFrame:
    """All windows written so far, each of them once."""
    columns = job.result(spark.createDataFrame([], REPORT_SCHEMA), delay_days=job.delay_days).dtypes
    schema = ", ".join(f"{name} {kind}" for name, kind in columns)
    return read_maintained(spark, f"{table_dir}/closed", schema, job.end)
