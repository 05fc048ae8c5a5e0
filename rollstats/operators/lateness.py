"""What a watermarked report stream does with late rows, computed in batch.

Reports arrive one publication at a time (one batch per ``published_at``
value, in ascending order). Before a batch, the watermark date is the
greatest report date of all earlier batches, minus the allowed delay; a
window whose end date lies before it is closed. A row dated ``d`` belongs to
the windows ending ``d .. d + size - 1``; it is left out of those that are
closed when it arrives and counted in the others.

The running maximum is taken over the publication table (one row per
publication instant, so bounded by the calendar, not by the data) and joined
back to the rows; everything else is per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollstats.functions.measures import key_text, spread_measures, square_exact
from rollstats.operators.rolling import statistics_from_sums
from rollstats.operators.tasks import deal_scanned, tasks_for
from rollstats.schema import MEASURES


def arrival_watermarks(reports: DataFrame, published: str = "published_at") -> DataFrame:
    """One row per publication: ``published_at`` and ``_seen_max``, the
    greatest report date of all earlier publications (NULL for the first)."""
    per_pub = reports.groupBy(published).agg(F.max("date").alias("_pub_max"))
    earlier = Window.orderBy(published).rowsBetween(Window.unboundedPreceding, -1)
    return per_pub.select(published, F.max("_pub_max").over(earlier).alias("_seen_max"))


def with_first_open_window(reports: DataFrame, delay_days: int = 0, size: int = 7,
                           published: str = "published_at", marks: DataFrame | None = None) -> DataFrame:
    """Add ``_first_open``: the earliest window end still open for the row
    when its publication arrives (its own date when nothing is closed), and
    ``missed_windows``: how many of its ``size`` windows were already closed.

    ``marks`` are the ``arrival_watermarks`` to judge by, if the rows are only
    a part of what arrived."""
    marks = arrival_watermarks(reports, published) if marks is None else marks
    joined = reports.join(F.broadcast(marks), published, "left")
    closed_before = F.date_sub(F.col("_seen_max"), int(delay_days))
    first_open = F.when(F.col("_seen_max").isNull(), F.col("date")).otherwise(F.greatest(F.col("date"), closed_before))
    missed = F.least(F.lit(size), F.greatest(F.lit(0), F.datediff(first_open, F.col("date"))))
    return joined.withColumn("_first_open", first_open).withColumn("missed_windows", missed.cast("int")).drop(
        "_seen_max"
    )


def late_report_rows(reports: DataFrame, delay_days: int = 0, size: int = 7) -> DataFrame:
    """Rows left out of at least one window: date, municipality, type, number,
    published_at, missed_windows (1..size) and all_missed."""
    marked = with_first_open_window(reports, delay_days, size)
    return marked.where(F.col("missed_windows") > 0).select(
        "date", "municipality", "type", "number", "published_at", "missed_windows",
        (F.col("missed_windows") == size).alias("all_missed"),
    )


def delay_report(reports: DataFrame, size: int = 7, key: str = "municipality") -> DataFrame:
    """What a stream would leave out under each watermark delay, from 0 days to
    the least delay that loses nothing.

    Per delay_days: late_rows (that miss a window), missed_windows (over all
    rows), and of the keys' windows those that miss a row (incomplete_windows) or
    all their rows (lost_windows). No rows lose nothing, so they give delay 0.

    Rows are counted by how many days they are late, and windows by the days that
    their latest and earliest row are, so the delays are applied to a few hundred
    counts, not to the rows.
    """
    marks = F.broadcast(arrival_watermarks(reports))
    arrived = reports.join(marks, "published_at", "left").select(
        key_text(key).alias(key), "date", F.greatest("date", F.coalesce("_seen_max", "date")).alias("seen")
    )
    rows = arrived.groupBy(F.datediff("seen", "date").alias("late")).agg(F.count(F.lit(1)).alias("rows"))
    span = lambda last, first: (F.max(last).alias("last"), F.min(first).alias("first"))
    tasks = tasks_for(reports)
    days = deal_scanned(arrived, tasks, key, "date").groupBy(key, "date").agg(*span("seen", "seen")).repartition(tasks, key)
    ends = F.explode(F.sequence("date", F.date_add("date", size - 1))).alias("end")
    windows = days.select(key, ends, "last", "first").groupBy(key, "end").agg(*span("last", "first"))
    by_window = windows.select(F.explode(F.array(
        F.struct(F.datediff("last", "end").alias("late"), F.lit(1).alias("incomplete"), F.lit(0).alias("lost")),
        F.struct(F.datediff("first", "end").alias("late"), F.lit(0).alias("incomplete"), F.lit(1).alias("lost")),
    )).alias("w")).select("w.*").where("late > 0").groupBy("late").agg(F.sum("incomplete").alias("incomplete"), F.sum("lost").alias("lost"))
    none = reports.sparkSession.range(1).select(F.lit(0).alias("late"))
    counts = rows.unionByName(by_window, allowMissingColumns=True).unionByName(none, allowMissingColumns=True)
    # A count applies to every delay shorter than its days; its own number of days shows that nothing is left.
    delays = counts.select("*", F.explode(F.sequence(F.lit(0), F.col("late"))).alias("delay_days"))
    missed = F.col("late") > F.col("delay_days")
    total = lambda count, name: F.coalesce(F.sum(F.when(missed, count)), F.lit(0)).cast("long").alias(name)
    return delays.groupBy("delay_days").agg(
        total(F.col("rows"), "late_rows"),
        total(F.col("rows") * F.least(F.lit(size), F.col("late") - F.col("delay_days")), "missed_windows"),
        total(F.col("incomplete"), "incomplete_windows"),
        total(F.col("lost"), "lost_windows"),
    )


def summed_by_publication(reports: DataFrame, key: str = "municipality", carry: str = "province") -> DataFrame:
    """Wide sums per publication, key, date and carried value (a hash aggregate).

    The windows of ``statistics_of_publications`` and ``days_of_publications`` are built from these."""
    spread = spread_measures("type", "number")
    wide = reports.select("published_at", "date", key_text(key).alias(key), key_text(carry).alias(carry),
                          *[spread[m].alias(m) for m in MEASURES])
    return wide.groupBy("published_at", "date", key, carry).agg(*[F.sum(m).alias(m) for m in MEASURES])


def rolling_statistics_as_streamed(reports: DataFrame, delay_days: int = 0, size: int = 7, key: str = "municipality",
                                   carry: str = "province", marks: DataFrame | None = None) -> DataFrame:
    """Rolling statistics in which each window holds only the rows that it
    was still open for: daily totals and statistics per window."""
    sums = summed_by_publication(reports, key, carry)
    return statistics_of_publications(sums, tasks_for(reports), delay_days, size, key, carry, marks)


def statistics_of_publications(sums: DataFrame, tasks: int, delay_days: int = 0, size: int = 7, key: str = "municipality",
                               carry: str = "province", marks: DataFrame | None = None) -> DataFrame:
    """``rolling_statistics_as_streamed`` of rows that are summed by publication already.

    They are dealt to ``tasks`` by key before they are expanded into their windows,
    so the expanded rows are never shuffled."""
    marked = with_first_open_window(sums.repartition(tasks, key), delay_days, size, marks=marks)
    ends = F.explode(F.sequence(F.col("date"), F.date_add("date", size - 1)))
    rows = marked.select("*", ends.alias("window_end")).where("window_end >= _first_open")
    daily = rows.groupBy(key, "window_end", "date").agg(F.min(carry).alias(carry),
                                                        *[F.sum(m).alias(m) for m in MEASURES])
    latest = F.max_by(F.struct(*[F.col(c) for c in (carry, *MEASURES)]), F.col("date"))
    aggs = [F.max("date").alias("date"), F.count(F.lit(1)).alias("n"), latest.alias("_latest")]
    for m in MEASURES:
        aggs += [F.sum(m).alias(f"s_{m}"), F.sum(square_exact(m)).alias(f"_qx_{m}")]
    per_window = daily.groupBy(key, "window_end").agg(*aggs)
    sums = per_window.select(
        "window_end", "date", key, F.col(f"_latest.{carry}").alias(carry),
        *[F.col(f"_latest.{m}").alias(m) for m in MEASURES], "n",
        *[F.col(f"s_{m}") for m in MEASURES], *[F.col(f"_qx_{m}") for m in MEASURES],
        *[F.lit(None).cast("long").alias(f"q_{m}") for m in MEASURES],
    )
    return statistics_from_sums(sums, (key,), (carry,))


def daily_totals_as_streamed(reports: DataFrame, delay_days: int = 0, key: str = "municipality",
                             carry: str = "province", marks: DataFrame | None = None) -> DataFrame:
    """Daily totals without the rows whose day was closed when they arrived."""
    return days_of_publications(summed_by_publication(reports, key, carry), delay_days, key, carry, marks)


def days_of_publications(sums: DataFrame, delay_days: int = 0, key: str = "municipality", carry: str = "province",
                         marks: DataFrame | None = None) -> DataFrame:
    """``daily_totals_as_streamed`` of rows that are summed by publication already."""
    marked = with_first_open_window(sums, delay_days, size=1, marks=marks)
    accepted = marked.where(F.col("missed_windows") == 0)
    return accepted.groupBy(key, "date").agg(F.min(carry).alias(carry), *[F.sum(m).alias(m) for m in MEASURES])
