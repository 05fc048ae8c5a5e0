"""Event-time window statistics over daily rows.

A window is identified by the date ``window_end``: with a size of N days it
holds the dates ``window_end - N + 1 .. window_end``. Windows slide by
``slide`` days and their ends satisfy ``unix_date(window_end) = align
(mod slide)``; with a slide of 1 every day ends a window, so each date falls
in N windows (N - 1 warm-up windows before a series' first full window and
N - 1 trailing ones after its last date). Only windows holding at least one
present date exist. Missing dates are not filled: ``n_days`` counts the dates
present and is the denominator of mean and standard deviation. ``date`` is the
latest date present in the window and the current counts and carried
attributes are that date's.

With a key, each daily row changes its key's window content twice: it enters on
its date and leaves ``size`` days later. Running sums over these changes, in
order of day, hold the content of every window, and a change yields the windows
that end before the next one. This takes one shuffle of the daily rows, and the
cost per row doesn't depend on the window size.

Without a key (one national series) the rows are instead expanded into
their windows and grouped by ``window_end``, which spreads the work over
partitions instead of ordering one series in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstats.functions.measures import (
    float_mean,
    float_stddev_pop,
    square_exact,
    truncated_mean,
    truncated_stddev,
)
from rollstats.schema import MEASURES


def _aligned(day_of_end: Column, slide: int, align: int) -> Column:
    return F.pmod(day_of_end - F.lit(align), F.lit(slide)) == 0


def _changes(daily: DataFrame, keys: tuple[str, ...], carry: tuple[str, ...], size: int) -> DataFrame:
    """What each key's window holds from each change on: the columns of
    ``window_sums`` but ``window_end``, and ``_day``, ``_step`` (1 if the row
    enters, -1 if it leaves) and ``_gap``, the days until the next change.

    Squares that could overflow a 64-bit window sum are summed as decimals.
    """
    limit = math.isqrt((2**63 - 1) // size)
    row = F.struct("date", *carry, *MEASURES)
    step = F.col("_step")
    events = daily.select(*keys, "date", *MEASURES, row.alias("_row"), F.explode(F.array(F.lit(1), F.lit(-1))).alias("_step"))
    columns = [*keys, "_step", F.when(step > 0, F.col("date")).otherwise(F.date_add("date", size)).alias("_day"),
               F.when(step > 0, F.col("_row")).alias("_row")]
    for m in MEASURES:
        x = F.col(m).cast("long")
        small = x.between(-limit, limit)
        columns += [(x * step).alias(m), F.when(small, x * x * step).otherwise(0).alias(f"q_{m}"),
                    F.when(~small, square_exact(x) * step).cast("decimal(38,0)").alias(f"_qx_{m}")]
    ordered = Window.partitionBy(*keys).orderBy("_day", "_step")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.sum("_step").over(so_far).alias("n"), F.last("_row", ignorenulls=True).over(so_far).alias("_latest")]
    for m in MEASURES:
        running += [F.sum(m).over(so_far).alias(f"s_{m}"), F.sum(f"q_{m}").over(so_far).alias(f"q_{m}"),
                    F.sum(f"_qx_{m}").over(so_far).alias(f"_qx_{m}")]
    gap = F.datediff(F.lead("_day").over(ordered), F.col("_day")).alias("_gap")
    held = events.select(*columns).select(*keys, "_day", "_step", gap, *running)
    sums = []
    for m in MEASURES:
        q, large = F.col(f"q_{m}"), F.coalesce(F.col(f"_qx_{m}"), F.lit(0).cast("decimal(38,0)"))
        exact = (q.cast("decimal(38,0)") + large).cast("decimal(38,0)")
        sums += [F.col(f"s_{m}"), F.when(large == 0, q).alias(f"q_{m}"), exact.alias(f"_qx_{m}")]
    return held.where("n > 0").select(*keys, "_day", "_step", "_gap", "_latest.*", "n", *sums)


def window_sums(
    daily: DataFrame,
    keys: tuple[str, ...] = ("municipality",),
    carry: tuple[str, ...] = ("province",),
    size: int = 7,
    slide: int = 1,
    align: int = 0,
) -> DataFrame:
    """Per window: keys, window_end, date, carried columns, current counts,
    ``n``, and per measure ``s_<m>`` (sum), ``q_<m>`` (64-bit sum of squares,
    NULL on overflow) and ``_qx_<m>`` (exact sum of squares, decimal(38,0)).

    ``daily`` must be unique per ``(keys, date)``.
    """
    if size < 1 or slide < 1:
        raise ValueError("window size and slide must be positive")
    if not keys:
        return _window_sums_by_expand(daily, carry, size, slide, align)
    changes = _changes(daily, keys, carry, size).where("_gap > 0")
    ends = F.explode(F.sequence(F.col("_day"), F.date_add("_day", F.col("_gap") - 1)))
    windows = changes.withColumn("window_end", ends).drop("_day", "_step", "_gap")
    if slide > 1:
        windows = windows.where(_aligned(F.unix_date("window_end"), slide, align))
    return windows


def _window_sums_by_expand(daily: DataFrame, carry: tuple[str, ...], size: int, slide: int, align: int) -> DataFrame:
    k = F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    expanded = daily.select("date", *carry, *MEASURES, k.alias("_k")).withColumn(
        "window_end", F.date_add("date", F.col("_k"))
    )
    if slide > 1:
        expanded = expanded.where(_aligned(F.unix_date("window_end"), slide, align))
    aggs = [F.max("date").alias("date"), F.count(F.lit(1)).alias("n")]
    aggs += [F.max_by(c, "date").alias(c) for c in (*carry, *MEASURES)]
    for m in MEASURES:
        aggs += [F.sum(m).alias(f"s_{m}"), F.sum(square_exact(m)).alias(f"_qx_{m}")]
    sums = expanded.groupBy("window_end").agg(*aggs)
    return sums.withColumns({f"q_{m}": F.lit(None).cast("long") for m in MEASURES})


def statistics_from_sums(sums: DataFrame, keys: tuple[str, ...], carry: tuple[str, ...]) -> DataFrame:
    """Truncated mean and population standard deviation per window.

    Columns: window_end, date, keys, carried columns, n_days, then per measure
    (hospital admissions, cases, deaths) the current count, ``_avg`` and
    ``_stddev``.
    """
    n = F.col("n")
    cols = [F.col("window_end"), F.col("date"), *[F.col(c) for c in keys], *[F.col(c) for c in carry],
            n.cast("long").alias("n_days")]
    for m in MEASURES:
        s, q = F.col(f"s_{m}"), F.col(f"q_{m}")
        cols += [F.col(m).cast("long").alias(m), truncated_mean(n, s).alias(f"{m}_avg"),
                 truncated_stddev(n, s, q, F.col(f"_qx_{m}")).alias(f"{m}_stddev")]
    return sums.select(*cols)


def rolling_statistics(
    daily: DataFrame,
    keys: tuple[str, ...] = ("municipality",),
    carry: tuple[str, ...] = ("province",),
    size: int = 7,
    slide: int = 1,
    align: int = 0,
) -> DataFrame:
    """Latest counts and truncated moments for every non-empty window of every key."""
    return statistics_from_sums(window_sums(daily, keys, carry, size, slide, align), keys, carry)


def rolling_moments_float(daily: DataFrame, key: str = "municipality", size: int = 7) -> DataFrame:
    """Untruncated mean and population standard deviation per window, as doubles."""
    sums = window_sums(daily, (key,), (), size)
    n = F.col("n")
    cols = [F.col("window_end"), F.col(key), F.col("date"), n.cast("long").alias("n_days")]
    for m in MEASURES:
        s, q = F.col(f"s_{m}"), F.col(f"q_{m}")
        cols += [float_mean(n, s).alias(f"{m}_mean"),
                 float_stddev_pop(n, s, q, F.col(f"_qx_{m}")).alias(f"{m}_stddev_pop")]
    return sums.select(*cols)


def trailing_statistics(
    daily: DataFrame,
    key: str = "municipality",
    carry: tuple[str, ...] = ("province",),
    size: int = 7,
    latest_only: bool = False,
) -> DataFrame:
    """Statistics of the ``size`` calendar days ending on each present date.

    One row per present ``(key, date)``, with that date's own counts; these
    are the window rows whose ``window_end`` equals their ``date``. With
    ``latest_only`` only each key's last present date is kept.
    """
    sums = _changes(daily, (key,), carry, size).where("_step > 0").withColumn("window_end", F.col("_day"))
    if latest_only:
        last = F.max("date").over(Window.partitionBy(key))
        sums = sums.withColumn("_last", last).where("date = _last")
    stats = statistics_from_sums(sums, (key,), carry)
    return stats.drop("window_end").select(key, "date", *[c for c in stats.columns if c not in ("window_end", "date", key)])
