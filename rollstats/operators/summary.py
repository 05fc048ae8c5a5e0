"""Per-key summaries and reshapes of rolling statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstats.functions.measures import square_exact, truncated_mean, truncated_stddev
from rollstats.schema import MEASURES


def key_summary(daily: DataFrame, key: str = "municipality", carry: tuple[str, ...] = ("province",)) -> DataFrame:
    """Whole-history statistics per key: first and last date, days present, the
    last day's carried columns and counts, and truncated moments over all days.

    ``daily`` arrives clustered by key from the daily totals, so this groups
    without another shuffle.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in (*carry, *MEASURES)]), F.col("date"))
    aggs = [
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n"),
        latest.alias("_latest"),
    ]
    for m in MEASURES:
        aggs += [F.sum(m).alias(f"s_{m}"), F.sum(square_exact(m)).alias(f"q_{m}")]
    g = daily.groupBy(key).agg(*aggs)
    n = F.col("n")
    cols = [F.col(key), F.col("first_date"), F.col("last_date"), *[F.col(f"_latest.{c}").alias(c) for c in carry],
            n.cast("long").alias("n_days")]
    for m in MEASURES:
        s, q = F.col(f"s_{m}"), F.col(f"q_{m}")
        cols += [F.col(f"_latest.{m}").cast("long").alias(m), truncated_mean(n, s).alias(f"{m}_avg"),
                 truncated_stddev(n, s, q).alias(f"{m}_stddev")]
    return g.select(*cols)


def peak_windows(stats: DataFrame, key: str = "municipality", measure: str = "cases") -> DataFrame:
    """Per key, the window with the greatest truncated mean of ``measure``;
    among equal means the earliest ``window_end`` wins."""
    picked = [F.col(c) for c in ("window_end", "date", "n_days", measure, f"{measure}_avg", f"{measure}_stddev")]
    rank = F.struct(F.col(f"{measure}_avg"), (-F.unix_date("window_end")).alias("_early"))
    best = F.max_by(F.struct(*picked), rank)
    return stats.groupBy(key).agg(best.alias("_best")).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in ("window_end", "date", "n_days", measure,
                                                      f"{measure}_avg", f"{measure}_stddev")]
    )


def statistics_long_form(stats: DataFrame, key: str = "municipality", carry: tuple[str, ...] = ("province",)) -> DataFrame:
    """One row per key, window and measure with its current value, mean and stddev."""
    rows = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("current"), F.col(f"{m}_avg").alias("avg"),
                 F.col(f"{m}_stddev").alias("stddev"))
        for m in MEASURES
    ])
    return stats.select("window_end", "date", key, *carry, "n_days", F.inline(rows))


def revised_statistics(old: DataFrame, new: DataFrame, key: str = "municipality") -> DataFrame:
    """Rows of ``old`` whose current value, mean or deviation differs in ``new``.

    Both are long-form statistics, with one row per key, window and measure; rows
    found in only one of them are left out. They are put side by side by grouping,
    so statistics that are already dealt by key aren't shuffled again.
    """
    values = ("current", "avg", "stddev")
    index = [key, "window_end", "measure"]
    both = old.select(*index, *values, F.lit(True).alias("_old")).unionByName(new.select(*index, *values, F.lit(False).alias("_old")))
    sides = (("old", F.col("_old")), ("new", ~F.col("_old")))
    found = both.groupBy(*index).agg(
        F.count(F.lit(1)).alias("_found"), *[F.max(F.when(side, F.col(v))).alias(f"{name}_{v}") for name, side in sides for v in values]
    ).where("_found = 2")
    changed = reduce(Column.__or__, (~F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}")) for v in values))
    return found.where(changed).select(*index, *[f"{name}_{v}" for v in values for name in ("old", "new")])


def rising_keys(trailing: DataFrame, key: str = "municipality", measure: str = "cases", days: int = 7, top: int = 10) -> DataFrame:
    """Per date, the ``top`` keys whose trailing mean rose most against ``days`` days earlier.

    ``trailing`` has the trailing statistics of each date present. A key without a
    row exactly ``days`` earlier, or without an increase, is left out. Equal
    increases rank by key. Each task passes on at most ``top`` rows of a date, so
    no date is gathered in one.
    """
    mean = F.col(f"{measure}_avg")
    earlier = Window.partitionBy(key).orderBy(F.unix_date("date")).rangeBetween(-days, -days)
    compared = trailing.select("date", key, mean, F.max(mean).over(earlier).alias("previous_avg"))
    rise = compared.withColumn("increase", mean - F.col("previous_avg")).where("increase > 0")
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("increase"), key))
    return rise.withColumn("rank", rank).where(F.col("rank") <= top).select("date", "rank", key, mean, "previous_avg", "increase")
