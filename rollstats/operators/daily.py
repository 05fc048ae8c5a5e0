"""Daily totals: long-format report rows summed into one wide row per key and date.

Plan shape, for a key with a carried text attribute (municipality with its
province):

1. The rows are dealt to tasks by key and date, which spreads the rows of a hot
   key, and summed there per ``(key, date)`` in one aggregate. Each further
   aggregate in that task would hold all of its groups in memory once more.
2. The much smaller result is dealt by the key alone.

The number of tasks grows with the rows (``operators.tasks``). The output is
hash-partitioned by the key, which is what the rolling window frames and
per-key summaries need, so they add no further shuffle. A key never has more
daily rows than there are calendar days, so no partition of this stage can be
skewed by a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstats.functions.measures import key_text, spread_measures
from rollstats.operators.tasks import deal_scanned, tasks_for
from rollstats.schema import MEASURES


def _wide(reports: DataFrame, key: str | None, carry: str | None, apart: tuple[str, ...] = ()) -> DataFrame:
    spread = spread_measures("type", "number")
    cols = []
    if key:
        cols.append(key_text(key).alias(key))
    cols.append(F.col("date"))
    if carry:
        cols.append(key_text(carry).alias(carry))
    cols += [spread[m].alias(m) for m in MEASURES]
    return reports.select(*cols, *apart)


def daily_totals(reports: DataFrame, key: str = "municipality", carry: str | None = "province",
                 tasks: int | None = None, apart: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(key, date)`` with any report row.

    NULL and '' keys are the one key ''. Each measure sums ``number`` over the
    rows of its type (NULL counts 0; a measure without rows is 0; repeated rows
    count again) as 64-bit integers. ``carry``, when given, is the smallest
    value of that column among the day's rows in binary order, NULL as ''.
    Columns: key, date, [carry], hospital_admissions, cases, deaths.

    With a ``carry``, the rows are counted for the number of ``tasks``, unless it is given, and
    rows that differ in the columns ``apart`` are summed apart; these columns come last.
    """
    wide = _wide(reports, key, carry, apart)
    sums = [F.sum(m).alias(m) for m in MEASURES]
    if carry is None:
        return wide.groupBy(key, "date").agg(*sums).select(key, "date", *MEASURES)
    tasks = tasks or tasks_for(reports)
    summed = deal_scanned(wide, tasks, key, "date").groupBy(key, "date", *apart).agg(F.min(carry).alias(carry), *sums)
    return summed.select(key, "date", carry, *MEASURES, *apart).repartition(tasks, key)


def national_daily_totals(reports: DataFrame, key: str = "municipality") -> DataFrame:
    """One row per date: the three sums over all rows and the number of distinct keys.

    Rows are first summed per ``(date, key)`` (hash aggregation with map-side
    combine), then per date, where counting the pre-aggregated rows counts
    the distinct keys.
    """
    per_key = daily_totals(reports, key=key, carry=None)
    return (
        per_key.groupBy("date")
        .agg(*[F.sum(m).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("n_municipalities"))
        .select("date", *MEASURES, "n_municipalities")
    )


def latest_per_key(daily: DataFrame, key: str = "municipality", carry: tuple[str, ...] = ("province",)) -> DataFrame:
    """The daily row with the greatest date of each key (arg-max; dates are unique per key)."""
    rest = [*carry, *MEASURES]
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("date"))
    return (
        daily.groupBy(key)
        .agg(F.max("date").alias("date"), latest.alias("_latest"))
        .select(key, "date", *[F.col(f"_latest.{c}").alias(c) for c in rest])
    )
