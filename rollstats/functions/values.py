"""Small value transforms for chart-ready tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log10_positive(c: Column | str) -> Column:
    """Base-10 logarithm, NULL where the value is not positive (a log axis drops those points)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > 0, F.log10(x.cast("double")))
