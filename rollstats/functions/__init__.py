"""Column expressions: dates and instants, measures and moments, CSV cells."""
from rollstats.functions.measures import (
    float_mean,
    float_stddev_pop,
    key_text,
    spread_measures,
    square_exact,
    truncated_mean,
    truncated_stddev,
)
from rollstats.functions.values import log10_positive

__all__ = [
    "float_mean",
    "float_stddev_pop",
    "key_text",
    "log10_positive",
    "spread_measures",
    "square_exact",
    "truncated_mean",
    "truncated_stddev",
]
