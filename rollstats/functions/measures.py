"""Measure columns and exact truncated moments.

Counts are summed as 64-bit integers. Squares are summed as ``decimal(38,0)``
so that the variance numerator ``n * sum(x^2) - sum(x)^2`` is exact for any
daily total up to about 3.7e18; mean and standard deviation are then
truncated toward zero from those exact sums:

    avg    = sum div n
    stddev = floor(sqrt(n * sumsq - sum * sum)) div n

which gives 0 for a single value and never the off-by-one that truncating a
floating-point standard deviation gives at exact boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollstats.schema import MEASURE_CODES

EXACT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: Column | str) -> Column:
    """A text key compared as is, with NULL folded into ''."""
    return F.coalesce(_col(c), F.lit(""))


def spread_measures(type_col: Column | str = "type", number_col: Column | str = "number",
                    codes: dict[str, str] | None = None) -> dict[str, Column]:
    """Long-to-wide: the matching measure gets the number (NULL as 0), the others 0."""
    codes = codes or MEASURE_CODES
    t, n = _col(type_col), _col(number_col)
    return {
        measure: F.when(t == F.lit(code), F.coalesce(n, F.lit(0))).otherwise(F.lit(0))
        for code, measure in codes.items()
    }


def square_exact(x: Column | str) -> Column:
    """x * x without overflow, as decimal(38,0)."""
    d = _col(x).cast("decimal(20,0)")
    return (d * d).cast(EXACT)


def _sql_div(a: Column, b: Column) -> Column:
    # Spark's `div` truncates toward zero, like Java's integer division.
    return F.call_function("div", a.cast("long"), b.cast("long"))


def truncated_mean(n: Column, s: Column) -> Column:
    """sum div n, truncated toward zero."""
    return _sql_div(s, n)


def variance_numerator(n: Column, s: Column, q: Column) -> Column:
    """n * sumsq - sum^2, exact, as decimal(38,0)."""
    nd = n.cast("decimal(20,0)")
    sd = s.cast("decimal(20,0)")
    return (nd * q.cast(EXACT) - sd * sd).cast(EXACT)


def exact_isqrt(v: Column) -> Column:
    """floor(sqrt(v)) for a non-negative decimal(38,0), corrected to be exact."""
    r0 = F.floor(F.sqrt(v.cast("double"))).cast("decimal(20,0)")
    up = F.when(((r0 + 1) * (r0 + 1)).cast(EXACT) <= v, F.lit(1)).otherwise(F.lit(0))
    down = F.when((r0 * r0).cast(EXACT) > v, F.lit(1)).otherwise(F.lit(0))
    return (r0 + up - down).cast("long")


def long_isqrt(v: Column) -> Column:
    """floor(sqrt(v)) for a non-negative 64-bit integer, exact; NULL stays NULL."""
    r0 = F.floor(F.sqrt(v.cast("double"))).cast("long")
    up = F.when(F.try_multiply(r0 + 1, r0 + 1) <= v, F.lit(1)).otherwise(F.lit(0))
    down = F.when(r0 * r0 > v, F.lit(1)).otherwise(F.lit(0))
    return F.when(v.isNotNull(), r0 + up - down)


def long_variance_numerator(n: Column, s: Column, q: Column) -> Column:
    """n * sumsq - sum^2 in 64 bits; NULL when any step overflows."""
    return F.try_subtract(F.try_multiply(n.cast("long"), q), F.try_multiply(s.cast("long"), s.cast("long")))


def truncated_stddev(n: Column, s: Column, q: Column, q_exact: Column | None = None) -> Column:
    """Population standard deviation truncated toward zero, exactly.

    ``q`` is the sum of squares; when it is a 64-bit sum that is NULL on
    overflow, ``q_exact`` (decimal(38,0)) is used in its place, so the common
    case stays in 64-bit arithmetic.
    """
    if q_exact is None:
        return _sql_div(exact_isqrt(variance_numerator(n, s, q)), n)
    root = F.coalesce(long_isqrt(long_variance_numerator(n, s, q)), exact_isqrt(variance_numerator(n, s, q_exact)))
    return _sql_div(root, n)


def float_mean(n: Column, s: Column) -> Column:
    """sum / n as a double."""
    return s.cast("double") / n.cast("double")


def float_stddev_pop(n: Column, s: Column, q: Column, q_exact: Column | None = None) -> Column:
    """Population standard deviation as a double, from the exact numerator."""
    if q_exact is None:
        v = variance_numerator(n, s, q).cast("double")
    else:
        v = F.coalesce(long_variance_numerator(n, s, q).cast("double"), variance_numerator(n, s, q_exact).cast("double"))
    return F.sqrt(v) / n.cast("double")
