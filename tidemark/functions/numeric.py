"""Numeric helpers: safe division, finiteness, rounding to stored scales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(a: Column, b: Column) -> Column:
    """Division that yields NULL on a zero or NULL divisor (ANSI-safe)."""
    return F.try_divide(a, b)


def finite(x: Column) -> Column:
    """NaN and infinities become NULL."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def round_to_scale(x: Column, scale: int, precision: int | None = None) -> Column:
    """Round half away from zero to ``scale`` places, as a NUMERIC column
    would store it; NaN and infinities become NULL.  With ``precision``
    given, a value whose rounded magnitude does not fit
    ``NUMERIC(precision, scale)`` becomes NULL.

    Plain double arithmetic decides every value that is not within 1e-6 of
    a half tie; ties take the exact decimal cast (which rounds the value's
    shortest decimal form), so results equal decimal rounding while the
    common path stays in generated code.
    """
    p = precision if precision is not None else 38
    v = x.cast("double")
    f = 10.0 ** scale
    y = v * F.lit(f)
    near_tie = F.abs(y - F.floor(y) - F.lit(0.5)) < F.lit(1e-6)
    fast = F.signum(y) * F.floor(F.abs(y) + F.lit(0.5)) / F.lit(f) + F.lit(0.0)
    exact = v.try_cast(f"decimal({p},{scale})").cast("double")
    limit = 10.0 ** (p - scale)
    return (F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None).cast("double"))
            .when(near_tie, exact)
            .when(F.abs(fast) < F.lit(limit), fast))
