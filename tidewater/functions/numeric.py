"""Numeric Column helpers that stay defined on empty groups and zero divisors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent(num, den, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero."""
    return F.round(ratio(num, den) * 100.0, places)


def finite(c) -> Column:
    """The value, with NaN read as NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def math_features(c, name: str) -> list[Column]:
    """Square, square root (NULL below 0) and natural log (NULL at or below 0)."""
    x = finite(c)
    return [
        (x * x).alias(f"{name}_square"),
        F.when(x >= 0, F.sqrt(x)).alias(f"{name}_sqrt"),
        F.when(x > 0, F.log(x)).alias(f"{name}_log"),
    ]


def array_mean(c, convert=None, places: int | None = None) -> Column:
    """Mean of an array's elements after an optional per-element conversion; NULL for
    an empty or NULL array."""
    arr = _col(c)
    if convert is not None:
        arr = F.transform(arr, convert)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    mean = F.try_divide(total, F.size(arr).cast("double"))
    return F.round(mean, places) if places is not None else mean


def fahrenheit_to_celsius(x: Column) -> Column:
    return (x - 32) * 5.0 / 9.0
