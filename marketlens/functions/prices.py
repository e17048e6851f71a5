"""Price arithmetic shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_change(open_price: Column | str, close_price: Column | str) -> Column:
    return _col(close_price) - _col(open_price)


def percent_change(base: Column | str, value: Column | str, zero_base: float | None = None) -> Column:
    """``(value - base) / base * 100``.

    With ``zero_base`` unset a NULL or zero base gives NULL; otherwise it gives
    ``zero_base`` (the indicator tables use 0.0).
    """
    b, v = _col(base), _col(value)
    pct = F.try_divide(v - b, b) * F.lit(100.0)
    if zero_base is None:
        return F.when(b != 0, pct)
    return F.when(b.isNull() | (b == 0), F.lit(float(zero_base))).otherwise(pct)


def daily_range(high: Column | str, low: Column | str) -> Column:
    return _col(high) - _col(low)


def price_trend(open_price: Column | str, close_price: Column | str) -> Column:
    """UP, DOWN, else FLAT (NULL prices included)."""
    o, c = _col(open_price), _col(close_price)
    return F.when(c > o, F.lit("UP")).when(c < o, F.lit("DOWN")).otherwise(F.lit("FLAT"))


def gain(change: Column | str) -> Column:
    """Positive part of a change; NULL counts as 0.0."""
    x = _col(change)
    return F.when(x > 0, x).otherwise(F.lit(0.0))


def loss(change: Column | str) -> Column:
    """Negative part of a change as a positive number; NULL counts as 0.0."""
    x = _col(change)
    return F.when(x < 0, -x).otherwise(F.lit(0.0))


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero on the shortest decimal form of the double."""
    return F.round(_col(c), scale)


def tier(value: Column | str, thresholds: Sequence[tuple[float, str]], default: str = "Low") -> Column:
    """Label of the first ``(lower bound, label)`` the value reaches; else ``default``.

    Bounds are inclusive and checked in the given order (highest first); a NULL
    value gets the default.
    """
    v = _col(value)
    expr = None
    for bound, label in thresholds:
        cond = v >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def interest_level(avg_interest: Column | str, high: float = 81.0, moderate: float = 70.0) -> Column:
    return tier(avg_interest, [(high, "High"), (moderate, "Moderate")])


def price_level(avg_price: Column | str, high: float = 440.0, moderate: float = 435.0) -> Column:
    return tier(avg_price, [(high, "High"), (moderate, "Moderate")])


def list_stddev(values: Column | str) -> Column:
    """Sample standard deviation of a numeric array, NULLs skipped; 0.0 under two values."""
    xs = F.filter(_col(values), lambda x: x.isNotNull())
    n = F.size(xs)
    mean = F.try_divide(F.aggregate(xs, F.lit(0.0), lambda acc, x: acc + x), n)
    ss = F.aggregate(xs, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n < 2, F.lit(0.0)).otherwise(F.sqrt(F.try_divide(ss, n - 1)))
