"""Calendar helpers: weekdays, trading-day moves and the per-symbol spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_param(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def check_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Parse a date range and fail when it runs backwards."""
    s, e = to_date_param(start), to_date_param(end)
    if s > e:
        raise ValueError(f"start date {s} is after end date {e}")
    return s, e


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(_col(d)).isin(1, 7)


def next_trading_day(d: Column | str) -> Column:
    """First Monday-to-Friday date on or after the date."""
    c = _col(d)
    dow = F.dayofweek(c)
    return F.date_add(c, F.when(dow == 7, 2).when(dow == 1, 1).otherwise(0))


def previous_trading_day(d: Column | str) -> Column:
    """Last Monday-to-Friday date strictly before the date."""
    c = _col(d)
    dow = F.dayofweek(c)
    return F.date_sub(c, F.when(dow == 2, 3).when(dow == 1, 2).otherwise(1))


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.to_date(F.date_trunc("week", _col(d)))


def calendar_spine(symbols: DataFrame, start: str | dt.date, end: str | dt.date,
                   symbol_col: str = "symbol") -> DataFrame:
    """One row per distinct symbol and calendar day of [start, end].

    Rows are generated next to each symbol with ``sequence``/``explode`` so the
    spine needs no join; its size is symbols x days.
    """
    s, e = check_range(start, end)
    return (symbols.select(symbol_col).where(F.col(symbol_col).isNotNull()).distinct()
            .select(F.col(symbol_col).alias("symbol"),
                    F.explode(F.sequence(F.lit(s), F.lit(e))).alias("date")))
