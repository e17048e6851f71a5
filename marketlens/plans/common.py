"""Shared derivations every job reads through: session bars and daily news."""

from __future__ import annotations

import hashlib
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.bars import clean_daily_bars
from marketlens.operators.news import latest_article_per_day
from marketlens.session import new_run_dir, shared_work_dir
from marketlens.sources.tables import read_table


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned session bars (one current bar per symbol and weekday)."""
    return clean_daily_bars(read_table(spark, tables_dir, "daily_bars"))


def daily_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline of the day per symbol."""
    return latest_article_per_day(read_table(spark, tables_dir, "news_responses"))


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Where a job writes: the caller's folder, else a fresh run folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def stored_report_dir(spark: SparkSession, job: str, *params: str) -> str:
    """A stable folder for a stored report, keyed by every parameter it depends on."""
    key = hashlib.sha1("\x1f".join(map(str, params)).encode("utf-8")).hexdigest()[:20]
    return f"{shared_work_dir(spark)}/reports/{job}/{key}"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def landed_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current daily interest per symbol and brand or genre series."""
    from marketlens.operators.interest import interest_landing
    return interest_landing(read_table(spark, tables_dir, "interest_points"),
                            read_table(spark, tables_dir, "listings"),
                            read_table(spark, tables_dir, "genres"))


def newest_day(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> str:
    """``as_of``, or the day of the newest bar."""
    if as_of is None:
        as_of = str(read_table(spark, tables_dir, "daily_bars").agg(F.max("bar_date")).first()[0] or date.today())
    return as_of


def date_range(spark: SparkSession, tables_dir: str, start: str | None, end: str | None) -> tuple[str, str]:
    """The range of days to report on: by default from the first month with bars to the newest bar."""
    if start is None:
        oldest = read_table(spark, tables_dir, "daily_bars").agg(F.min("bar_date")).first()[0] or date.today()
        start = str(oldest.replace(day=1))
    return start, newest_day(spark, tables_dir, end)


def feature_day(spark: SparkSession, tables_dir: str, day: str | None) -> str:
    """The day that forecasts start from: by default the first session in the month of the newest bar."""
    if day is None:
        month = newest_day(spark, tables_dir)[:8] + "01"
        days = read_table(spark, tables_dir, "daily_bars").where((F.col("bar_date") >= month) & (F.weekday("bar_date") < 5))
        day = str(days.agg(F.min("bar_date")).first()[0] or month)
    return day


def training_range(spark: SparkSession, tables_dir: str, start: str | None, end: str | None) -> tuple[str, str]:
    """The days that next-close models learn from: by default all weekdays before the month of the newest bar."""
    if end is None:
        last = date.fromisoformat(newest_day(spark, tables_dir)).replace(day=1) - timedelta(days=1)
        end = str(last - timedelta(days=max(0, last.weekday() - 4)))
    if start is None:
        start = min(date_range(spark, tables_dir, start, end)[0], end)
    return start, end
