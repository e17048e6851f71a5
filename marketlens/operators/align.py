"""Aligning calendar days, the headline of the day and the session bar.

Every join here is keyed on (symbol, date), so no single symbol concentrates
in one shuffle partition, and the calendar side is generated per symbol
rather than joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions import text as tx
from marketlens.functions.dates import calendar_spine, check_range, is_weekend

WEEKEND_DATE = "Weekend date"
NO_NEWS = "No news found"
DATE_PARSING_ERROR = "Date parsing error"
NEWS_DATE_MISMATCH = "News date mismatch"
STOCK_DATE_MISMATCH = "Stock date mismatch"
NON_TRADING_DAY = "Non-trading day"
NO_DATA = "No data"

REPORT_COLUMNS = ["symbol", "date", "headline", "published_at", "genre", "audience", "sentiment",
                  "price_open", "price_close", "impact"]

_SIMPLE_UTC_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$"


def _day_frame(listings: DataFrame, sessions: DataFrame, daily_news: DataFrame,
               start: str | dt.date, end: str | dt.date) -> DataFrame:
    s, e = check_range(start, end)
    spine = calendar_spine(listings, s, e)
    news = daily_news.select("symbol", "date", F.col("headline").alias("news_headline"),
                             F.col("published_at").alias("news_published_at"),
                             F.lit(True).alias("has_news"))
    bars = (sessions.where(F.col("bar_date").between(F.lit(s), F.lit(e)))
            .select("symbol", F.col("bar_date").alias("date"), F.col("bar_date").alias("stock_date"),
                    F.col("open").alias("bar_open"), F.col("close").alias("bar_close"),
                    F.lit(True).alias("has_bar")))
    return (spine.join(news, ["symbol", "date"], "left")
            .join(bars, ["symbol", "date"], "left"))


def alignment_status(date_col: str = "date") -> F.Column:
    """First problem of a day, or NULL when the day's headline and bar line up."""
    d = F.col(date_col)
    pub = F.col("news_published_at")
    parsed = F.try_to_timestamp(F.regexp_replace(pub, "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    well_formed = F.coalesce(pub.rlike(_SIMPLE_UTC_TIME), F.lit(False)) & parsed.isNotNull()
    return (F.when(is_weekend(d), F.lit(WEEKEND_DATE))
            .when(F.col("has_news").isNull(), F.lit(NO_NEWS))
            .when(~well_formed, F.lit(DATE_PARSING_ERROR))
            .when(F.to_date(parsed) != d, F.lit(NEWS_DATE_MISMATCH))
            .when(F.col("has_bar").isNull(), F.lit(STOCK_DATE_MISMATCH)))


def news_impact_report(listings: DataFrame, sessions: DataFrame, daily_news: DataFrame,
                       start: str | dt.date, end: str | dt.date,
                       placeholders_unknown: bool = False) -> DataFrame:
    """Per symbol and calendar day: the headline, its labels and whether the price agreed.

    ``sessions`` are cleaned bars and ``daily_news`` the headline of the day.
    Prices survive only on days without a status.  Placeholder headlines are
    labelled like any text (so ``No news found`` reads as Positive because it
    contains "new"); ``placeholders_unknown`` labels them Unknown instead.
    """
    days = _day_frame(listings, sessions, daily_news, start, end).withColumn("status", alignment_status())
    st = F.col("status")
    headline = (F.when(st == WEEKEND_DATE, F.lit(NON_TRADING_DAY))
                .when(st == NO_NEWS, F.lit(NO_NEWS))
                .otherwise(F.col("news_headline")))
    published = F.when(~st.isin(WEEKEND_DATE, NO_NEWS) | st.isNull(), F.col("news_published_at"))
    labelled = days.select(
        "symbol", "date", "status", headline.alias("headline"), published.alias("published_at"),
        F.when(st.isNull(), F.col("bar_open")).alias("price_open"),
        F.when(st.isNull(), F.col("bar_close")).alias("price_close"))
    is_placeholder = F.col("status").isin(WEEKEND_DATE, NO_NEWS)

    def label(expr):
        if placeholders_unknown:
            return F.when(is_placeholder, F.lit("Unknown")).otherwise(expr)
        return expr

    labelled = labelled.withColumns({
        "sentiment": label(tx.keyword_sentiment("headline")),
        "genre": label(tx.infer_genre("headline")),
        "audience": label(tx.infer_audience("headline")),
    })
    impact = F.coalesce(F.col("status"), tx.impact_verdict("sentiment", "price_open", "price_close"))
    return labelled.withColumn("impact", impact).select(*REPORT_COLUMNS)


def training_history(listings: DataFrame, sessions: DataFrame, daily_news: DataFrame,
                     start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Calendar-day price history with headlines, keeping prices on days without news."""
    days = _day_frame(listings, sessions, daily_news, start, end)
    weekend = is_weekend("date")
    bar = F.col("has_bar").isNotNull() & ~weekend
    headline = (F.when(weekend, F.lit(NON_TRADING_DAY))
                .when(~bar, F.lit(NO_DATA))
                .otherwise(F.coalesce(F.col("news_headline"), F.lit(tx.NO_HEADLINE))))
    out = days.select(
        "symbol", "date",
        F.when(bar, F.col("bar_open")).alias("price_open"),
        F.when(bar, F.col("bar_close")).alias("price_close"),
        F.when(bar, F.col("stock_date")).alias("stock_date"),
        headline.alias("headline"),
        F.when(bar, F.col("news_published_at")).alias("published_at"))
    return out.withColumn("sentiment", tx.keyword_sentiment("headline"))


def bars_with_news(sessions: DataFrame, daily_news: DataFrame) -> DataFrame:
    """Each session bar with its headline of the day, or ``No headline``."""
    news = daily_news.select("symbol", F.col("date").alias("bar_date"), "headline", "published_at")
    joined = sessions.select("symbol", "bar_date", "open", "high", "low", "close", "volume") \
        .join(news, ["symbol", "bar_date"], "left")
    return joined.select("symbol", "bar_date", "open", "high", "low", "close", "volume",
                         F.coalesce("headline", F.lit(tx.NO_HEADLINE)).alias("headline"), "published_at")


def calendar_days(listings: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every listed symbol and calendar day of [start, end], marked weekday or weekend."""
    return (calendar_spine(listings, start, end)
            .select("symbol", "date", F.dayofweek("date").alias("day_of_week"),
                    is_weekend("date").alias("is_weekend")))


def _last_session_before(keys: DataFrame, sessions: DataFrame, key_date: str,
                         fields: tuple[str, ...] = ("open", "close")) -> DataFrame:
    """For distinct (symbol, ``key_date``) keys: the latest bar with a close strictly before.

    Keys and bars of a symbol are merged into one date-ordered sequence and
    the last bar seen is carried forward onto each key.  Only distinct keys
    take part, so the sequence of a symbol is bounded by the calendar however
    many requests repeat a date; callers join the answer back on the key.
    """
    k = (keys.where(F.col(key_date).isNotNull()).select("symbol", F.col(key_date).alias("d")).distinct()
         .select("symbol", "d", F.lit(0).alias("kind"), F.lit(None).cast(
             "struct<bar_date:date," + ",".join(f"{f}:double" for f in fields) + ">").alias("bar")))
    b = (sessions.where(F.col("close").isNotNull())
         .select("symbol", F.col("bar_date").alias("d"), F.lit(1).alias("kind"),
                 F.struct("bar_date", *fields).alias("bar")))
    w = (Window.partitionBy("symbol").orderBy("d", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = k.unionByName(b).withColumn("prev", F.last("bar", ignorenulls=True).over(w))
    return merged.where(F.col("kind") == 0).select("symbol", F.col("d").alias(key_date), "prev")


def asof_previous_session(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each request with its symbol's last session bar strictly before the requested date."""
    prev = _last_session_before(requests, sessions, "predict_date")
    return (requests.select("request_id", "symbol", "predict_date")
            .join(prev, ["symbol", "predict_date"], "left")
            .select("request_id", "symbol", "predict_date", F.col("prev.bar_date").alias("session_date"),
                    F.col("prev.open").alias("open"), F.col("prev.close").alias("close")))


def previous_close_carry(listings: DataFrame, sessions: DataFrame, start: str | dt.date,
                         end: str | dt.date, seed: float | None = None) -> DataFrame:
    """For every symbol and day, the last known close strictly before that day.

    Bars before ``start`` are looked at too; without any, the seed (or NULL).
    """
    spine = calendar_spine(listings, start, end)
    prev = _last_session_before(spine, sessions, "date", fields=("close",))
    joined = spine.join(prev, ["symbol", "date"], "left")
    seed_col = F.lit(seed).cast("double")
    return joined.select("symbol", "date", F.col("prev.bar_date").alias("previous_date"),
                         F.coalesce(F.col("prev.close"), seed_col).alias("previous_close"))


def trading_day_resolution(requests: DataFrame) -> DataFrame:
    """Next trading day on or after, and previous one strictly before, each requested date."""
    from marketlens.functions.dates import next_trading_day, previous_trading_day
    return requests.select("request_id", "predict_date",
                           next_trading_day("predict_date").alias("next_trading_day"),
                           previous_trading_day("predict_date").alias("previous_trading_day"))


def forecast_request_status(requests: DataFrame, listings: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each request with the first problem found, or ``ok``.

    Every check is an equi-join with a per-symbol or per-(symbol, date)
    aggregate, so no request group is gathered into one task.
    """
    known = listings.select("symbol").distinct().withColumn("known", F.lit(True))
    first_bar = sessions.groupBy("symbol").agg(F.min("bar_date").alias("first_bar"))
    first_req = (requests.where(F.col("predict_date").isNotNull())
                 .groupBy("symbol", "predict_date")
                 .agg(F.min(F.struct("requested_at", "request_id")).alias("first")))
    r = (requests.join(known, "symbol", "left").join(first_bar, "symbol", "left")
         .join(first_req, ["symbol", "predict_date"], "left"))
    status = (F.when(F.col("predict_date").isNull(), F.lit("missing_date"))
              .when(F.col("known").isNull(), F.lit("unknown_symbol"))
              .when(F.col("first_bar").isNull() | (F.col("first_bar") >= F.col("predict_date")),
                    F.lit("no_history"))
              .when(F.col("first.request_id") != F.col("request_id"), F.lit("repeat"))
              .otherwise(F.lit("ok")))
    return r.select("request_id", "symbol", "predict_date", status.alias("status"))
