"""Small hand-made days of bars and headlines with the rows that the daily reports must give for them."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlens.functions import text
from marketlens.operators import align
from marketlens.plans import daily
from marketlens.plans.common import feature_day, training_range
from marketlens.sources.schemas import TABLES

# Thursday 7 March to Tuesday 12 March 2024. Prices and headlines are made up for the test.
BARS = "symbol string, bar_date date, open double, high double, low double, close double, volume long"
NEWS = "symbol string, date date, headline string, published_at string"


def day(number: int, month: int = 3) -> date:
    return date(2024, month, number)


@pytest.fixture(scope="module")
def inputs(spark):
    listings = spark.createDataFrame([("AAA",), ("AAA",)], "symbol string")
    bars = spark.createDataFrame(
        [
            ("AAA", day(7), 10.0, 12.0, 9.0, 11.0, 5),
            ("AAA", day(8), 11.0, 12.0, 9.0, 10.0, 5),
            ("AAA", day(11), 0.0, 12.0, 9.0, 13.0, 5),
        ],
        BARS,
    )
    news = spark.createDataFrame(
        [
            ("AAA", day(7), "Teen drama surges", "2024-03-07T08:00:00Z"),
            ("AAA", day(8), "Studio faces criticism", "2024-03-09T08:00:00Z"),
            ("AAA", day(9), "Growth", "2024-03-09T08:00:00Z"),
            ("AAA", day(11), "New thriller for adults", "2024-03-11T08:00:00"),
            ("AAA", day(12), "A plain title", "2024-03-12T08:00:00Z"),
        ],
        NEWS,
    )
    return listings, bars, news


def test_impact_report_rows(inputs):
    report = align.news_impact_report(*inputs, "2024-03-07", "2024-03-13").orderBy("date")
    got = [tuple(r) for r in report.select(F.dayofmonth("date"), "headline", "genre", "audience", "sentiment",
                                           "price_open", "price_close", "impact").collect()]
    assert got == [
        (7, "Teen drama surges", "Drama", "Youth", "Positive", 10.0, 11.0, "Positive"),
        (8, "Studio faces criticism", "Other", "General", "Negative", None, None, "News date mismatch"),
        (9, "Non-trading day", "Other", "General", "Neutral", None, None, "Weekend date"),
        (10, "Non-trading day", "Other", "General", "Neutral", None, None, "Weekend date"),
        (11, "New thriller for adults", "Thriller", "Adults", "Positive", 0.0, 13.0, "Unknown"),
        (12, "A plain title", "Other", "General", "Neutral", None, None, "Stock date mismatch"),
        (13, "No news found", "Other", "General", "Positive", None, None, "No news found"),
    ]


def test_training_history_keeps_prices_without_news(inputs):
    listings, bars, news = inputs
    history = align.training_history(listings, bars, news.where("false"), "2024-03-08", "2024-03-12").orderBy("date")
    got = [(r.date.day, r.price_open, r.price_close, r.headline, r.sentiment) for r in history.collect()]
    assert got == [
        (8, 11.0, 10.0, "No headline", "Unknown"),
        (9, None, None, "Non-trading day", "Neutral"),
        (10, None, None, "Non-trading day", "Neutral"),
        (11, 0.0, 13.0, "No headline", "Unknown"),
        (12, None, None, "No data", "Neutral"),
    ]


def test_last_close_is_carried_over_gaps(inputs):
    listings, bars, _ = inputs
    carried = align.previous_close_carry(listings, bars, "2024-03-07", "2024-03-12", seed=1.5).orderBy("date")
    assert [r.previous_close for r in carried.collect()] == [1.5, 11.0, 10.0, 10.0, 10.0, 13.0]


def test_requests_get_the_session_before_them(spark, inputs):
    requests = spark.createDataFrame(
        [(1, "AAA", day(7)), (2, "AAA", day(11)), (3, "AAA", None), (4, "BBB", day(11)), (5, "AAA", day(11))],
        "request_id long, symbol string, predict_date date",
    )
    found = align.asof_previous_session(requests, inputs[1]).orderBy("request_id").collect()
    assert [(r.request_id, r.session_date, r.close) for r in found] == [
        (1, None, None), (2, day(8), 10.0), (3, None, None), (4, None, None), (5, day(8), 10.0),
    ]


def test_headline_words(spark):
    cases = {
        None: ("Unknown", "Neutral", "Unknown", "Unknown", None),
        "": ("Unknown", "Neutral", "Unknown", "Unknown", None),
        "No headline": ("Unknown", "Neutral", "Unknown", "Unknown", None),
        "GROWTH growth, but a problem": ("Neutral", "Neutral", "Other", "General", "growth"),
        "Romance or comedy? Profit and earnings for Gen Z": ("Neutral", "Neutral", "Comedy", "Youth", "earnings,profit"),
        "Deal struggles": ("Negative", "Negative", "Other", "General", None),
        "Strong reports on trading": ("Neutral", "Positive", "Other", "General", "trading"),
    }
    rows = spark.createDataFrame([(h,) for h in cases], "headline string").select(
        "headline", text.keyword_sentiment("headline"), text.live_sentiment("headline"), text.infer_genre("headline"),
        text.infer_audience("headline"), text.financial_keywords("headline"),
    )
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == cases


def test_default_days_follow_the_newest_bar(spark, scratch):
    """A bar of the next year moves the report, the default day and the training range along."""
    bars = [("AAA", date(2024, 11, 20)), ("AAA", date(2024, 12, 31)), ("AAA", date(2025, 1, 4)), ("AAA", date(2025, 1, 7))]
    rows = spark.createDataFrame(bars, "symbol string, bar_date date")
    for name, table in {"daily_bars": rows, "listings": rows.select("symbol").distinct()}.items():
        columns = [F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES[name]]
        table.select(*columns).write.parquet(f"{scratch}/{name}.parquet")
    days = daily.calendar_spine(spark, scratch).agg(F.min("date"), F.max("date")).first()
    assert tuple(days) == (date(2024, 11, 1), date(2025, 1, 7))
    assert feature_day(spark, scratch, None) == "2025-01-07"
    assert training_range(spark, scratch, None, None) == ("2024-11-01", "2024-12-31")
    assert {r.bar_date for r in daily.last_n_bars(spark, scratch, n=1).collect()} == {date(2025, 1, 7)}
