"""Declared schemas of the landed raw tables and of the message payloads."""

from __future__ import annotations

from pyspark.sql import types as T

GENRES = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("audience", T.StringType()),
])

LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

DAILY_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

ARTICLE = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("published_at", T.StringType()),
])

NEWS_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("language", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_results", T.IntegerType()),
    T.StructField("articles", T.ArrayType(ARTICLE)),
])

INTEREST_POINTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("interest", T.LongType()),
    T.StructField("is_partial", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()),
])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

DAY_CACHE = T.StructType(
    [T.StructField("cache_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(f"f{i}", T.StringType()) for i in range(7)]
)

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("predict_date", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
])

GENRE_METRIC_EVENTS = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("audience", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("avg_interest", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

# JSON payload of a tick message; every field is read as JSON text first so a
# field of the wrong JSON type can be told apart from a missing one.
TICK_FIELDS = ("timestamp", "symbol", "open", "high", "low", "close", "volume")
NEWS_FIELDS = ("timestamp", "headline", "source", "symbol")

TABLES = {
    "genres": GENRES,
    "listings": LISTINGS,
    "daily_bars": DAILY_BARS,
    "news_responses": NEWS_RESPONSES,
    "interest_points": INTEREST_POINTS,
    "tick_messages": MESSAGES,
    "news_messages": MESSAGES,
    "day_cache": DAY_CACHE,
    "forecast_requests": FORECAST_REQUESTS,
    "genre_metric_events": GENRE_METRIC_EVENTS,
}
