"""Daily jobs: landing bars and news, the impact report and calendar views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import align, bars, cache, events, interest, news
from marketlens.functions.dates import check_range
from marketlens.plans.common import (daily_news, date_range, landed_interest, listings,
                                     newest_day, output_dir, sessions, stored_report_dir)
from marketlens.sources.sinks import export_csv, stored_or_computed, write_table
from marketlens.sources.tables import read_table


def clean_daily_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the vendor bars: weekend rows to ``quarantine``, current bars to ``bars``."""
    out = output_dir(spark, "clean_daily_bars", out_dir)
    raw = read_table(spark, tables_dir, "daily_bars")
    write_table(bars.weekend_bar_quarantine(raw), f"{out}/quarantine")
    return write_table(bars.clean_daily_bars(raw), f"{out}/bars")


def article_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land one row per returned article as the ``articles`` table."""
    out = output_dir(spark, "article_landing", out_dir)
    articles = news.article_landing(read_table(spark, tables_dir, "news_responses"))
    return write_table(articles, f"{out}/articles")


def latest_article_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_news(spark, tables_dir)


def headline_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news.headline_labels(read_table(spark, tables_dir, "news_responses"))


def headline_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news.headline_polarity(read_table(spark, tables_dir, "news_responses"))


def daily_news_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news.daily_news_counts(read_table(spark, tables_dir, "news_responses"))


def headline_keyword_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news.headline_keyword_frequency(read_table(spark, tables_dir, "news_responses"))


def approx_distinct_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return news.approx_distinct_headlines(read_table(spark, tables_dir, "news_responses"))


def news_impact_report(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                       end_date: str | None = None, export_dir: str | None = None) -> DataFrame:
    """The impact report, stored per (tables, start, end) and reused when present.

    The stored table is also exported as one headered CSV file ordered by
    symbol and date, to ``export_dir`` or beside the stored table.
    """
    start_date, end_date = date_range(spark, tables_dir, start_date, end_date)
    check_range(start_date, end_date)
    stored = stored_report_dir(spark, "news_impact_report", tables_dir, start_date, end_date)
    report = stored_or_computed(
        spark, f"{stored}/table",
        lambda: align.news_impact_report(listings(spark, tables_dir), sessions(spark, tables_dir),
                                         daily_news(spark, tables_dir), start_date, end_date))
    export_csv(report, export_dir or f"{stored}/csv", ["symbol", "date"])
    return report


def news_event_study(spark: SparkSession, tables_dir: str, reach: int = 5) -> DataFrame:
    return events.event_study(sessions(spark, tables_dir), daily_news(spark, tables_dir), reach)


def headline_interest_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.interest_lift(daily_news(spark, tables_dir), landed_interest(spark, tables_dir),
                                read_table(spark, tables_dir, "genres"))


def training_history(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                     end_date: str | None = None) -> DataFrame:
    start_date, end_date = date_range(spark, tables_dir, start_date, end_date)
    return align.training_history(listings(spark, tables_dir), sessions(spark, tables_dir),
                                   daily_news(spark, tables_dir), start_date, end_date)


def bars_with_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align.bars_with_news(sessions(spark, tables_dir), daily_news(spark, tables_dir))


def ohlc_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.ohlc_consistency_flags(sessions(spark, tables_dir))


def missing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.missing_sessions(sessions(spark, tables_dir))


def calendar_spine(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                   end_date: str | None = None) -> DataFrame:
    start_date, end_date = date_range(spark, tables_dir, start_date, end_date)
    return align.calendar_days(listings(spark, tables_dir), start_date, end_date)


def latest_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.latest_session(sessions(spark, tables_dir))


def last_n_bars(spark: SparkSession, tables_dir: str, as_of: str | None = None, n: int = 5) -> DataFrame:
    as_of = newest_day(spark, tables_dir, as_of)
    return bars.last_n_bars(sessions(spark, tables_dir), as_of, n)


def first_n_by_date(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return bars.first_n_by_date(sessions(spark, tables_dir), n)


def volume_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.volume_zscore(sessions(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.summary_stats(sessions(spark, tables_dir))


def top_volume_symbols(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return bars.top_volume_symbols(sessions(spark, tables_dir), k)


def close_list_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.close_list_volatility(sessions(spark, tables_dir))


def return_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.return_quantiles_approx(sessions(spark, tables_dir))


def next_close_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.next_close_labels(sessions(spark, tables_dir))


def previous_close_carry(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                         end_date: str | None = None, seed: float | None = None) -> DataFrame:
    start_date, end_date = date_range(spark, tables_dir, start_date, end_date)
    return align.previous_close_carry(listings(spark, tables_dir), sessions(spark, tables_dir),
                                      start_date, end_date, seed)


def asof_previous_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align.asof_previous_session(read_table(spark, tables_dir, "forecast_requests"),
                                       sessions(spark, tables_dir))


def trading_day_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align.trading_day_resolution(read_table(spark, tables_dir, "forecast_requests"))


def forecast_request_validation(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Every request with its status; valid and rejected requests land apart.

    One write partitioned by ``outcome`` puts ``outcome=valid`` and
    ``outcome=rejected`` (with the reason in ``status``) in separate folders.
    """
    out = output_dir(spark, "forecast_request_validation", out_dir)
    status = align.forecast_request_status(read_table(spark, tables_dir, "forecast_requests"),
                                           listings(spark, tables_dir), sessions(spark, tables_dir))
    outcome = F.when(F.col("status") == "ok", F.lit("valid")).otherwise(F.lit("rejected"))
    written = write_table(status.withColumn("outcome", outcome), f"{out}/requests", ["outcome"])
    return written.select(*status.columns)


def day_cache_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the cache lines into ``rows``; header and short lines go to ``quarantine``."""
    out = output_dir(spark, "day_cache_load", out_dir)
    lines = read_table(spark, tables_dir, "day_cache")
    write_table(cache.cache_quarantine(lines), f"{out}/quarantine")
    return write_table(cache.day_cache_load(lines), f"{out}/rows")


def interest_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the current daily interest values as the ``interest`` table."""
    out = output_dir(spark, "interest_landing", out_dir)
    return write_table(landed_interest(spark, tables_dir), f"{out}/interest")


def genre_snapshot(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                   export_dir: str | None = None) -> DataFrame:
    """The genre snapshot, also exported as one headered CSV file."""
    as_of = newest_day(spark, tables_dir, as_of)
    snap = interest.genre_snapshot(sessions(spark, tables_dir), landed_interest(spark, tables_dir),
                                   read_table(spark, tables_dir, "genres"), as_of)
    out = output_dir(spark, "genre_snapshot", None)
    snap = write_table(snap, f"{out}/table")
    export_csv(snap, export_dir or f"{out}/csv", ["symbol", "genre"])
    return snap


def genre_allocation(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                     export_dir: str | None = None) -> DataFrame:
    """The interest-weighted allocation, also exported as one headered CSV file."""
    as_of = newest_day(spark, tables_dir, as_of)
    alloc = interest.genre_allocation(listings(spark, tables_dir), sessions(spark, tables_dir),
                                      landed_interest(spark, tables_dir),
                                      read_table(spark, tables_dir, "genres"), as_of)
    out = output_dir(spark, "genre_allocation", None)
    alloc = write_table(alloc, f"{out}/table")
    export_csv(alloc, export_dir or f"{out}/csv", ["symbol", "genre"])
    return alloc


def interest_price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest.interest_price_correlation(landed_interest(spark, tables_dir), sessions(spark, tables_dir))


def genre_interest_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest.genre_interest_weekly(landed_interest(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating what the bar queries return, used by
# the test suite to check the Spark plans over the landed tables.

SESSION_BARS_SQL = """
WITH typed AS (
    SELECT symbol, bar_date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume, ingested_at
    FROM daily_bars
    WHERE dayofweek(bar_date) NOT IN (0, 6)
), distinct_rows AS (
    SELECT DISTINCT * FROM typed
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol, bar_date
                              ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                       open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY symbol, bar_date) AS revision_count
    FROM distinct_rows
)
SELECT symbol, bar_date, open, high, low, close, volume, ingested_at, revision_count
FROM ranked WHERE rn = 1
"""

LATEST_SESSION_SQL = f"""
WITH sessions AS ({SESSION_BARS_SQL})
SELECT symbol, bar_date, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS rn FROM sessions)
WHERE rn = 1
"""

MISSING_SESSIONS_SQL = f"""
WITH sessions AS ({SESSION_BARS_SQL}),
span AS (SELECT symbol, min(bar_date) AS first_day, max(bar_date) AS last_day FROM sessions GROUP BY symbol),
days AS (
    SELECT symbol,
           CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP) + INTERVAL 1 DAY,
                                       CAST(last_day AS TIMESTAMP) - INTERVAL 1 DAY,
                                       INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM span
)
SELECT d.symbol, d.missing_date
FROM days d LEFT JOIN sessions s ON s.symbol = d.symbol AND s.bar_date = d.missing_date
WHERE s.symbol IS NULL AND dayofweek(d.missing_date) NOT IN (0, 6)
"""

SUMMARY_STATS_SQL = f"""
WITH sessions AS ({SESSION_BARS_SQL}),
vals AS (
    SELECT symbol, close, CAST(volume AS DOUBLE) AS volume,
           CASE WHEN open IS NULL OR open = 0 THEN 0.0
                WHEN close IS NULL THEN NULL
                ELSE (close - open) / open * 100 END AS change_pct
    FROM sessions
)
SELECT symbol, 'close' AS metric, count(close) AS n, avg(close) AS mean, stddev_samp(close) AS stddev,
       min(close) AS min, max(close) AS max FROM vals GROUP BY symbol
UNION ALL
SELECT symbol, 'volume', count(volume), avg(volume), stddev_samp(volume), min(volume), max(volume)
FROM vals GROUP BY symbol
UNION ALL
SELECT symbol, 'change_pct', count(change_pct), avg(change_pct), stddev_samp(change_pct),
       min(change_pct), max(change_pct) FROM vals GROUP BY symbol
"""

OHLC_CONSISTENCY_CHECK_SQL = f"""
WITH sessions AS ({SESSION_BARS_SQL}),
flags AS (
    SELECT symbol, bar_date,
           coalesce(high < open, false) OR coalesce(high < close, false) AS high_below_body,
           coalesce(low > open, false) OR coalesce(low > close, false) AS low_above_body,
           coalesce(open = 0, false) AS zero_open,
           open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL AS null_price
    FROM sessions
)
SELECT * FROM flags WHERE high_below_body OR low_above_body OR zero_open OR null_price
"""

VOLUME_ZSCORE_SQL = f"""
WITH sessions AS ({SESSION_BARS_SQL}),
stats AS (
    SELECT CASE WHEN avg(volume) IS NULL OR avg(volume) = 0 THEN 1000000.0 ELSE avg(volume) END AS m,
           CASE WHEN stddev_samp(volume) IS NULL OR stddev_samp(volume) = 0 THEN 100000.0
                ELSE stddev_samp(volume) END AS s
    FROM sessions
)
SELECT symbol, bar_date, volume, (volume - m) / s AS volume_scaled FROM sessions, stats
"""

CLOSE_LIST_VOLATILITY_SQL = f"""
WITH sessions AS ({SESSION_BARS_SQL})
SELECT symbol, strftime(bar_date, '%Y-%m') AS month, count(close) AS n_closes,
       CASE WHEN count(close) < 2 THEN 0.0 ELSE stddev_samp(close) END AS volatility
FROM sessions GROUP BY symbol, strftime(bar_date, '%Y-%m')
"""

TOP_VOLUME_SYMBOLS_SQL = f"""
WITH sessions AS ({SESSION_BARS_SQL})
SELECT bar_date, CAST(rank AS INTEGER) AS rank, symbol, volume
FROM (SELECT bar_date, symbol, volume,
             row_number() OVER (PARTITION BY bar_date ORDER BY volume DESC, symbol) AS rank
      FROM sessions WHERE volume IS NOT NULL)
WHERE rank <= 10
"""

NEXT_CLOSE_LABELS_SQL = f"""
WITH sessions AS ({SESSION_BARS_SQL})
SELECT s.symbol, s.bar_date, s.close, n.close AS next_close_calendar,
       lead(s.close) OVER (PARTITION BY s.symbol ORDER BY s.bar_date) AS next_close_session
FROM sessions s LEFT JOIN sessions n ON n.symbol = s.symbol AND n.bar_date = s.bar_date + 1
"""

FIRST_N_BY_DATE_SQL = f"""
WITH sessions AS ({SESSION_BARS_SQL})
SELECT CAST(row_number() OVER (ORDER BY bar_date, symbol) AS INTEGER) AS position,
       symbol, bar_date, open, close, volume
FROM sessions ORDER BY bar_date, symbol LIMIT 10
"""

LAST_N_BARS_SQL = f"""
WITH sessions AS ({SESSION_BARS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS position
    FROM sessions
), kept AS (SELECT * FROM ranked WHERE position <= 5)
SELECT symbol, CAST(position AS INTEGER) AS position, bar_date, open, close,
       avg(close) OVER (PARTITION BY symbol) AS mean_close
FROM kept
"""
