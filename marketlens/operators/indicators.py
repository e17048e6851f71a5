"""Technical indicators over price rows, and the model training table.

Indicator frames count rows of one symbol in date order.  A symbol contributes
at most one row per calendar day, so every window partition is bounded by the
length of the date range, never by the data volume of a busy symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions import text as tx
from marketlens.functions.dates import calendar_spine, check_range, is_weekend
from marketlens.functions.prices import gain, loss, percent_change
from marketlens.operators.bars import with_volume_scaled

FEATURES = ["sentiment_score", "ma_5", "ma_20", "volatility_5", "momentum_1d", "momentum_5d",
            "rsi_like", "daily_range_pct", "volume_scaled", "day_of_week"]

INDICATOR_COLUMNS = [
    "symbol", "date", "is_trading_day", "day_of_week", "open", "high", "low", "close", "volume",
    "price_change", "price_change_pct", "daily_range", "daily_range_pct", "ma_5", "ma_20",
    "volatility_5", "volatility_20", "close_lag_1", "close_lag_5", "momentum_1d", "momentum_5d",
    "avg_gain", "avg_loss", "rsi_like", "previous_close", "headline", "keywords"]

TRAINING_COLUMNS = ["symbol", "date", *FEATURES, "close", "next_close"]


def momentum(close: Column, lagged: Column) -> Column:
    """Percent change from a lagged close: 0.0 without a lag, NULL without a close or for a zero lag."""
    return (F.when(lagged.isNull(), F.lit(0.0))
            .when(close.isNull() | (lagged == 0), F.lit(None).cast("double"))
            .otherwise((close - lagged) / lagged * 100))


def rsi_like(avg_gain: Column, avg_loss: Column) -> Column:
    return F.when(avg_loss == 0, F.lit(50.0)).otherwise(100 - 100 / (1 + avg_gain / avg_loss))


def with_indicators(rows: DataFrame, order_col: str) -> DataFrame:
    """Add moving averages, volatility, lags, momentum and the RSI-like index.

    ``rows`` need ``symbol``, ``order_col``, ``open`` and ``close``; all
    windows share one partitioning and ordering, so Spark sorts once.
    """
    base = Window.partitionBy("symbol").orderBy(order_col)

    def last(n: int) -> Window:
        return base.rowsBetween(-(n - 1), Window.currentRow)

    close = F.col("close")
    change = close - F.col("open")
    out = rows.withColumns({
        "ma_5": F.avg(close).over(last(5)),
        "ma_20": F.avg(close).over(last(20)),
        "volatility_5": F.stddev_samp(close).over(last(5)),
        "volatility_20": F.stddev_samp(close).over(last(20)),
        "close_lag_1": F.lag(close, 1).over(base),
        "close_lag_5": F.lag(close, 5).over(base),
        "avg_gain": F.avg(gain(change)).over(last(20)),
        "avg_loss": F.avg(loss(change)).over(last(20)),
    })
    nan_safe = {c: F.when(~F.isnan(c), F.col(c)) for c in ("volatility_5", "volatility_20")}
    return out.withColumns({
        **nan_safe,
        "momentum_1d": momentum(close, F.col("close_lag_1")),
        "momentum_5d": momentum(close, F.col("close_lag_5")),
        "rsi_like": rsi_like(F.col("avg_gain"), F.col("avg_loss")),
    })


def session_indicators(sessions: DataFrame) -> DataFrame:
    """Indicators over session bars only, skipping closed days."""
    rows = with_indicators(sessions.select("symbol", "bar_date", "open", "close"), "bar_date")
    return rows.select("symbol", "bar_date", "close", "ma_5", "ma_20", "volatility_5", "volatility_20",
                       "momentum_1d", "momentum_5d", "avg_gain", "avg_loss", "rsi_like")


def indicator_table(listings: DataFrame, sessions: DataFrame, daily_news: DataFrame,
                    start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Per symbol and calendar day: the bar, derived prices, indicators and headline."""
    s, e = check_range(start, end)
    spine = calendar_spine(listings, s, e)
    bars = (sessions.where(F.col("bar_date").between(F.lit(s), F.lit(e)))
            .select("symbol", F.col("bar_date").alias("date"), "open", "high", "low", "close", "volume"))
    news = daily_news.select("symbol", "date", F.col("headline").alias("news_headline"))
    weekend = is_weekend("date")
    days = spine.join(bars, ["symbol", "date"], "left").join(news, ["symbol", "date"], "left")
    prices = ["open", "high", "low", "close"]
    days = days.select(
        "symbol", "date", (~weekend).alias("is_trading_day"), F.dayofweek("date").alias("day_of_week"),
        *[F.when(~weekend, F.col(p)).alias(p) for p in prices],
        F.when(~weekend, F.col("volume")).alias("volume"),
        F.when(~weekend, F.col("news_headline")).alias("headline"))
    days = days.withColumns({
        "price_change": F.col("close") - F.col("open"),
        "price_change_pct": _pct_or_zero("open", F.col("close") - F.col("open")),
        "daily_range": F.col("high") - F.col("low"),
        "daily_range_pct": _pct_or_zero("low", F.col("high") - F.col("low")),
    })
    out = with_indicators(days, "date")
    carry = (Window.partitionBy("symbol").orderBy("date")
             .rowsBetween(Window.unboundedPreceding, -1))
    out = out.withColumns({
        "previous_close": F.last("close", ignorenulls=True).over(carry),
        "keywords": tx.financial_keywords("headline"),
    })
    return out.select(*INDICATOR_COLUMNS)


def _pct_or_zero(divisor: str, amount: Column) -> Column:
    d = F.col(divisor)
    return F.when(d.isNull() | (d == 0), F.lit(0.0)).otherwise(amount / d * 100)


def training_table(indicators: DataFrame) -> DataFrame:
    """Model features and the next calendar row's close as the label."""
    w = Window.partitionBy("symbol").orderBy("date")
    rows = indicators.withColumns({
        "sentiment_score": tx.sentiment_score(tx.keyword_sentiment("headline")),
        "next_close": F.lead("close").over(w),
    })
    rows = with_volume_scaled(rows)
    kept = rows.where(F.col("is_trading_day") & F.col("close").isNotNull() & F.col("next_close").isNotNull())
    return kept.select(*TRAINING_COLUMNS)


def _split_column(test_fraction: float) -> Column:
    latest_first = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    whole = Window.partitionBy("symbol")
    n_test = F.floor(F.count(F.lit(1)).over(whole) * F.lit(float(test_fraction)))
    return F.when(F.row_number().over(latest_first) <= n_test, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(training: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Per symbol, the latest ``floor(test_fraction * n)`` rows are test, the rest train.

    The split depends only on dates, so it repeats exactly on any cluster.
    """
    return with_split(training, test_fraction).select("symbol", "date", "split")


def with_split(training: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Training rows with their ``split`` column (windows, not a self-join)."""
    return training.withColumn("split", _split_column(test_fraction))


def feature_scaling_stats(split_rows: DataFrame, features=FEATURES) -> DataFrame:
    """Per symbol and feature over train rows: non-NULL count, mean and sample stddev."""
    train = split_rows.where(F.col("split") == "train")
    long = train.select("symbol", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("p"))
    sd = F.stddev_samp("p.x")
    return (long.groupBy("symbol", F.col("p.feature").alias("feature"))
            .agg(F.count("p.x").alias("n"), F.avg("p.x").alias("mean"), sd.alias("sd"))
            .select("symbol", "feature", "n", "mean",
                    F.when((F.col("n") >= 2) & ~F.isnan("sd"), F.col("sd")).alias("stddev")))
