"""Indicator, training and forecasting jobs over the landed daily tables.

Every model is fitted per symbol in one distributed job: least squares from
grouped sufficient statistics, forests of many symbols side by side in each task.
Symbols that cannot be modelled are left out of the forecasts and listed by
``unmodelled_symbols`` instead of failing the job.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions import text as tx
from marketlens.functions.dates import next_trading_day
from marketlens.functions.polarity import polarity
from marketlens.operators import align, indicators, models
from marketlens.operators.align import _last_session_before
from marketlens.session import materialize
from marketlens.plans.common import (daily_news, date_range, feature_day, listings, output_dir, sessions,
                                     training_range)
from marketlens.sources.sinks import write_table
from marketlens.sources.tables import read_table

NEXT_CLOSE_FEATURES = ["sentiment_score", "price_close", "price_open"]
SAME_DAY_FEATURES = ["open", "high", "low", "volume", "prev_sentiment"]
MIN_TRAIN_ROWS = 10


def indicator_table(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                    end_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The indicator table, written and read back so model steps start from storage."""
    start_date, end_date = date_range(spark, tables_dir, start_date, end_date)
    out = output_dir(spark, "indicator_table", out_dir)
    table = indicators.indicator_table(listings(spark, tables_dir), sessions(spark, tables_dir),
                                       daily_news(spark, tables_dir), start_date, end_date)
    return write_table(table, f"{out}/indicators")


def session_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.session_indicators(sessions(spark, tables_dir))


def training_table(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                   end_date: str | None = None) -> DataFrame:
    return indicators.training_table(indicator_table(spark, tables_dir, start_date, end_date))


def train_test_split(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                     end_date: str | None = None, test_fraction: float = 0.2) -> DataFrame:
    return indicators.train_test_split(training_table(spark, tables_dir, start_date, end_date), test_fraction)


def split_training(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                   end_date: str | None = None, test_fraction: float = 0.2) -> DataFrame:
    """Training rows with their split, materialised once for the model jobs."""
    rows = training_table(spark, tables_dir, start_date, end_date)
    return materialize(indicators.with_split(rows, test_fraction))


def feature_scaling_stats(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                          end_date: str | None = None) -> DataFrame:
    return indicators.feature_scaling_stats(split_training(spark, tables_dir, start_date, end_date))


def _complete(rows: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for f in indicators.FEATURES:
        cond = cond & F.col(f).isNotNull()
    return rows.where(cond)


def linear_test_predictions(split_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each symbol's linear model, fitted and stored once for all that read it, and its values for the test rows."""
    rows = _complete(split_rows)
    model = materialize(models.fit_least_squares(rows.where(F.col("split") == "train"), indicators.FEATURES,
                                                 "next_close", min_rows=MIN_TRAIN_ROWS, drop_constant=True))
    preds = models.predict_linear(rows.where(F.col("split") == "test"), model, indicators.FEATURES)
    return model, preds


def _model_report(model: DataFrame, split_rows: DataFrame, preds: DataFrame) -> DataFrame:
    rows = _complete(split_rows)
    n_test = rows.groupBy("symbol").agg(F.count_if(F.col("split") == "test").alias("n_test"))
    err = models.error_metrics(preds, "prediction", "next_close").drop("n")
    return (model.select("symbol", "n_train").join(n_test, "symbol", "left")
            .join(err, "symbol", "left")
            .select("symbol", "n_train", F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
                    "rmse", "mae"))


def linear_indicator_model(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                           end_date: str | None = None) -> DataFrame:
    return linear_report(split_training(spark, tables_dir, start_date, end_date))


def linear_report(split_rows: DataFrame, fitted: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per symbol: least squares of next close on the features, with its test error; ``fitted`` if that is done already."""
    model, preds = fitted or linear_test_predictions(split_rows)
    return _model_report(model, split_rows, preds)


def _forest_rows(split_rows: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    rows = _complete(split_rows).select("symbol", "date", F.col("split").alias("role"),
                                        *indicators.FEATURES, "next_close")
    if latest is not None:
        rows = rows.unionByName(latest)
    return rows


def forest_indicator_model(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                           end_date: str | None = None) -> DataFrame:
    """Per symbol: a 50-tree forest of next close, with its error on the test rows."""
    return forest_report(split_training(spark, tables_dir, start_date, end_date))


def forest_report(split_rows: DataFrame, preds: DataFrame | None = None) -> DataFrame:
    """Per symbol: the forest's error on the test rows, from ``preds`` if the forests are fitted already."""
    rows = _forest_rows(split_rows)
    if preds is None:
        preds = models.forest_predictions(rows, indicators.FEATURES, "next_close", min_train=MIN_TRAIN_ROWS)
    actual = rows.where(F.col("role") == "test").select("symbol", "date", "next_close")
    scored = preds.join(actual, ["symbol", "date"])
    n_train = rows.groupBy("symbol").agg(F.count_if(F.col("role") == "train").alias("n_train"),
                                         F.count_if(F.col("role") == "test").alias("n_test"))
    err = models.error_metrics(scored, "prediction", "next_close").drop("n")
    return (n_train.where(F.col("n_train") >= MIN_TRAIN_ROWS).join(err, "symbol", "left")
            .select("symbol", "n_train", "n_test", "rmse", "mae"))


def model_comparison(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                     end_date: str | None = None) -> DataFrame:
    """Per symbol: both test RMSEs and the chosen model (the forest wins ties)."""
    return compare_models(split_training(spark, tables_dir, start_date, end_date))


def compare_models(split_rows: DataFrame, forest_predictions: DataFrame | None = None,
                   linear: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    lin = linear_report(split_rows, linear).select(
        "symbol", F.col("n_train"), F.col("rmse").alias("linear_rmse"), F.col("mae").alias("linear_mae"))
    forest = forest_report(split_rows, forest_predictions).select(
        "symbol", F.col("rmse").alias("forest_rmse"), F.col("mae").alias("forest_mae"))
    both = lin.join(forest, "symbol", "full")
    best = (F.when(F.col("forest_rmse").isNull() & F.col("linear_rmse").isNull(), F.lit(None))
            .when(F.col("linear_rmse").isNull(), F.lit("forest"))
            .when(F.col("forest_rmse").isNull(), F.lit("linear"))
            .when(F.col("forest_rmse") <= F.col("linear_rmse"), F.lit("forest"))
            .otherwise(F.lit("linear")))
    return both.select("symbol", "linear_rmse", "linear_mae", "forest_rmse", "forest_mae",
                       best.alias("best_model")).where(F.col("best_model").isNotNull())


def forecast_latest(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                    end_date: str | None = None) -> DataFrame:
    """Each symbol's latest session scored with its best model, and the expected % change."""
    ind = indicator_table(spark, tables_dir, start_date, end_date)
    split_rows = materialize(indicators.with_split(indicators.training_table(ind)))
    scored_rows = _latest_feature_rows(ind)
    linear = linear_test_predictions(split_rows)
    lin = models.predict_linear(scored_rows, linear[0], indicators.FEATURES, output="linear_forecast")
    forest_in = _forest_rows(split_rows, scored_rows.select(
        "symbol", "date", F.lit("latest").alias("role"), *indicators.FEATURES,
        F.lit(None).cast("double").alias("next_close")))
    predicted = materialize(
        models.forest_predictions(forest_in, indicators.FEATURES, "next_close", min_train=MIN_TRAIN_ROWS))
    forest = predicted.where(F.col("role") == "latest").select("symbol", F.col("prediction").alias("forest_forecast"))
    tested = predicted.where(F.col("role") == "test").drop("role")
    choice = compare_models(split_rows, tested, linear).select("symbol", "best_model")
    out = (scored_rows.select("symbol", "date", "close").join(choice, "symbol")
           .join(lin.select("symbol", "linear_forecast"), "symbol", "left").join(forest, "symbol", "left"))
    forecast = F.when(F.col("best_model") == "forest", F.col("forest_forecast")).otherwise(F.col("linear_forecast"))
    return (out.withColumn("forecast", forecast).where(F.col("forecast").isNotNull())
            .select("symbol", "date", "close", "best_model", "forecast",
                    ((F.col("forecast") - F.col("close")) / F.col("close") * 100).alias("expected_change_pct")))


def _latest_feature_rows(ind: DataFrame) -> DataFrame:
    """Each symbol's latest trading row with a close, as model features."""
    rows = ind.withColumn("sentiment_score", tx.sentiment_score(tx.keyword_sentiment("headline")))
    from marketlens.operators.bars import with_volume_scaled
    rows = with_volume_scaled(rows).where(F.col("is_trading_day") & F.col("close").isNotNull())
    latest = rows.groupBy("symbol").agg(F.max("date").alias("date"))
    return _complete(rows.join(latest, ["symbol", "date"])).select("symbol", "date", "close", *indicators.FEATURES)


# ---------------------------------------------------------------- next-close forecasts

def next_close_training_rows(spark: SparkSession, tables_dir: str, train_start: str | None,
                             train_end: str | None) -> DataFrame:
    train_start, train_end = training_range(spark, tables_dir, train_start, train_end)
    hist = align.training_history(listings(spark, tables_dir), sessions(spark, tables_dir),
                                  daily_news(spark, tables_dir), train_start, train_end)
    w = Window.partitionBy("symbol").orderBy("date")
    rows = hist.select("symbol", "date", "price_open", "price_close",
                       tx.sentiment_score("sentiment").alias("sentiment_score"),
                       F.lead("price_close").over(w).alias("next_close"))
    return rows.where(F.col("next_close").isNotNull() & F.col("price_close").isNotNull()
                      & F.col("price_open").isNotNull())


def next_close_model(spark: SparkSession, tables_dir: str, train_start: str | None = None,
                     train_end: str | None = None) -> DataFrame:
    rows = next_close_training_rows(spark, tables_dir, train_start, train_end)
    return models.fit_least_squares(rows, NEXT_CLOSE_FEATURES, "next_close")


def next_close_forecast(spark: SparkSession, tables_dir: str, train_start: str | None = None,
                        train_end: str | None = None, feature_date: str | None = None) -> DataFrame:
    """Per symbol: fit next close on sentiment, close and open; score one day's report row."""
    feature_date = feature_day(spark, tables_dir, feature_date)
    model = next_close_model(spark, tables_dir, train_start, train_end)
    report = align.news_impact_report(listings(spark, tables_dir), sessions(spark, tables_dir),
                                      daily_news(spark, tables_dir), feature_date, feature_date)
    rows = (report.where(F.col("price_open").isNotNull() & F.col("price_close").isNotNull())
            .select("symbol", F.col("date").alias("feature_date"), "sentiment", "price_open", "price_close",
                    tx.sentiment_score("sentiment").alias("sentiment_score")))
    scored = models.predict_linear(rows, model, NEXT_CLOSE_FEATURES, output="forecast")
    return (scored.join(model.select("symbol", "n_train"), "symbol")
            .select("symbol", "feature_date", F.date_add("feature_date", 1).alias("target_date"),
                    "sentiment", "price_open", "price_close", "forecast", "n_train"))


def forecast_backtest(spark: SparkSession, tables_dir: str, train_from: int = 44, train_to: int = 14) -> DataFrame:
    """``next_close_forecast`` of every past day, trained on days relative to it, beside the close later realised.

    The forecast of day ``d`` learns from days ``d - train_from`` to ``d - train_to``. The sums that least squares needs are
    taken over that sliding range for all days at once, so a symbol's history is read and sorted a single time.
    """
    first, newest = date_range(spark, tables_dir, None, None)
    after = str(date.fromisoformat(newest) + timedelta(days=1))
    inputs = listings(spark, tables_dir), sessions(spark, tables_dir), daily_news(spark, tables_dir), first, after
    by_day = Window.partitionBy("symbol").orderBy("day")
    history = align.training_history(*inputs).select(
        "symbol", "date", F.unix_date("date").alias("day"), "price_open", "price_close",
        tx.sentiment_score("sentiment").alias("sentiment_score")).withColumn("next_close", F.lead("price_close").over(by_day))
    usable = F.col("next_close").isNotNull() & F.col("price_close").isNotNull() & F.col("price_open").isNotNull()
    # The last day of the range has no next close within it.
    learned = by_day.rangeBetween(-train_from, -train_to - 1)
    stats = models.stat_columns([f"x_{f}" for f in NEXT_CLOSE_FEATURES], "y") | {"n": F.count("y")}
    days = (history.withColumns({f"x_{f}": F.when(usable, F.col(f)) for f in NEXT_CLOSE_FEATURES}
                                | {"y": F.when(usable, F.col("next_close"))})
            .select("symbol", "date", F.col("next_close").alias("actual_close"),
                    *(stat.over(learned).alias(name) for name, stat in stats.items())))
    scored = (align.news_impact_report(*inputs).where(F.col("price_open").isNotNull() & F.col("price_close").isNotNull())
              .select("symbol", "date", "sentiment", "price_open", "price_close",
                      tx.sentiment_score("sentiment").alias("sentiment_score")))
    fitted = models.solved_models(scored.join(days.where("n > 0"), ["symbol", "date"]), len(NEXT_CLOSE_FEATURES))
    return fitted.select("symbol", F.col("date").alias("feature_date"), F.date_add("date", 1).alias("target_date"), "sentiment",
                         "price_close", models.linear_value(NEXT_CLOSE_FEATURES).alias("forecast"), "actual_close", "n_train")


def unmodelled_symbols(spark: SparkSession, tables_dir: str, train_start: str | None = None,
                       train_end: str | None = None) -> DataFrame:
    """Listed symbols without a next-close model, with the training row count."""
    rows = next_close_training_rows(spark, tables_dir, train_start, train_end)
    counts = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    model = next_close_model(spark, tables_dir, train_start, train_end).select("symbol")
    return (listings(spark, tables_dir).select("symbol").distinct()
            .join(model, "symbol", "left_anti").join(counts, "symbol", "left")
            .select("symbol", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.when(F.col("n_rows").isNull(), F.lit("no training rows"))
                    .otherwise(F.lit("no unique solution")).alias("reason")))


def next_session_forecast(spark: SparkSession, tables_dir: str, train_start: str | None = None,
                          train_end: str | None = None) -> DataFrame:
    """Answer each forecast request from the last session strictly before its date."""
    model = next_close_model(spark, tables_dir, train_start, train_end)
    requests = read_table(spark, tables_dir, "forecast_requests").where(F.col("predict_date").isNotNull())
    bars = sessions(spark, tables_dir).where(F.col("open").isNotNull())
    prev = _last_session_before(requests, bars, "predict_date")
    news = daily_news(spark, tables_dir).select(
        "symbol", F.col("date").alias("session_date"), tx.keyword_sentiment("headline").alias("news_sentiment"))
    rows = (requests.select("request_id", "symbol", "predict_date")
            .join(prev, ["symbol", "predict_date"])
            .where(F.col("prev").isNotNull())
            .select("request_id", "symbol", "predict_date", F.col("prev.bar_date").alias("session_date"),
                    F.col("prev.open").alias("price_open"), F.col("prev.close").alias("price_close"))
            .join(news, ["symbol", "session_date"], "left")
            .withColumn("sentiment", F.coalesce("news_sentiment", F.lit("Unknown")))
            .withColumn("sentiment_score", tx.sentiment_score("sentiment")))
    scored = models.predict_linear(rows, model, NEXT_CLOSE_FEATURES, output="forecast")
    return scored.select("request_id", "symbol", "predict_date",
                         next_trading_day("predict_date").alias("target_date"),
                         "session_date", "sentiment", "forecast")


def prediction_vs_actual(spark: SparkSession, tables_dir: str, train_start: str | None = None,
                         train_end: str | None = None, feature_date: str | None = None) -> DataFrame:
    fc = next_close_forecast(spark, tables_dir, train_start, train_end, feature_date)
    actual = sessions(spark, tables_dir).select("symbol", F.col("bar_date").alias("target_date"),
                                                F.col("close").alias("actual_close"))
    return (fc.join(actual, ["symbol", "target_date"], "left")
            .select("symbol", "feature_date", "target_date", "forecast", "actual_close",
                    (F.col("forecast") - F.col("actual_close")).alias("error")))


def regression_metrics(spark: SparkSession, tables_dir: str, train_start: str | None = None,
                       train_end: str | None = None, feature_date: str | None = None) -> DataFrame:
    pva = prediction_vs_actual(spark, tables_dir, train_start, train_end, feature_date)
    return models.error_metrics(pva, "forecast", "actual_close")


def same_day_close_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit close on open, high, low, volume and the previous session's headline polarity.

    The label is the same day's close.  Each symbol's last bar is then scored
    with its own polarity as ``prev_sentiment`` and dated one calendar day on.
    """
    bars = align.bars_with_news(sessions(spark, tables_dir), daily_news(spark, tables_dir))
    w = Window.partitionBy("symbol").orderBy("bar_date")
    scored_polarity = F.when(tx.is_missing("headline"), F.lit(0.0)).otherwise(polarity("headline"))
    rows = (bars.withColumn("polarity", scored_polarity)
            .withColumn("prev_sentiment", F.lag("polarity").over(w))
            .withColumn("volume", F.col("volume").cast("double")))
    complete = F.lit(True)
    for c in ["close", *SAME_DAY_FEATURES]:
        complete = complete & F.col(c).isNotNull()
    train = rows.where(complete)
    model = models.fit_least_squares(train, SAME_DAY_FEATURES, "close", drop_constant=True)
    last_date = bars.groupBy("symbol").agg(F.max("bar_date").alias("bar_date"))
    last = (rows.join(last_date, ["symbol", "bar_date"])
            .withColumn("prev_sentiment", F.col("polarity")))
    scored = models.predict_linear(last, model, SAME_DAY_FEATURES, output="forecast")
    return (scored.join(model.select("symbol", "n_train"), "symbol")
            .where(F.col("forecast").isNotNull())
            .select("symbol", F.col("bar_date").alias("last_bar_date"),
                    F.date_add("bar_date", 1).alias("forecast_date"), "polarity", "forecast", "n_train"))


def sentiment_rows(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                   end_date: str | None = None) -> DataFrame:
    """History rows with a real headline and their open-to-close % change."""
    start_date, end_date = date_range(spark, tables_dir, start_date, end_date)
    hist = align.training_history(listings(spark, tables_dir), sessions(spark, tables_dir),
                                  daily_news(spark, tables_dir), start_date, end_date)
    rows = hist.where(F.col("headline").isNotNull()
                      & ~F.col("headline").isin(align.NON_TRADING_DAY, align.NO_DATA))
    o, c = F.col("price_open"), F.col("price_close")
    return rows.withColumn("price_change_pct", F.when(o != 0, (c - o) / o * 100))


def sentiment_patterns(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                       end_date: str | None = None) -> DataFrame:
    return (sentiment_rows(spark, tables_dir, start_date, end_date).groupBy("symbol", "sentiment")
            .agg(F.avg("price_change_pct").alias("avg_price_change_pct"),
                 F.count(F.lit(1)).alias("num_days")))


def sentiment_hit_rate(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                       end_date: str | None = None) -> DataFrame:
    rows = sentiment_rows(spark, tables_dir, start_date, end_date)
    s, pct = F.col("sentiment"), F.col("price_change_pct")
    agg = rows.groupBy("symbol").agg(
        F.count_if(s == "Positive").alias("pos"), F.count_if((s == "Positive") & (pct > 0)).alias("pos_up"),
        F.count_if(s == "Negative").alias("neg"), F.count_if((s == "Negative") & (pct < 0)).alias("neg_down"))
    return agg.select(
        "symbol",
        F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(F.col("pos_up") * 100.0 / F.col("pos")).alias("positive_up_pct"),
        F.when(F.col("neg") == 0, F.lit(0.0)).otherwise(F.col("neg_down") * 100.0 / F.col("neg")).alias("negative_down_pct"))


def sentiment_distribution(spark: SparkSession, tables_dir: str, start_date: str | None = None,
                           end_date: str | None = None) -> DataFrame:
    ind = indicator_table(spark, tables_dir, start_date, end_date).where(F.col("headline").isNotNull())
    return (ind.groupBy(tx.keyword_sentiment("headline").alias("sentiment"))
            .agg(F.count(F.lit(1)).alias("n_days"))
            .orderBy(F.col("n_days").desc(), F.col("sentiment")))


def post_news_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and sentiment: mean close-to-close return from the news day to the next session."""
    news = daily_news(spark, tables_dir).select(
        "symbol", "date", tx.keyword_sentiment("headline").alias("sentiment"))
    bars = sessions(spark, tables_dir).where(F.col("close").isNotNull())
    keys = news.select("symbol", F.date_add("date", 1).alias("after"), "date")
    prior = _last_session_before(keys, bars, "after", fields=("close",)).select(
        "symbol", F.date_sub("after", 1).alias("date"), F.col("prev.close").alias("prior"))
    nxt = _first_session_after(news, bars)
    rows = news.join(prior, ["symbol", "date"], "left").join(nxt, ["symbol", "date"], "left")
    ret = F.when(F.col("prior") != 0, (F.col("next") - F.col("prior")) / F.col("prior") * 100)
    return (rows.withColumn("r", ret).groupBy("symbol", "sentiment")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("r").alias("mean_next_return_pct")))


def _first_session_after(keys: DataFrame, bars: DataFrame) -> DataFrame:
    """For distinct (symbol, date) keys: the close of the first bar strictly after the date."""
    k = (keys.select("symbol", F.col("date").alias("d")).distinct()
         .select("symbol", "d", F.lit(1).alias("kind"), F.lit(None).cast("double").alias("c")))
    b = bars.select("symbol", F.col("bar_date").alias("d"), F.lit(0).alias("kind"), F.col("close").alias("c"))
    w = (Window.partitionBy("symbol").orderBy(F.col("d").desc(), F.col("kind").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = k.unionByName(b).withColumn("next", F.last("c", ignorenulls=True).over(w))
    return merged.where(F.col("kind") == 1).select("symbol", F.col("d").alias("date"), "next")
