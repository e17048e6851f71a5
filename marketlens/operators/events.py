"""What prices and search interest do around headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.functions import text as tx
from marketlens.functions.prices import percent_change


def abnormal_returns(sessions: DataFrame) -> DataFrame:
    """Per usable bar (a close above 0) its number within the symbol and its return less the mean return of its day.

    A symbol's first usable bar has no return, and so no ``abnormal_pct``.
    """
    by_day = Window.partitionBy("symbol").orderBy("bar_date")
    bars = sessions.where(F.col("close") > 0).select(
        "symbol", "bar_date", F.row_number().over(by_day).alias("session"),
        percent_change(F.lag("close").over(by_day), "close").alias("return_pct"))
    market = bars.groupBy("bar_date").agg(F.avg("return_pct").alias("market_pct"))
    return bars.join(market, "bar_date").select("symbol", "bar_date", "session",
                                                (F.col("return_pct") - F.col("market_pct")).alias("abnormal_pct"))


def _first_session_from(days: DataFrame, bars: DataFrame) -> DataFrame:
    """For distinct (symbol, date): the number of the first bar on or after the date; none without one."""
    asked = days.select("symbol", "date", F.lit(None).cast("int").alias("session")).distinct()
    known = bars.select("symbol", F.col("bar_date").alias("date"), "session")
    # From the newest day back, a day's own bar before the question for it.
    back = Window.partitionBy("symbol").orderBy(F.col("date").desc(), F.col("session").isNull())
    found = asked.union(known).withColumn("next", F.last("session", ignorenulls=True).over(back))
    return found.where(F.col("session").isNull() & F.col("next").isNotNull()).select("symbol", "date", F.col("next").alias("session"))


def event_study(sessions: DataFrame, daily_news: DataFrame, reach: int = 5) -> DataFrame:
    """Mean abnormal return per headline sentiment and number of sessions from the headline.

    Session 0 is the symbol's first usable bar on or after the headline's day. Headlines that share it are counted before
    they meet the bars around it, which they do by session number: no range of days is searched.
    """
    bars = abnormal_returns(sessions)
    news = daily_news.select("symbol", "date", tx.keyword_sentiment("headline").alias("sentiment"))
    events = news.join(_first_session_from(news, bars), ["symbol", "date"]).groupBy("symbol", "session", "sentiment").agg(
        F.count(F.lit(1)).alias("n"))
    around = events.withColumn("offset", F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
    around = around.withColumn("session", F.col("session") + F.col("offset"))
    valued = around.join(bars.where(F.col("abnormal_pct").isNotNull()), ["symbol", "session"])
    means = valued.groupBy("sentiment", "offset").agg(
        F.sum("n").alias("n_events"), (F.sum(F.col("n") * F.col("abnormal_pct")) / F.sum("n")).alias("mean_abnormal_pct"))
    so_far = Window.partitionBy("sentiment").orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return means.select("sentiment", "offset", "n_events", "mean_abnormal_pct",
                        F.sum("mean_abnormal_pct").over(so_far).alias("cumulative_pct"))


def interest_lift(daily_news: DataFrame, interest: DataFrame, genres: DataFrame, days: int = 7) -> DataFrame:
    """Mean search interest in a brand's genre before and from a headline that names it, per genre and sentiment.

    Headlines are put among the days of their series, and one sliding pass over each series gives both means of all of them.
    Headlines without a value on either side play no part.
    """
    events = daily_news.select("symbol", tx.infer_genre("headline").alias("genre"), "date",
                               tx.keyword_sentiment("headline").alias("sentiment")).join(genres.select("genre").distinct(), "genre")
    series = interest.where(F.col("genre").isNotNull()).select("symbol", "genre", F.col("observed_date").alias("date"), "interest")
    line = series.unionByName(events, allowMissingColumns=True).withColumn("day", F.unix_date("date"))
    by_day = Window.partitionBy("symbol", "genre").orderBy("day")
    line = line.select("genre", "sentiment", F.avg("interest").over(by_day.rangeBetween(-days, -1)).alias("before"),
                       F.avg("interest").over(by_day.rangeBetween(0, days - 1)).alias("after"))
    both = line.where(F.col("sentiment").isNotNull() & F.col("before").isNotNull() & F.col("after").isNotNull())
    means = both.groupBy("genre", "sentiment").agg(F.count(F.lit(1)).alias("n_events"), F.avg("before").alias("mean_before"),
                                                   F.avg("after").alias("mean_after"))
    return means.withColumn("mean_lift", F.col("mean_after") - F.col("mean_before"))
