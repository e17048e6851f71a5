"""One row per symbol and day: the price, the headline and the search interest of its brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import text as tx
from marketlens.functions.prices import percent_change

BRAND_DAY = ("symbol string, date date, price_open double, price_close double, volume bigint, change_pct double, "
             "n_articles bigint, headline string, sentiment string, interest bigint")


def brand_days(sessions: DataFrame, news_counts: DataFrame, daily_news: DataFrame, interest: DataFrame) -> DataFrame:
    """Every day known to session bars, news requests or the brand's own interest series.

    All inputs have at most one row per symbol and day, so they are put one below the other and meet in a single
    grouping. What a day lacks is NULL; ``n_articles`` is then 0.
    """
    parts = [
        sessions.select("symbol", F.col("bar_date").alias("date"), F.struct("open", "close", "volume").alias("bar")),
        news_counts.select("symbol", F.col("request_date").alias("date"), F.struct(F.col("n_articles").alias("n")).alias("news")),
        daily_news.select("symbol", "date", F.struct("headline").alias("article")),
        interest.where(F.col("genre").isNull()).select("symbol", F.col("observed_date").alias("date"),
                                                       F.struct("interest").alias("searched")),
    ]
    known = parts[0]
    for part in parts[1:]:
        known = known.unionByName(part, allowMissingColumns=True)
    day = known.groupBy("symbol", "date").agg(*(F.first(kind, ignorenulls=True).alias(kind) for kind in ("bar", "news", "article", "searched")))
    opened, closed = F.col("bar.open"), F.col("bar.close")
    return day.select(
        "symbol", "date", opened.alias("price_open"), closed.alias("price_close"), "bar.volume",
        percent_change(opened, closed).alias("change_pct"), F.coalesce("news.n", F.lit(0)).cast("bigint").alias("n_articles"),
        "article.headline",
        F.when(F.col("article").isNotNull(), tx.keyword_sentiment("article.headline")).alias("sentiment"), "searched.interest")
