"""News API responses: flattening, the headline of the day and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import text as tx
from marketlens.functions.parsing import parse_iso_instant
from marketlens.functions.polarity import polarity, polarity_label

ARTICLE_COLUMNS = ["request_id", "position", "symbol", "request_date", "language", "fetched_at",
                   "source_name", "title", "headline", "published_at", "published_ts"]


def explode_articles(responses: DataFrame) -> DataFrame:
    """One row per article of an ``ok`` response, with every article field.

    ``posexplode`` keeps the 0-based array position; NULL and empty arrays and
    error responses give no rows.
    """
    ok = responses.where(F.col("status") == "ok")
    exploded = ok.select(
        "request_id", "symbol", "query", "request_date", "language", "fetched_at",
        F.posexplode("articles").alias("position", "a"))
    title = F.col("a.title")
    return exploded.select(
        "request_id", F.col("position").cast("int").alias("position"), "symbol", "query",
        "request_date", "language", "fetched_at",
        F.col("a.source_name").alias("source_name"), title.alias("title"),
        F.col("a.description").alias("description"),
        F.when(title.isNull() | (title == ""), F.lit(tx.NO_HEADLINE)).otherwise(title).alias("headline"),
        F.col("a.published_at").alias("published_at"),
        parse_iso_instant(F.col("a.published_at")).alias("published_ts"))


def article_landing(responses: DataFrame) -> DataFrame:
    """The landed article table: one row per returned article."""
    return explode_articles(responses).select(*ARTICLE_COLUMNS)


def brand_candidates(articles: DataFrame, language: str = "en") -> DataFrame:
    """Articles in ``language`` whose title or description names the searched brand.

    The brand is the response's query with surrounding blanks removed, matched
    case-insensitively as a substring.
    """
    brand = F.lower(F.trim(F.col("query")))
    named = (F.coalesce(F.lower("title").contains(brand), F.lit(False))
             | F.coalesce(F.lower("description").contains(brand), F.lit(False)))
    return articles.where((F.col("language") == language) & named)


def latest_article_per_day(responses: DataFrame, language: str = "en") -> DataFrame:
    """Each symbol's headline of the day: its newest brand-naming article.

    All responses of a (symbol, request_date) pair are pooled.  The newest
    article by ``published_ts`` wins (NULL last), then the later fetch, the
    lower request id and the lower position.  This is a grouped ``max_by``,
    which reduces each partition before the shuffle.
    """
    cand = brand_candidates(explode_articles(responses), language)
    order = F.struct(F.col("published_ts").isNotNull(), F.col("published_ts"), F.col("fetched_at"),
                     -F.col("request_id"), -F.col("position"))
    best = F.max_by(F.struct("headline", "published_at", "published_ts"), order)
    return (cand.groupBy("symbol", F.col("request_date").alias("date"))
            .agg(best.alias("b"), F.count(F.lit(1)).alias("n_candidates"))
            .select("symbol", "date", "b.headline", "b.published_at", "b.published_ts", "n_candidates"))


def label_headlines(df: DataFrame, headline_col: str = "headline") -> DataFrame:
    """Add sentiment, live_sentiment, genre, audience and keywords columns."""
    h = F.col(headline_col)
    return df.withColumns({
        "sentiment": tx.keyword_sentiment(h),
        "live_sentiment": tx.live_sentiment(h),
        "genre": tx.infer_genre(h),
        "audience": tx.infer_audience(h),
        "keywords": tx.financial_keywords(h),
    })


def headline_labels(responses: DataFrame) -> DataFrame:
    """Every landed article's headline with its keyword labels."""
    arts = article_landing(responses).select("request_id", "position", "headline")
    return label_headlines(arts)


def headline_polarity(responses: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Lexicon polarity of every landed headline, its label and confidence.

    A missing headline is Unknown with confidence 0.0.
    """
    arts = article_landing(responses).select("request_id", "position", "symbol", "headline")
    missing = tx.is_missing("headline")
    score = polarity("headline")
    return arts.select(
        "request_id", "position", "symbol", "headline",
        F.when(missing, F.lit(0.0)).otherwise(score).alias("polarity"),
        F.when(missing, F.lit("Unknown")).otherwise(polarity_label(score, threshold)).alias("sentiment"),
        F.when(missing, F.lit(0.0)).otherwise(F.abs(score)).alias("confidence"))


def daily_news_counts(responses: DataFrame) -> DataFrame:
    """Requests, successes, articles, distinct titles and sources per symbol and day."""
    req = responses.groupBy("symbol", "request_date").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == "ok").alias("n_ok"))
    arts = article_landing(responses)
    title = F.when(F.col("title") != "", F.col("title"))
    art = arts.groupBy("symbol", "request_date").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_distinct(title).alias("n_titles"),
        F.count_distinct("source_name").alias("n_sources"))
    joined = req.join(art, ["symbol", "request_date"], "left")
    return joined.select(
        "symbol", "request_date", "n_requests", "n_ok",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_articles", "n_titles", "n_sources")])


def headline_keyword_frequency(responses: DataFrame) -> DataFrame:
    """Articles per symbol mentioning each financial keyword in the headline."""
    arts = article_landing(responses).select("symbol", tx.financial_keywords("headline").alias("keywords"))
    return (arts.where(F.col("keywords").isNotNull())
            .select("symbol", F.explode(F.split("keywords", ",")).alias("keyword"))
            .groupBy("symbol", "keyword").agg(F.count(F.lit(1)).alias("n_articles")))


def approx_distinct_headlines(responses: DataFrame, rsd: float = 0.01,
                              exact_below: int = 200) -> DataFrame:
    """Per symbol: exact article count and an estimate of distinct titles.

    The estimate is a HyperLogLog++ sketch (relative error ``rsd``), merged on
    the map side.  Sketch estimates are not exact for small sets, so symbols
    whose estimate is below ``exact_below`` get an exact distinct count from a
    second, equally partial aggregation restricted to them.
    """
    arts = article_landing(responses).select(
        "symbol", F.when(F.col("title") != "", F.col("title")).alias("t"))
    est = arts.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.approx_count_distinct("t", rsd).alias("estimate"))
    small = est.where(F.col("estimate") < exact_below).select("symbol")
    exact = (arts.join(small, "symbol", "left_semi").groupBy("symbol")
             .agg(F.count_distinct("t").alias("exact")))
    return (est.join(exact, "symbol", "left")
            .select("symbol", "n_articles",
                    F.coalesce(F.col("exact"), F.col("estimate")).cast("bigint").alias("approx_titles")))
