"""Headline labelling rules as native column expressions.

Words match as substrings of the lower-cased text and each word counts once,
however often it occurs.  A headline is *missing* when it is NULL, empty or
exactly the ``No headline`` placeholder.  Word lists are parameters; the
defaults below are the rule sets the reports are defined with.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_HEADLINE = "No headline"

# Keyword sentiment word lists (report rule set).
POSITIVE_WORDS = ("surges", "expands", "partners", "new", "release", "success", "growth")
NEGATIVE_WORDS = ("criticism", "faces", "drops", "problem", "struggles", "issues")

# Live-feed sentiment adds these words to the lists above.
LIVE_POSITIVE_WORDS = POSITIVE_WORDS + ("strong", "reports")
LIVE_NEGATIVE_WORDS = NEGATIVE_WORDS + ("loses", "deal")

# Genre words in priority order; the first one present wins.
GENRE_WORDS = ("thriller", "drama", "comedy", "romance")

# Audience words: any youth word gives Youth, else an adult word gives Adults.
YOUTH_WORDS = ("teen", "gen z", "youth")
ADULT_WORDS = ("adult",)

# Financial keywords, reported in this order.
FINANCIAL_KEYWORDS = (
    "earnings", "revenue", "profit", "loss", "growth", "decline", "merger", "acquisition",
    "partnership", "expansion", "layoffs", "investment", "dividend", "stock", "shares",
    "market", "trading",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(text: Column | str) -> Column:
    t = _col(text)
    return t.isNull() | (t == F.lit("")) | (t == F.lit(NO_HEADLINE))


def words_present(lowered: Column, words: Sequence[str]) -> Column:
    """The words of ``words`` found in ``lowered``, in list order."""
    return F.array_compact(F.array(*[F.when(lowered.contains(w), F.lit(w)) for w in words]))


def hit_count(lowered: Column, words: Sequence[str]) -> Column:
    """Number of distinct words of ``words`` found in ``lowered``."""
    return reduce(add, [lowered.contains(w).cast("int") for w in words], F.lit(0))


def _compare(lowered: Column, positive: Sequence[str], negative: Sequence[str]) -> Column:
    pos = hit_count(lowered, positive)
    neg = hit_count(lowered, negative)
    return (F.when(pos > neg, F.lit("Positive"))
            .when(neg > pos, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def keyword_sentiment(text: Column | str, positive: Sequence[str] = POSITIVE_WORDS,
                      negative: Sequence[str] = NEGATIVE_WORDS) -> Column:
    """Positive, Negative or Neutral by word hits; Unknown when missing."""
    t = _col(text)
    return F.when(is_missing(t), F.lit("Unknown")).otherwise(_compare(F.lower(t), positive, negative))


def live_sentiment(text: Column | str, positive: Sequence[str] = LIVE_POSITIVE_WORDS,
                   negative: Sequence[str] = LIVE_NEGATIVE_WORDS) -> Column:
    """Live-feed rule: NULL or empty is Neutral, the placeholder is scored as text."""
    t = _col(text)
    return (F.when(t.isNull() | (t == F.lit("")), F.lit("Neutral"))
            .otherwise(_compare(F.lower(t), positive, negative)))


def first_match_label(text: Column | str, rules: Sequence[tuple[Sequence[str], str]],
                      default: str, missing: str = "Unknown") -> Column:
    """Ordered rule chain: the label of the first rule with a word present."""
    t = _col(text)
    lowered = F.lower(t)
    expr = F.when(is_missing(t), F.lit(missing))
    for words, label in rules:
        expr = expr.when(reduce(or_, [lowered.contains(w) for w in words], F.lit(False)), F.lit(label))
    return expr.otherwise(F.lit(default))


def infer_genre(text: Column | str, genre_words: Sequence[str] = GENRE_WORDS) -> Column:
    """First genre word present, capitalised; Other if none; Unknown when missing."""
    t = _col(text)
    return first_match_label(t, [([w], w.title()) for w in genre_words], "Other")


def infer_audience(text: Column | str, youth_words: Sequence[str] = YOUTH_WORDS,
                   adult_words: Sequence[str] = ADULT_WORDS) -> Column:
    """Youth, Adults or General; Unknown when missing."""
    return first_match_label(text, [(youth_words, "Youth"), (adult_words, "Adults")], "General")


def financial_keywords(text: Column | str, keywords: Sequence[str] = FINANCIAL_KEYWORDS) -> Column:
    """Keywords present, in list order, comma-joined; NULL when none."""
    joined = F.array_join(words_present(F.lower(_col(text)), keywords), ",")
    return F.when(joined != F.lit(""), joined)


def sentiment_score(sentiment: Column | str) -> Column:
    """Positive 1.0, Negative -1.0, anything else (NULL too) 0.0."""
    s = _col(sentiment)
    return (F.when(s == F.lit("Positive"), F.lit(1.0))
            .when(s == F.lit("Negative"), F.lit(-1.0))
            .otherwise(F.lit(0.0)))


def impact_verdict(sentiment: Column | str, open_price: Column | str,
                   close_price: Column | str) -> Column:
    """Did the price move the way the sentiment suggested?

    Unknown for an Unknown sentiment, a NULL price or a zero open; Positive for
    a Positive day that rose; Negative for a Negative day that fell; else Neutral.
    """
    s, o, c = _col(sentiment), _col(open_price), _col(close_price)
    return (F.when((s == F.lit("Unknown")) | o.isNull() | c.isNull() | (o == 0), F.lit("Unknown"))
            .when((s == F.lit("Positive")) & (c > o), F.lit("Positive"))
            .when((s == F.lit("Negative")) & (c < o), F.lit("Negative"))
            .otherwise(F.lit("Neutral")))
