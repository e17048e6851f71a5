"""Lexicon polarity scoring of short texts, as native array expressions.

The score is the mean polarity of the words found in a small lexicon, with a
word flipped and damped after a negator and strengthened after an intensifier,
clamped to [-1, 1]; a text with no lexicon word scores 0.0.  The lexicon is a
parameter, so a team can swap in its own word list without touching the jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default word polarities for business and entertainment headlines.
LEXICON: Mapping[str, float] = {
    "good": 0.7, "great": 0.8, "excellent": 1.0, "strong": 0.5, "success": 0.6,
    "successful": 0.7, "record": 0.4, "growth": 0.4, "gain": 0.4, "gains": 0.4,
    "rise": 0.3, "rises": 0.3, "surge": 0.5, "surges": 0.5, "soar": 0.6, "soars": 0.6,
    "beat": 0.4, "beats": 0.4, "win": 0.6, "wins": 0.6, "hit": 0.4, "best": 1.0,
    "new": 0.14, "popular": 0.6, "love": 0.5, "loved": 0.6, "acclaimed": 0.7,
    "boost": 0.4, "boosts": 0.4, "upbeat": 0.5, "positive": 0.3, "expands": 0.3,
    "bad": -0.7, "poor": -0.4, "weak": -0.4, "terrible": -1.0, "awful": -1.0,
    "loss": -0.4, "losses": -0.4, "loses": -0.4, "lose": -0.4, "fall": -0.3,
    "falls": -0.3, "drop": -0.3, "drops": -0.3, "slump": -0.5, "slumps": -0.5,
    "plunge": -0.6, "plunges": -0.6, "miss": -0.3, "misses": -0.3, "cut": -0.3,
    "cuts": -0.3, "layoffs": -0.5, "struggles": -0.5, "criticism": -0.5,
    "problem": -0.4, "problems": -0.4, "issues": -0.3, "recall": -0.4,
    "lawsuit": -0.5, "delay": -0.3, "delays": -0.3, "decline": -0.4, "declines": -0.4,
    "negative": -0.3, "worst": -1.0, "churn": -0.3, "slide": -0.4, "slides": -0.4,
}
NEGATORS: Sequence[str] = ("not", "no", "never", "without")
INTENSIFIERS: Mapping[str, float] = {"very": 1.3, "extremely": 1.5, "really": 1.2, "highly": 1.3}
NEGATION_FACTOR = -0.5


def _map_literal(mapping: Mapping[str, float]) -> Column:
    items = []
    for word, value in mapping.items():
        items.extend([F.lit(word), F.lit(float(value))])
    return F.create_map(*items)


def polarity(text: Column | str, lexicon: Mapping[str, float] = LEXICON,
             negators: Sequence[str] = NEGATORS,
             intensifiers: Mapping[str, float] = INTENSIFIERS) -> Column:
    """Polarity in [-1, 1]; NULL or empty text scores 0.0."""
    t = F.col(text) if isinstance(text, str) else text
    tokens = F.filter(F.split(F.lower(F.translate(F.coalesce(t, F.lit("")), "\u2019", "'")), r"[^\p{L}\p{N}']+"),
                      lambda w: w != F.lit(""))
    lex = _map_literal(lexicon)
    boost = _map_literal(intensifiers)
    negs = F.array(*[F.lit(n) for n in negators])

    def add(seen: Column, word: Column) -> Column:
        previous = seen["previous"]
        negated = F.array_contains(negs, previous) | previous.endswith("n't")
        factor = F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(
            F.coalesce(F.try_element_at(boost, previous), F.lit(1.0)))
        score = F.try_element_at(lex, word) * factor
        return F.struct(word.alias("previous"), (seen["total"] + F.coalesce(score, F.lit(0.0))).alias("total"),
                        (seen["scored"] + score.isNotNull().cast("int")).alias("scored"))

    start = F.struct(F.lit("").alias("previous"), F.lit(0.0).alias("total"), F.lit(0).alias("scored"))
    mean = F.aggregate(tokens, start, add, lambda seen: F.when(
        seen["scored"] > 0, seen["total"] / seen["scored"]).otherwise(F.lit(0.0)))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), mean))


def polarity_label(score: Column | str, threshold: float = 0.2) -> Column:
    """Positive above ``threshold``, Negative below its negative, else Neutral."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit("Unknown"))
            .when(s > threshold, F.lit("Positive"))
            .when(s < -threshold, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))
