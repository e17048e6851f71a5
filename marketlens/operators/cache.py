"""Legacy per-symbol CSV caches, read as positional text lines.

Old jobs cached each symbol's daily news and prices as CSV files named
``cache/SYMBOL/START_END.csv``.  The lines are bound by position; bad values
become NULL and lines that cannot be bound (a stray header, too few fields)
are quarantined with their file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.parsing import parse_plain_decimal

FIELDS = [f"f{i}" for i in range(7)]
CACHE_COLUMNS = ["cache_file", "line_no", "symbol", "date", "headline", "published_at",
                 "price_open", "price_close", "stock_date", "impact"]
HEADER = "header line"
SHORT = "too few fields"


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def _day_first_date(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(text, "dd/MM/yyyy"))


def _empty_to_null(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def malformed_reason() -> Column:
    header = F.lit(True)
    for i, name in enumerate(FIELDS):
        header = header & F.coalesce(F.col(name) == F.lit(str(i)), F.lit(False))
    short = F.col("f4").isNull() | F.col("f5").isNull() | F.col("f6").isNull()
    return F.when(header, F.lit(HEADER)).when(short, F.lit(SHORT))


def cache_quarantine(lines: DataFrame) -> DataFrame:
    """Header and short lines, with file, line number and reason."""
    return (lines.withColumn("reason", malformed_reason()).where(F.col("reason").isNotNull())
            .select("cache_file", "line_no", "reason"))


def day_cache_load(lines: DataFrame) -> DataFrame:
    """Typed rows from well-formed cache lines; overlapping files are not merged."""
    f0 = F.col("f0")
    good = lines.where(malformed_reason().isNull())
    return good.select(
        "cache_file", "line_no",
        F.regexp_extract("cache_file", r"cache/([^/]+)/", 1).alias("symbol"),
        F.coalesce(_iso_date(f0), _day_first_date(f0)).alias("date"),
        _empty_to_null("f1").alias("headline"),
        _empty_to_null("f2").alias("published_at"),
        parse_plain_decimal("f3").alias("price_open"),
        parse_plain_decimal("f4").alias("price_close"),
        _iso_date(F.col("f5")).alias("stock_date"),
        _empty_to_null("f6").alias("impact"))
