"""Removal of boilerplate lines: lines that many different sites carry.

How many distinct sites carry a line is estimated from HyperLogLog sketches, one per line hash, merged by aggregation.
Lines whose estimate is too near the threshold to be sure get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Registers of a sketch, as a power of two; the relative standard error is 1.04 / sqrt(2 ** 10), about 3 %.
SKETCH_BITS = 10

#: Estimates within this share of the threshold are counted exactly: eight standard errors.
UNSURE = 0.26


def _visible(line: F.Column) -> F.Column:
    return F.trim(F.regexp_replace(line, "\r$", ""))


def _keyed_lines(docs: DataFrame, max_characters: int | None) -> DataFrame:
    """``doc_id, source, line_key`` of every line that could be boilerplate. Lines equal but for outer blanks share a key."""
    lines = docs.select("doc_id", "source", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.withColumn("line", _visible(F.col("line")))
    lines = lines.where(F.col("line") != "")
    if max_characters is not None:
        lines = lines.where(F.length("line") <= max_characters)
    return lines.select("doc_id", "source", F.md5("line").alias("line_key"))


def spread_lines(docs: DataFrame, min_sites: int, max_characters: int | None = None) -> DataFrame:
    """Lines carried by at least ``min_sites`` distinct sources: ``line_key, first_doc``, the smallest id that has it."""
    lines = _keyed_lines(docs, max_characters)
    sketches = lines.groupBy("line_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("first_doc")
    )
    margin = max(1.0, UNSURE * min_sites)
    likely = stored(sketches.where(F.col("sites") >= min_sites - margin), "spread-lines")
    unsure = likely.where(F.col("sites") <= min_sites + margin).select("line_key")
    counted = lines.join(unsure, "line_key", "left_semi").groupBy("line_key").agg(F.countDistinct("source").alias("sites"))
    certain = likely.where(F.col("sites") > min_sites + margin).select("line_key")
    return likely.drop("sites").join(
        certain.union(counted.where(F.col("sites") >= min_sites).select("line_key")), "line_key", "left_semi"
    )


def without_spread_lines(docs: DataFrame, min_sites: int, max_characters: int | None = None) -> DataFrame:
    """Remove boilerplate lines from ``text``; adds ``n_lines`` and ``n_removed`` and keeps every row and other column.

    ``docs`` has ``doc_id``, ``text`` and ``source``. A line that is not blank and that at least ``min_sites`` distinct
    sources carry is removed wherever it stands, except in the document with the smallest id among those that have it, so
    the corpus loses no line altogether. Given ``max_characters``, longer lines stay. A null text stays null and has no
    lines; a null source is no site. Rows that share an id lose the same lines.
    """
    spread = stored(spread_lines(docs, min_sites, max_characters), "boilerplate")
    removals = (
        _keyed_lines(docs, max_characters)
        .join(spread, "line_key")
        .where(~F.col("doc_id").eqNullSafe(F.col("first_doc")))
        .groupBy(F.col("doc_id").alias("removed_from"))
        .agg(F.collect_set("line_key").alias("removed_keys"))
    )
    rows = docs.select(F.struct("*").alias("row")).join(
        removals, F.col("row.doc_id").eqNullSafe(F.col("removed_from")), "left"
    )
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("removed_keys", F.md5(_visible(line))))
    kept = F.when(F.col("removed_keys").isNull(), lines).otherwise(kept)
    rows = rows.select("row", lines.alias("lines"), kept.alias("kept"))
    others = [F.col(f"row.`{name}`") for name in docs.columns if name.lower() not in ("text", "n_lines", "n_removed")]
    return rows.select(
        *others,
        F.array_join("kept", "\n").alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"),
    )
