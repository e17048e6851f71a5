"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet and read again as the
next one's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import contamination, jaccard, language, line_spread, packing, queries
from marketlens.llm.storage import DENSE, stored, stored_alone

#: Lines up to this length go before near duplicates are grouped, longer ones after. Near copies from many sources share
#: their long lines, and would be left as unlike fragments if those went first.
SHORT_LINE = 200


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents written in a language that labelled documents have; without any label, all with letters."""
    return docs.where(language.in_some_language(language.fit(docs)))


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``document`` with its own ``number``: ids may be missing or repeated, so they can't tell rows apart."""
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document"))
    return stored(numbered, "numbered", DENSE)


def _without_spread_lines(docs: DataFrame, max_characters: int | None = None) -> DataFrame:
    """Remove lines that many sources carry, and documents that were nothing else."""
    cleaned = line_spread.without_spread_lines(docs, queries.BOILERPLATE_SITES, max_characters)
    left = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the short lines that many sources carry."""
    return _without_spread_lines(docs, SHORT_LINE)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, without lines that many sources still carry."""
    return _without_spread_lines(stored_alone(lambda: _single(docs), "single-documents", DENSE))


def _single(docs: DataFrame) -> DataFrame:
    rows = _numbered(docs)
    groups = jaccard.similar_documents(rows.select(F.col("number").alias("doc_id"), "document.text"))
    doc_id = F.col("document.doc_id")
    places = rows.select("number", F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "number").alias("place"))
    first = groups.select(F.col("doc_id").alias("number"), "component_id").join(places, "number")
    first = first.groupBy("component_id").agg(F.min("place").alias("first")).select("first.number")
    return rows.join(first, "number", "left_semi").select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents of which benchmark passages make up a twentieth or more."""
    rows = _numbered(docs)
    texts = rows.select(F.col("number").alias("doc_id"), "document.text")
    found = contamination.shared_passages(texts, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    found = found.where(queries.is_contaminated()).select(F.col("doc_id").alias("number"))
    return rows.join(found, "number", "left_anti").select("document.*")


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 2048 tokens."""
    return queries.packed_documents(docs, digests=False)


STAGES = [
    ("language", known_languages),
    ("lines", without_boilerplate),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_alone(lambda: stage(spark, docs, tables_dir), name.replace(" ", "-"), DENSE)
    return docs
