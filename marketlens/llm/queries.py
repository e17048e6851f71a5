"""The corpus operators with their production settings, each over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import new_run_dir

from . import (collocations, contamination, embeddings, jaccard, language, licenses, line_spread, manifest, packing, passages,
               pieces, secrets, token_files)
from .tokenizing import tokenizer_definition

SEQUENCE_TOKENS = 2048
BOILERPLATE_SITES = 10


def _tokenizer(name: str) -> str:
    return tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of those found on their own, and all places as text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = secrets.find_secrets(docs)
    alone = F.filter("secrets", lambda one: one["kind"] != "linked")
    places = lambda some: F.array_join(
        F.transform(some, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda one: one["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.SECRETS],
        F.sha2(places(alone).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
        count("linked").alias("n_linked"),
    )


def stated_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence of every document and every web page.

    Documents have no path, so only what their own text states counts. A page's path is its URL without scheme, query and
    fragment; one that states nothing takes the licence of the nearest licence page above it on its site. Columns:
    ``doc_id`` (null for pages), ``page_id`` (null for documents), ``path, license, score, inherited_from, notices``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.lit(None).alias("path"), "text")
    path = F.regexp_replace("url", r"^[A-Za-z]+://|(?s)[?#].*$", "")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(
        F.col("page_id").alias("doc_id"), path.alias("path"), F.regexp_replace("html", "<[^>]*>", " ").alias("text")
    )
    stated = licenses.file_licenses(docs).withColumn("page_id", F.lit(None).cast("long"))
    on_pages = licenses.file_licenses(pages).withColumn("page_id", F.col("doc_id")).withColumn("doc_id", F.lit(None).cast("long"))
    return stated.unionByName(on_pages).select("doc_id", "page_id", "path", "license", "score", "inherited_from", "notices")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them; the rest are held out for measuring."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.language_of(model).alias("language"))
    return predicted.select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=5, percent=75)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items; contaminated from a twentieth of its words on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = contamination.shared_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> F.Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources carry."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return line_spread.without_spread_lines(docs, BOILERPLATE_SITES).select(
        "doc_id", "source", "n_lines", "n_removed", "text"
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and index what the files hold.

    Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.
    """
    out_dir = new_run_dir(spark, "token-files")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), 2, out_dir)
    found = token_files.read_token_files(spark, out_dir)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; per piece its place in its document and in its sequence."""
    return packed_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), digests=True)


def packed_documents(docs: DataFrame, digests: bool) -> DataFrame:
    """Pack ``docs``; each piece comes with its ids, or with only their checksum if ``digests`` is set."""
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), 0, SEQUENCE_TOKENS)
    if digests:
        pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    capacity = packing.Capacity(SEQUENCE_TOKENS, documents=SEQUENCE_TOKENS, attention=SEQUENCE_TOKENS**2)
    return packing.packed(pieces, capacity)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of equal label with a cosine of at least 0.98 and keep one of each group."""
    return embeddings.near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 0.98)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all 200-byte strings that occur more than once; per document what went and a digest of what is left."""
    cleaned = passages.without_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), 200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece model and decode them again; digests of the ids and of the decoded text."""
    model = pieces.model_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.with_piece_ids(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), model)
    digested = encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"), "ids",
    )
    decoded = pieces.with_decoded_text(digested, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def proved_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove each document to be part of the dataset, half of them after their line breaks were lost.

    Every second document, by the checksum of its id, is tampered with. Its digest then gives another root with the siblings of
    the original, unless it had no line break.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    joined = [F.replace("text", F.lit("\n"), F.lit("")) if field == "text" else F.col(field) for field in fields]
    chosen = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.col("text").contains("\n")
    found = manifest.manifest(docs, "source", "doc_id", fields, {"tampered": F.when(chosen, manifest.fields_digest(joined))})
    root = manifest.folded(F.coalesce("tampered", "leaf"), "steps")
    return found.select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest("steps").alias("proof_sha256"),
                        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def collocations_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language, of two to five words that occur at least 100 times."""
    return collocations.collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"), times=100, top=2000)
