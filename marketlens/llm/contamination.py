"""Benchmark passages in documents, found by a prefix-filtered join.

An item's windows are its runs of 13 words; a shorter item is one window. To hold a window a document must hold all its
shingles, so it is enough to look for one: shingles are ordered by how often documents have them, and each window is
joined on its rarest. A match fixes where the window would lie in the document. If it fits there, its words are compared
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .wordgrams import ALPHANUMERIC, Words, bounded_slices, gram_hashes, text_bytes, words_of

WINDOW = 13
SHINGLE = 4

#: Bits of the filter through which tasks pick shingles worth sending; its size is fixed, whatever the benchmark's.
FILTER_BITS = 24

_WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lower(text: str) -> F.Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _windows(items: DataFrame) -> DataFrame:
    """Distinct windows of all items: ``item_id, size, words`` with the words joined by spaces."""
    words = F.regexp_extract_all(_lower("text"), F.lit(_WORDS), F.lit(0))
    items = items.select("item_id", words.alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    starts = items.select("item_id", "words", size.alias("size"),
                          F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("start"))
    return starts.select("item_id", "size", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("words")).distinct()


def _window_shingles(windows: DataFrame) -> DataFrame:
    """``words, shingle, at`` for every distinct window and each of its shingles."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column("words"), ALPHANUMERIC)
            for text, start, end in zip(batch.column("words"), words.first[:-1], words.first[1:]):
                shingles = gram_hashes(words.hashes[start:end], min(SHINGLE, end - start)).view(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"words": [text.as_py()] * len(shingles), "shingle": shingles, "at": np.arange(len(shingles))}
                )

    return windows.select("words").distinct().mapInArrow(shingled, "words string, shingle long, at long")


def _filter_of(shingles: DataFrame) -> np.ndarray:
    """A bit for each value of the shingles' top ``FILTER_BITS`` bits, packed."""
    slots = shingles.select(F.shiftrightunsigned("shingle", 64 - FILTER_BITS).alias("slot")).distinct().toPandas()["slot"]
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    bits[slots.to_numpy(dtype=np.int64)] = True
    return np.packbits(bits)


def _found(words: Words, sizes: list[int], wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and hashes of the document shingles that pass the filter; none spans two documents."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    for size in sizes:
        shingles = gram_hashes(words.hashes, size)
        at = np.flatnonzero(wanted[shingles >> np.uint64(64 - FILTER_BITS)])
        at = at[at + size <= last[at]]
        yield at, shingles[at].view(np.int64)


def shared_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What every row of ``docs`` (``doc_id``, ``text``) shares with ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside windows of items) and ``item_ids`` (distinct, sorted as
    strings). Null texts and texts without words have no words; items without words are
    never found, and windows of items without an id count as hits of no item. Repeated rows are judged one by one.
    """
    windows = stored(_windows(items), "windows")
    shingles = stored(_window_shingles(windows), "window-shingles")
    sizes = [row["size"] for row in windows.select(F.least("size", F.lit(SHINGLE)).alias("size")).distinct().collect()]
    everything = _filter_of(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(everything).view(bool)
        for batch in batches:
            for _, texts in bounded_slices(batch.column("text")):
                for _, found in _found(words_of(texts, ALPHANUMERIC), sizes, wanted):
                    found, times = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"shingle": found, "times": times})

    times = docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    ranked = shingles.join(times, "shingle", "left").groupBy("words").agg(
        F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "at", "shingle")).alias("rarest")
    )
    prefixes = stored(ranked.where("rarest.times > 0").select("words", "rarest.at", "rarest.shingle"), "window-prefixes")
    rarest = _filter_of(prefixes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(rarest).view(bool)
        for batch in batches:
            for first, texts in bounded_slices(batch.column("text")):
                words, data = words_of(texts, ALPHANUMERIC), text_bytes(texts)[0]
                hits: list[list] = [[] for _ in range(len(texts))]
                for found in _found(words, sizes, wanted):
                    for at, shingle in zip(*found):
                        doc = int(np.searchsorted(words.first, at, side="right")) - 1
                        low = max(words.first[doc], at - WINDOW + 1)
                        high = min(words.first[doc + 1], at + WINDOW)
                        near = b" ".join(data[words.starts[w] : words.ends[w]].tobytes() for w in range(low, high))
                        hits[doc].append({"shingle": int(shingle), "place": int(at - words.first[doc]),
                                          "before": int(at - low), "near": near.decode().translate(_ASCII_LOWER)})
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name).slice(first, len(texts)) for name in ("id", "doc_id")),
                        pa.array(np.diff(words.first)),
                        pa.array(hits, _HITS),
                    ],
                    ["id", "doc_id", "n_words", "hits"],
                )

    numbered = docs.select(F.monotonically_increasing_id().alias("id"), F.col("doc_id").cast("long"), "text")
    hits = "array<struct<shingle: long, place: long, before: long, near: string>>"
    searched = stored(
        numbered.mapInArrow(search, f"id long, doc_id long, n_words long, hits {hits}"), "shingle-hits"
    )
    near = searched.select("id", F.inline("hits")).join(prefixes, "shingle").where("before >= at")
    size = F.size(F.split("words", " "))
    there = F.array_join(F.slice(F.split("near", " "), (F.col("before") - F.col("at") + 1).cast("int"), size), " ")
    held = near.where(there == F.col("words")).select(
        "id", "words", (F.col("place") - F.col("at")).alias("start"), (F.col("place") - F.col("at") + size).alias("end")
    )
    held = stored(held, "held-windows")
    earlier = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new_from = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit = held.select("id", "start", "end").distinct().withColumn("new", F.greatest(F.col("end") - new_from, F.lit(0)))
    hit = hit.groupBy("id").agg(F.sum("new").alias("n_hit"))
    found = held.join(windows, "words").groupBy("id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    rows = searched.select("id", "doc_id", "n_words").join(hit, "id", "left").join(found, "id", "left")
    return rows.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


_ASCII_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_HITS = pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int64()), ("before", pa.int64()), ("near", pa.string())]))
