"""Removal of long byte strings that occur more than once in a corpus, by suffix arrays over shards of it.

Equal strings are brought together by anchors: of the 64-byte grams inside a 200-byte string, the one with the smallest
hash. Consecutive strings share their anchor, and their bytes together are its context. Anchors that occur once cannot
lie in a repeated string. The contexts of the others are dealt to shards by anchor, so all occurrences of a string are in
one shard, where equal contexts are held once. Anchors with too many contexts for a shard, such as those of a common line with
different text around it, have their strings counted one by one by digest, spread over all tasks. A suffix array of the shard, built by induced sorting, and its permuted
common prefixes show which strings also start elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .suffixes import permuted_common_prefixes, suffix_array
from .wordgrams import _BYTE_VALUES, _RADIX, bounded_slices, mixed, text_bytes

GRAM = 64

#: Bytes of contexts that are sorted together; the contexts of one anchor always are.
SHARD = 1 << 20

#: Bytes of one anchor's contexts beyond which they are not sorted together.
CROWDED = 4 << 20


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place on, built by doubling."""
    hashes, width, factor = _BYTE_VALUES[data], 1, int(_RADIX)
    with np.errstate(over="ignore"):
        while width < GRAM:
            hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
            width, factor = 2 * width, factor * factor % (1 << 64)
        return mixed(hashes)


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: the text, the anchor's hash, the first start in the text, how many."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    least = _gram_hashes(data)
    place = np.arange(len(least), dtype=np.int32)
    left, width = length - GRAM + 1, 1

    def merged(shift: int):
        nearer = least[:-shift] <= least[shift:]
        return np.where(nearer, least[:-shift], least[shift:]), np.where(nearer, place[:-shift], place[shift:])

    while 2 * width <= left:
        least, place = merged(width)
        width *= 2
    if left > width:
        least, place = merged(left - width)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= offsets[doc + 1])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    new = np.append(True, (np.diff(place[starts]) != 0) | (np.diff(doc[starts]) != 0))
    first = np.flatnonzero(new)
    at = starts[first]
    return doc[at], least[at].view(np.int64), at - offsets[doc[at]], np.diff(np.append(first, len(starts)))


def _repeated_starts(contexts: list[bytes], length: int) -> np.ndarray:
    """Which places of the joined contexts, each closed by a separator, start a string that also starts elsewhere."""
    text = np.full(sum(map(len, contexts)) + len(contexts), 256, dtype=np.int64)
    ends = np.cumsum([len(context) + 1 for context in contexts])
    inside = np.ones(len(text), dtype=bool)
    inside[ends - 1] = False
    text[inside] = np.frombuffer(b"".join(contexts), dtype=np.uint8)
    shared, before = permuted_common_prefixes(text, suffix_array(text))
    found = np.flatnonzero(shared >= length)
    repeated = np.zeros(len(text), dtype=bool)
    repeated[found] = repeated[before[found]] = True
    for back in range(1, length + 1):
        repeated[(ends - back)[ends >= back]] = False
    return repeated


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _counted_strings(contexts: DataFrame, length: int) -> DataFrame:
    """``gram, digest, runs`` of the contexts that have repeated strings, found by a count of every string's digest."""
    starts = F.explode(F.sequence(F.lit(0), F.octet_length("context") - length)).alias("start")
    strings = contexts.select("gram", "digest", "times", "context", starts).select(
        "gram", "digest", "times", F.col("start").cast("long").alias("start"),
        F.unhex(F.md5(F.substring("context", F.col("start") + 1, F.lit(length)))).alias("string"),
    )
    again = strings.groupBy("string").agg(F.sum("times").alias("times")).where("times > 1").select("string")
    run = F.struct("start", (F.col("start") + 1).alias("end"))
    return strings.join(again, "string", "left_semi").groupBy("gram", "digest").agg(F.collect_set(run).alias("runs"))


def without_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in ``docs``.

    ``docs`` has ``doc_id`` and ``text``; texts are UTF-8 bytes, null is empty, and no string spans two texts. Strings are
    judged on the input, so all occurrences go. Returns for every row ``doc_id, n_bytes, n_removed, n_spans, kept`` with
    the remaining bytes in ``kept``. Repeated rows repeat each other's strings.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
        F.unhex(F.md5(F.concat_ws(" ", F.col("doc_id").cast("string"), "text").cast("binary"))).alias("key"),
    )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in bounded_slices(batch.column("text")):
                doc, gram, low, size = _anchors(*text_bytes(texts), length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(at + doc)), *(pa.array(x, pa.int64()) for x in (gram, low, size))],
                    ["key", "gram", "low", "size"],
                )

    found = keyed.select("key", "text").mapInArrow(anchors, "key binary, gram long, low long, size long")
    again = found.withColumn("times", F.count("*").over(Window.partitionBy("gram"))).where("times > 1")
    wanted = again.groupBy("key").agg(F.collect_set(F.struct("gram", "low", "size")).alias("wanted"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, places = batch.column("text")[row].as_py().encode(), batch.column("wanted")[row].values
                low, size = (places.field(name).to_numpy() for name in ("low", "size"))
                cut = pa.array([data[a : a + n + length - 1] for a, n in zip(low, size)], pa.binary())
                key = pa.array([batch.column("key")[row].as_py()] * len(cut), pa.binary())
                yield pa.RecordBatch.from_arrays([key, places.field("gram"), places.field("low"), cut], ["key", "gram", "low", "context"])

    held = stored(
        keyed.select("key", "text").join(wanted, "key").mapInArrow(contexts, "key binary, gram long, low long, context binary"),
        "contexts",
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        size = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            if size > SHARD and row["gram"] != group[-1]["gram"]:
                yield judged(group)
                group, size = [], 0
            group.append(row)
            size += len(row["context"])
        if group:
            yield judged(group)

    def judged(group: list[dict]) -> pa.RecordBatch:
        grams = np.array([row["gram"] for row in group])
        same = grams[1:] == grams[:-1]
        alone = ~(np.append(False, same) | np.append(same, False))
        unsure = [k for k in range(len(group)) if not alone[k]]
        runs: list[list[dict]] = [[{"start": 0, "end": len(row["context"]) - length + 1}] if row["times"] > 1 else [] for row in group]
        if unsure:
            texts = [group[k]["context"] for k in unsure]
            repeated, at = _repeated_starts(texts, length), 0
            for k, text in zip(unsure, texts):
                if group[k]["times"] == 1:
                    runs[k] = _runs(repeated[at : at + len(text)])
                at += len(text) + 1
        kept = [k for k, own in enumerate(runs) if own]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [pa.array(grams[kept], pa.int64()), pa.array([group[k]["digest"] for k in kept], pa.string()), pa.array([runs[k] for k in kept], kind)],
            ["gram", "digest", "runs"],
        )

    digest = F.md5("context").alias("digest")
    crowded = held.groupBy("gram").agg(F.sum(F.octet_length("context")).alias("bytes")).where(F.col("bytes") > CROWDED)
    crowded = stored(crowded.select("gram"), "crowded-anchors")
    distinct = lambda how: held.join(crowded, "gram", how).groupBy("gram", digest).agg(
        F.count("*").alias("times"), F.first("context").alias("context")
    )
    sharded = distinct("left_anti").repartition("gram").sortWithinPartitions("gram")
    sorted_ones = sharded.mapInArrow(compared, "gram long, digest string, runs array<struct<start: long, end: long>>")
    repeats = stored(sorted_ones.union(_counted_strings(distinct("left_semi"), length)), "repeats")
    places = held.select("key", "gram", "low", digest).join(repeats, ["gram", "digest"]).select("key", "low", F.inline("runs"))
    places = places.groupBy("key").agg(
        F.collect_set(F.struct((F.col("low") + F.col("start")).alias("start"), (F.col("low") + F.col("end")).alias("end"))).alias("starts")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, spots = np.frombuffer(batch.column("text")[row].as_py().encode(), np.uint8), batch.column("starts")[row].values
                change = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(change, spots.field("start").to_numpy(), 1)
                np.add.at(change, spots.field("end").to_numpy() + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(row, 1), "n_bytes": [len(data)], "n_removed": [int(gone.sum())],
                    "n_spans": [len(_runs(gone))], "kept": pa.array([data[~gone].tobytes()], pa.binary()),
                })

    marked = keyed.join(places, "key", "left")
    untouched = marked.where("starts is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"),
    )
    touched = marked.where("starts is not null").select("doc_id", "text", "starts")
    return untouched.union(touched.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
