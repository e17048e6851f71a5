"""Packing token pieces into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared piece lengths). What a piece
needs of each depends on its length alone, so pieces of one length are interchangeable, and the whole corpus is packed
from its histogram of lengths. That histogram has at most as many rows as a sequence has tokens, however large the
corpus is. Each piece then finds its sequence by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import DENSE, stored
from .tokenizing import encoded_batches

#: Rows of the placement table up to which it is sent to every executor; beyond, it is joined by shuffle.
BROADCAST_PLACEMENTS = 100_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how the residual capacities weigh in the choice of a sequence."""

    tokens: int
    documents: int
    attention: int
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    rule: str = "norm"

    def needs(self, length: int) -> np.ndarray:
        return np.array([length, 1, length * length], dtype=np.int64)


def token_pieces(docs: DataFrame, definition: str, end_id: int, most_tokens: int) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``), close each document with ``end_id``, and cut only what exceeds ``most_tokens``.

    Returns ``doc_id, piece, start, length, ids`` with the ids as unsigned 32-bit integers. A null text is empty, so its
    document is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, encoded in encoded_batches(batches, definition, end_id):
            sizes = np.array([len(ids) // 4 for ids in encoded])
            counts = -(-sizes // most_tokens)
            owner = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * most_tokens
            length = np.minimum(most_tokens, sizes[owner] - start)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": doc_ids.take(pa.array(owner)),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": length,
                    "ids": pa.array(
                        [encoded[d][4 * a : 4 * (a + n)] for d, a, n in zip(owner, start, length)], pa.binary()
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def placements(histogram: dict[int, int], capacity: Capacity) -> list[tuple[int, int, int, int, int]]:
    """Pack ``histogram[length]`` pieces of each length, the longest first.

    Each piece goes to the open sequence that suits it best among those that can hold it under every capacity: by the
    rule ``norm`` the one with the smallest weighted residual left, by ``dot`` the one whose residual has the largest
    weighted dot product with the piece's needs. Sequences with equal residuals are treated together.

    Returns runs ``(length, first_rank, count, first_sequence, offset)``: pieces ``first_rank ...`` of that length go to
    consecutive sequences, at that offset.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.int64)
    scale = np.array(capacity.weights) / full
    left = np.zeros((0, 3), dtype=np.int64)
    first, count = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    runs, opened = [], 0
    for length in sorted(histogram, reverse=True):
        needs, rank, remaining = capacity.needs(length), 0, histogram[length]
        if (needs > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        while remaining:
            fits = np.flatnonzero((left >= needs).all(axis=1))
            if len(fits):
                if capacity.rule == "dot":
                    scores = -((left[fits] * scale) @ (needs / full))
                else:
                    scores = (((left[fits] - needs) * scale) ** 2).sum(axis=1)
                at = fits[np.argmin(scores)]
            else:
                at = len(left)
                left = np.vstack([left, full])
                first, count = np.append(first, opened), np.append(count, remaining)
                opened += remaining
            used = min(remaining, int(count[at]))
            runs.append((length, rank, used, int(first[at]), int(capacity.tokens - left[at, 0])))
            rest = left[at] - needs
            if used < count[at]:
                left = np.vstack([left, left[at]])
                first, count = np.append(first, first[at] + used), np.append(count, count[at] - used)
            left[at], count[at] = rest, used
            rank, remaining = rank + used, remaining - used
        useful = left[:, 0] > 0
        left, first, count = left[useful], first[useful], count[useful]
    return runs


def packed(pieces: DataFrame, capacity: Capacity) -> DataFrame:
    """Give every row of ``pieces`` its ``sequence_id`` and ``offset``.

    ``length`` (1 to ``capacity.tokens``) is the only column read; all others are kept, whatever their names, but for
    two of the names just given. Equal rows are placed one by one. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    kept = [name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")]
    rows = stored(
        pieces.select(
            F.struct(*[F.col(f"`{name}`") for name in kept]).alias("row"),
            F.col("length").cast("long").alias("length"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("at"),
        ),
        "pieces",
        DENSE,
    )
    counts = rows.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("base", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(
        placements(histogram, capacity), "length long, first_rank long, run long, first_sequence long, offset long"
    )
    if len(histogram) and runs.count() <= BROADCAST_PLACEMENTS:
        runs = F.broadcast(runs)
    local = F.row_number().over(Window.partitionBy("length", "part").orderBy("at")) - 1
    ranked = rows.withColumn("local", local).join(bases.drop("count"), ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("base") + F.col("local"))
    inside = (ranked["rank"] >= runs["first_rank"]) & (ranked["rank"] < runs["first_rank"] + runs["run"])
    return ranked.join(runs, (ranked["length"] == runs["length"]) & inside).select(
        "row.*", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"
    )
