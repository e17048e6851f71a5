"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine is at least ``c`` are at most ``sqrt(2 - 2 c)`` apart, and so are their projections. Vectors
are sorted by the grid cells of that width that they fall into on the leading principal dimensions, and cut into blocks.
Blocks are joined only if their extents on those dimensions come that close; a pair of blocks is split in halves until
the halves are far apart or small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import stored

DIMENSIONS = 4
BLOCK = 1024
LEAF = 128


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _principal(vectors: DataFrame) -> np.ndarray:
    """The leading principal directions, from a sum of outer products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("unit"))
                yield pa.RecordBatch.from_pydict({"place": np.arange(rows.shape[1] ** 2), "total": (rows.T @ rows).ravel()})

    sums = vectors.select("unit").mapInArrow(products, "place long, total double")
    totals = sums.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toPandas()["total"].to_numpy()
    size = int(np.sqrt(len(totals)))
    return np.linalg.eigh(totals.reshape(size, size))[1][:, ::-1][:, :DIMENSIONS]


def _joined(left: np.ndarray, right: np.ndarray, axes: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with a cosine of at least ``least``; ``same``: both sides are one block, each pair comes once."""
    reach = np.sqrt(2 - 2 * least) + 1e-9
    on_left, on_right, found = left @ axes, right @ axes, []

    def join(a: slice, b: slice) -> None:
        gap = np.maximum(on_left[a].min(0) - on_right[b].max(0), on_right[b].min(0) - on_left[a].max(0))
        if gap.max() > reach or same and b.stop <= a.start:
            return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF:
            i, j = np.nonzero(left[a] @ right[b].T >= least)
            i, j = i + a.start, j + b.start
            keep = i < j if same else slice(None)
            found.append((i[keep], j[keep]))
            return
        halves = [[slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)]
                  if s.stop - s.start > LEAF else [s] for s in (a, b)]
        for x in halves[0]:
            for y in halves[1]:
                join(x, y)

    join(slice(0, len(left)), slice(0, len(right)))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the first row that links lead to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns for every row ``vec_id``, ``n_links`` (other rows
    linked to it), ``component_id`` (the smallest id that links lead to) and ``kept`` (whether that is its own). Rows are
    linked with nothing if the label is null or the vector is null, zero, or has a null or non-finite part. Vectors are
    only compared with those of the same length; each length, which is one for each model that made them, is joined on
    its own. Equal vectors are compared once, so copies cost nothing.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x * x))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & (norm > 0)
    rows = vectors.select(
        F.col("vec_id").cast("long"), "label",
        F.when(usable, F.transform(numbers, lambda x: x / norm)).alias("unit"),
        F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")), 256)).alias("key"),
    )
    rows = stored(rows, "unit-vectors")
    nodes = stored(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("unit").alias("unit")
    ), "distinct-vectors")
    links = vectors.sparkSession.createDataFrame([], "node long, links long, root long")
    for size in nodes.groupBy(F.size("unit").alias("size")).count().where("count > 1").orderBy("size").collect():
        links = links.union(_links(nodes.where(F.size("unit") == size["size"]), least))
    joined = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.select("key", "node", "copies").join(counts, "node", "left").join(joined, "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    return rows.select("vec_id", "key").join(nodes, "key", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _links(nodes: DataFrame, least: float) -> DataFrame:
    """``node, links, root``: how many rows each node is linked to by a pair of blocks, and a node that it is linked with."""
    axes, reach = _principal(nodes), float(np.sqrt(2 - 2 * least))
    places = [f"p{k}" for k in range(DIMENSIONS)]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_matrix(batch.column("unit")) @ axes / reach).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells.T)], [*batch.schema.names, *places[: axes.shape[1]]])

    places = places[: axes.shape[1]]
    schema = "node long, copies long, label string, unit array<double>, " + ", ".join(f"{p} long" for p in places)
    ordered = nodes.select("node", "copies", F.col("label").cast("string"), "unit").mapInArrow(placed, schema)
    ordered = ordered.repartitionByRange("label", *places, "node").sortWithinPartitions("label", *places, "node")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(labels[1:] != labels[:-1]) + 1
            for start, end in zip([0, *edges], [*edges, len(labels)]):
                for at in range(start, end, BLOCK):
                    part = batch.slice(at, min(BLOCK, end - at))
                    unit = _matrix(part.column("unit"))
                    spots = unit @ axes
                    yield pa.RecordBatch.from_pydict({
                        "block": [number], "label": [labels[at]], "low": [spots.min(0)], "high": [spots.max(0)],
                        "nodes": [part.column("node").to_numpy()], "copies": [part.column("copies").to_numpy()], "units": [unit.tobytes()],
                    })
                    number += 1

    held = stored(ordered.mapInArrow(
        blocks, "block long, label string, low array<double>, high array<double>, nodes array<long>, copies array<long>, units binary"
    ), "vector-blocks")
    cell = lambda edge: F.floor(F.element_at(edge, 1) / reach)
    extent = held.select("block", "label", "low", "high")
    one = extent.withColumn("cell", F.explode(F.sequence(cell("low") - 1, cell("high") + 1)))
    other = extent.select("label", *[F.col(c).alias(f"{c}_2") for c in ("block", "low", "high")], F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    apart = F.exists(F.zip_with(F.zip_with("low", "high_2", lambda x, y: x - y), F.zip_with("low_2", "high", lambda x, y: x - y), lambda x, y: F.greatest(x, y)), lambda gap: gap > reach + 1e-9)
    pairs = one.join(other, ["label", "cell"]).where((F.col("block") <= F.col("block_2")) & ~apart).select("block", "block_2").distinct()
    content = lambda end: held.select(*[F.col(c).alias(c + end) for c in ("block", "nodes", "copies", "units")])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows)):
            left, right = (np.frombuffer(row[f"units{end}"]).reshape(len(row[f"nodes{end}"]), -1) for end in ("", "_2"))
            same = row["block"] == row["block_2"]
            i, j = _joined(left, right, axes, least, same)
            nodes, copies = np.array(row["nodes"]), np.array(row["copies"])
            if not same:
                j = j + len(left)
                nodes, copies = np.append(nodes, row["nodes_2"]), np.append(copies, row["copies_2"])
            links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
            linked, root = np.flatnonzero(links), _roots(len(nodes), i, j)
            yield pa.RecordBatch.from_pydict({"node": nodes[linked], "links": links[linked].astype(np.int64), "root": nodes[root[linked]]})

    together = pairs.join(content(""), "block").join(content("_2"), "block_2")
    return stored(together.mapInArrow(join, "node long, links long, root long"), "vector-links")
