"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it is part of them.

Rows are leaves, ordered within their group. Level by level, runs of ``FAN`` neighbours are hashed to their parent until one
digest, the group's, is left; the groups' digests form a last tree in the same way. On each level ``lag`` and ``lead`` columns
with fixed offsets, masked by a node's slot in its run and the run's length, supply its siblings, and the rows in the first
slot hash their parents. Windows span aligned blocks of a level, so a group of any size spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

FAN = 3

#: Neighbours that one window looks at; a multiple of the fan, so that no run is torn.
BLOCK = FAN**8

STEPS = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fields_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values, each written as its length in UTF-8 bytes, ``:`` and the value, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*(
        F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts
    )))


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the leaves of each ``tree`` from 0 in ``place`` and count them in ``size``.

    All rows are sorted over ranges; a range then only needs to know how many leaves of its trees lie in earlier ones.
    """
    sorted_rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(sorted_rows.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("at", 33).alias("part")
    parts = rows.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("own"))
    tree = Window.partitionBy("tree")
    before = F.sum("own").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("own").over(tree).alias("size"))
    placed = rows.withColumn("part", part).join(parts, ["tree", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _with_siblings(level: DataFrame) -> DataFrame:
    """Add the digests ``left`` and ``right`` of each node in its run; both are empty for a node alone in it."""
    block = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    slot = F.col("place") % FAN
    last = F.least(F.lit(FAN - 1), F.col("size") - 1 - F.col("place") + slot)
    left = [F.when(slot >= k, F.lag("node", k).over(block)) for k in range(FAN - 1, 0, -1)]
    right = [F.when(slot + k <= last, F.lead("node", k).over(block)) for k in range(1, FAN)]
    return level.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def _parents(level: DataFrame) -> DataFrame:
    """The next level of the trees that still have several nodes."""
    first = level.where((F.col("size") > 1) & (F.col("place") % FAN == 0))
    return first.select("tree", (F.col("place") / FAN).cast("long").alias("place"), F.ceil(F.col("size") / FAN).alias("size"),
                        digest(F.concat("node", "right")).alias("node"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels with their siblings, each written once; the last has one node for each of the largest trees."""
    levels = [stored(_with_siblings(leaves), "level")]
    nodes = levels[0].agg(F.max("size")).first()[0] or 0
    while nodes > 1:
        levels.append(stored(_with_siblings(_parents(levels[-1])), "level"))
        nodes = -(-nodes // FAN)
    return levels


def _tops(levels: Sequence[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    return reduce(DataFrame.union, [level.where("size = 1").select("tree", "node") for level in levels])


def _with_proofs(levels: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``steps``, the siblings on their way up.

    ``tops`` has a row for each tree, whose ``steps`` follow and whose other columns are handed down. Each level is joined
    with its parents, so no tree's leaves meet in one task.
    """
    handed = [column for column in tops.columns if column != "tree"]
    known = tops.select("tree", F.lit(-1).cast("long").alias("up"), *handed)
    above = known
    for level in reversed(levels):
        up = F.when(F.col("size") > 1, (F.col("place") / FAN).cast("long")).otherwise(F.lit(-1)).alias("up")
        nodes = level.withColumn("up", up).join(above, ["tree", "up"])
        step = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(STEPS))
        nodes = nodes.withColumn("steps", F.concat(step, "steps")).drop("up", "left", "right")
        above = known.union(nodes.select("tree", F.col("place").alias("up"), *handed))
    return nodes


def folded(leaf: Column | str, steps: Column | str) -> Column:
    """The root that a leaf gives with the siblings of its proof."""
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def siblings_digest(steps: Column | str) -> Column:
    """One digest of all siblings of a proof, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""))


def manifest(rows: DataFrame, group: str, order: str, fields: Sequence[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """For each of ``rows`` its ``group``, ``order``, ``leaf``, ``subroot`` and ``root``, and the ``steps`` that prove the leaf.

    ``leaf`` is the digest of ``fields``. Leaves ascend by ``order`` within ``group``, and groups by their name's UTF-8 bytes.
    Null comes first in both, and rows with a null group are a group of their own. Rows with equal ``order`` follow their
    leaves' digests, so repeated rows may change places without changing a digest. Columns of ``extra`` are worked out in the
    one pass over the rows and returned as well; other columns play no part. An empty table gives no rows.
    """
    tree = F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    more = [column.alias(name) for name, column in (extra or {}).items()]
    leaves = stored(rows.select(tree.alias("tree"), F.struct(F.col(group).alias("group"), F.col(order).alias("order"), *more).alias("row"),
                                F.col(order).alias("order"), fields_digest([F.col(f) for f in fields]).alias("node")), "leaves")
    levels = _levels(_placed(leaves, ["order", "node"]))
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    last = _levels(_placed(subroots, ["name"]))
    root = _tops(last).select("tree", F.col("node").alias("root"), F.array().cast(STEPS).alias("steps"))
    groups = stored(_with_proofs(last, root).select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "steps"), "groups")
    return _with_proofs(levels, groups).select(
        F.col("row.group").alias(group), F.col("row.order").alias(order), F.col("node").alias("leaf"), "subroot", "root", "steps",
        *(F.col(f"row.{name}").alias(name) for name in extra or {}))
