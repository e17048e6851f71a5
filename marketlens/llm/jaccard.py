"""Groups of documents linked by the Jaccard similarity of their word n-grams.

Two sets that are similar enough must share an n-gram within a short prefix of each, whatever the order the n-grams are
put in, as long as it is one order for all sets. So candidates are found, and thinned out, by several orders:

1. Equal sets are one node from the start.
2. Under the first order, prefixes are exchanged by n-gram; those that no other node has drop out, which are nearly all.
3. In each n-gram's bucket a few nodes are leaders, and every node is paired with them. Pairs that share too few prefix
   n-grams for the similarity asked for drop out.
4. The remaining pairs must share prefix n-grams under two more orders before their sets are compared in full.
5. The links join nodes to groups. Nodes of buckets that still hold several groups are paired with more leaders.
6. Only pairs of nodes in different groups are left to be compared, all of them. So a large group of near copies costs a
   few comparisons a member, and no link between groups is missed.

In every order, n-grams known to be frequent come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .storage import bound_batches, let_go, stored, stored_alone
from .wordgrams import SPACE_SEPARATED, bounded_slices, mixed, shingle_sets, words_of

#: N-grams known to be frequent, at most; the table goes to every task. Others count as rare: slower, never wrong.
FREQUENT = 200_000

#: Documents of one task that must share an n-gram for it to be reported as perhaps frequent.
LOCALLY_FREQUENT = 2

#: Bytes of text whose n-grams are worked out at once; the arrays for it take over fifty times as much.
TEXT_AT_ONCE = 1 << 18

#: Leaders of a bucket at first, and among the nodes that are still in different groups after that.
LEADERS = 3
MORE_LEADERS = 16
_ORDERS = [np.uint64(0), np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)]


def _frequent(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams in ascending order, and how many documents have each.

    A histogram of the counts, by steps of an eighth of a power of two, first tells from which count on they are few enough.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        held, size = [], 0

        def frequent() -> pa.RecordBatch:
            grams, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= LOCALLY_FREQUENT
            return pa.RecordBatch.from_pydict({"gram": grams[often].view(np.int64), "times": times[often]})

        for batch in batches:
            for _, texts in bounded_slices(batch.column("text"), TEXT_AT_ONCE):
                for grams in shingle_sets(words_of(texts, SPACE_SEPARATED), words):
                    held.append(grams)
                    size += len(grams)
                if size > 2_000_000:
                    yield frequent()
                    held, size = [], 0
        if held:
            yield frequent()

    counts = docs.select("text").mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    steps = F.floor(8 * F.log2("times"))
    counts = stored(counts.withColumn("step", steps), "shingle-counts")
    least, room = 1 << 62, FREQUENT
    for row in counts.groupBy("step").count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    top = counts.where(F.col("step") >= least).toPandas()
    grams, times = top["gram"].to_numpy(np.int64).view(np.uint64), top["times"].to_numpy(np.int64)
    ascending = np.argsort(grams)
    return grams[ascending], times[ascending]


def _prefix(grams: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], order: int, percent: int) -> np.ndarray:
    """The first n-grams of an ascending set under an order: one more than may be missing from a similar set."""
    size = len(grams) + len(grams) * -percent // 100 + 1
    known, times = frequent
    weight = np.zeros(len(grams), dtype=np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        weight = np.where(known[at] == grams, times[at], 0)
    if not order and not weight.any():
        return grams[:size]
    return grams[np.lexsort((mixed(grams ^ _ORDERS[order]) if order else grams, weight))[:size]]


def _with_sets(rows: DataFrame, kept: str, words: int, columns: dict) -> DataFrame:
    """Run the functions in ``columns`` on the n-gram set of every row's ``text``; the columns of ``kept`` stay."""
    names = [part.split()[0] for part in kept.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            for first, texts in bounded_slices(batch.column("text"), TEXT_AT_ONCE):
                sets = list(shingle_sets(words_of(texts, SPACE_SEPARATED), words))
                made = [pa.array([make(grams) for grams in sets], kind) for make, kind, _ in columns.values()]
                same = [batch.column(name).slice(first, len(texts)) for name in names]
                yield pa.RecordBatch.from_arrays(same + made, names + list(columns))

    schema = ", ".join([kept, *(f"{name} {kind}" for name, (_, _, kind) in columns.items())])
    return rows.select(*names, "text").mapInArrow(run, schema)


def _digest(grams: np.ndarray) -> bytes | None:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Components of the documents whose n-gram sets are alike: 100 * intersection >= ``percent`` * union.

    ``docs`` has ``doc_id`` and ``text``. Words are separated by ASCII white space and A-Z count as a-z. A text of fewer
    than ``words`` words is one n-gram; one without words is linked with nothing. Returns one row for each row of
    ``docs``: ``doc_id, n_shingles, component_id``, the smallest id that links lead to, its own included. Repeated rows
    are linked like other equal texts; rows without an id take part, and their component's name is null only if none
    of its rows has one.
    """
    bound_batches(docs.sparkSession)
    frequent = _frequent(docs, words)
    arrays = (pa.list_(pa.int64()), "array<long>")
    prefix_of = lambda order: (lambda grams: _prefix(grams, frequent, order, percent).view(np.int64), *arrays)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    sets = stored(
        _with_sets(numbered, "row long, doc_id long", words, {
            "n": (len, pa.int64(), "long"),
            "digest": (_digest, pa.binary(), "binary"),
            "prefix": prefix_of(0),
        }),
        "shingle-prefixes",
    )
    nodes = stored(sets.where("n > 0").groupBy("digest").agg(F.min("row").alias("node")), "distinct-sets")
    shared = stored(_shared_grams(sets, nodes), "shared-shingles")
    overlaps = stored(
        shared.groupBy("node", "n").agg(F.collect_list("gram").alias("grams")), "shared-prefixes"
    )
    verify = lambda pairs: stored_alone(lambda: _verified(pairs, overlaps, sets, docs, percent, words, prefix_of), "similar")

    tested = _led_pairs(shared.withColumn("component", F.col("node")), LEADERS)
    links = verify(tested)
    open_rows = _open_buckets(shared, _led_groups(links))
    further = _led_pairs(open_rows, MORE_LEADERS).join(tested, ["a", "b"], "left_anti")
    tested, links = tested.union(further), links.union(verify(further))
    left = _pairs_between_groups(_open_buckets(shared, components(links)), percent).join(tested, ["a", "b"], "left_anti")
    joined = components(links.union(verify(left)))

    members = sets.select("doc_id", "n", "digest", "row").join(nodes, "digest", "left").join(joined, "node", "left")
    members = stored(members.withColumn("component", F.coalesce("component", "node", "row")).select("doc_id", "n", "component"), "members")
    names = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(names, "component").select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def _led_pairs(rows: DataFrame, count: int) -> DataFrame:
    """``a, b``: each node with up to ``count`` leaders of each of its buckets that are in other groups.

    Leaders have the least hashes of the bucket, so buckets with much the same nodes have much the same leaders.
    """
    leader = lambda k: F.min(F.struct(F.xxhash64("node", F.lit(k)), F.struct("node", "component").alias("of")))["of"]
    leaders = rows.groupBy("gram").agg(F.array_distinct(F.array(*[leader(k) for k in range(count)])).alias("leaders"))
    led = rows.join(leaders, "gram").select("node", "component", F.explode("leaders").alias("leader"))
    pairs = led.where(F.col("component") != F.col("leader.component")).select(
        F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")
    )
    return stored(pairs.distinct(), "led-pairs")


def _open_buckets(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``shared`` with their ``component``, from those n-grams that nodes of several groups have."""
    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return stored(placed.join(several.select("gram"), "gram", "left_semi"), "open-buckets")


def _pairs_between_groups(rows: DataFrame, percent: int) -> DataFrame:
    """``a, b``: all pairs of nodes that share an n-gram, are in different groups and can be similar enough."""
    one, other = (
        rows.select("gram", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "n", "place")]) for side in "ab"
    )
    apart = (F.col("node_a") < F.col("node_b")) & (F.col("component_a") != F.col("component_b"))
    reachable = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    possible = reachable * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))
    pairs = one.join(other, (one["gram"] == other["gram"]) & apart & possible)
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _led_groups(links: DataFrame) -> DataFrame:
    """``node, component``: a label passed twice along the links, so nodes with one label surely are linked."""
    both = links.union(links.select("b", "a"))
    first = both.groupBy("a").agg(F.least("a", F.min("b")).alias("label"))
    second = both.join(first.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("component"))
    return stored(second.withColumnRenamed("a", "node"), "led-groups")


def _shared_grams(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``gram, node, n, place`` of the first order's prefixes, without the n-grams that only one node has there."""
    distinct = sets.select(F.col("row").alias("node"), "n", "prefix").join(nodes, "node", "left_semi")
    grams = distinct.select("node", "n", F.posexplode("prefix").alias("place", "gram"))
    others = F.count("*").over(Window.partitionBy("gram"))
    return grams.withColumn("nodes", others).where("nodes > 1").drop("nodes")


def _verified(pairs, overlaps, sets, docs, percent, words, prefix_of) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    sides = lambda table, *columns: [table.select(*[F.col(c).alias({"node": s}.get(c, f"{c}_{s}")) for c in columns]) for s in "ab"]
    one, other = sides(overlaps, "node", "n", "grams")
    needed = percent * (F.col("n_a") + F.col("n_b")) / (100 + percent)
    beyond = F.ceil(F.greatest("n_a", "n_b") * percent / 100) - 1
    close = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    pairs = stored(
        pairs.join(one, "a").join(other, "b")
        .where(close & (F.size(F.array_intersect("grams_a", "grams_b")) + beyond >= needed))
        .select("a", "b", "n_a", "n_b"),
        "candidates",
    )
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    asked = sets.select(F.col("row").alias("node"), "doc_id", "digest").join(asked, "node", "left_semi")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(asked, F.col("id").eqNullSafe(F.col("doc_id")))
    full = _with_sets(texts, "node long, digest binary", words, {
        "found": (_digest, pa.binary(), "binary"),
        "second": prefix_of(1),
        "third": prefix_of(2),
        "grams": (lambda grams: grams.view(np.int64), pa.list_(pa.int64()), "array<long>"),
    })
    full = stored(full.where("found = digest").dropDuplicates(["node"]), "full-sets")
    one, other = sides(full, "node", "second", "third")
    pairs = pairs.join(one, "a").join(other, "b").where(
        F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")
    ).select("a", "b", "n_a", "n_b")
    one, other = sides(full, "node", "grams")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    alike = common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent
    return pairs.join(one, "a").join(other, "b").where(alike).select("a", "b")
