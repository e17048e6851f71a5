"""Merkle proofs against a tree built node by node."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from marketlens.llm import manifest, queries

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def hashed(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return hashed(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and each one's steps of siblings before and after it."""
    steps, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for member in members[node]:
                    steps[member].append(("".join(nodes[run.start : node]), "".join(nodes[node + 1 : run.stop])))
        nodes, members = [hashed(*nodes[run.start : run.stop]) for run in runs], [sum((members[k] for k in run), []) for run in runs]
    return nodes[0], steps


def brute_proofs(rows) -> dict:
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    order = sorted(sources, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: tree([leaf_of(row) for row in sorted(sources[source])]) for source in order}
    root, above = tree([trees[source][0] for source in order])
    proofs = {}
    for source, upper in zip(order, above):
        subroot, steps = trees[source]
        for row, own in zip(sorted(sources[source]), steps):
            chosen = zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None
            node = leaf_of((*row[:4], row[4].replace("\n", ""))) if chosen else leaf_of(row)
            for left, right in own + upper:
                node = hashed(left, node, right)
            siblings = hashed(*(side for step in own + upper for side in step))
            proofs[row[0]] = (leaf_of(row), subroot, root, siblings, node, node == root)
    return proofs


@pytest.mark.parametrize("sizes", [{"web": 1}, {"a": 28, None: 3, "B": 1, "é": 10, "": 4, "z": 2}])
def test_proofs_match_a_tree_built_node_by_node(spark, scratch, sizes):
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            doc_id = len(rows) * 7 % 101
            text = [None, "", "one\ntwo", "\n", "é 🎬 " * doc_id][doc_id % 5]
            rows.append((doc_id, source, None if doc_id % 3 else "en", None if doc_id % 4 else doc_id, text))
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(f"{scratch}/documents.parquet")
    got = queries.proved_documents(spark, scratch).collect()
    want = brute_proofs(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(rows)
    assert len(rows) == 1 or {proof[-1] for proof in want.values()} == {True, False}


def test_repeated_rows_null_ids_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", 9)
    rows = [(None, "a", None, 1, "x")] * 3 + [(k // 2, "a", "en", k, "long text " * 99_999 if k == 5 else None) for k in range(40)]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], f"{SCHEMA}, tree int, steps int")
    found = manifest.manifest(table, "source", "doc_id", FIELDS).withColumn("again", manifest.folded("leaf", "steps")).collect()
    nodes = [leaf_of(row) for row in rows[:3]]
    for k in range(20):
        nodes += sorted(leaf_of(row) for row in rows[3:] if row[0] == k)
    root = tree([tree(nodes)[0]])[0]
    assert len(found) == len(rows) and {r.root for r in found} == {r.again for r in found} == {root}
    empty = manifest.manifest(table.limit(0), "source", "doc_id", FIELDS)
    assert empty.collect() == [] and empty.columns == ["source", "doc_id", "leaf", "subroot", "root", "steps"]
