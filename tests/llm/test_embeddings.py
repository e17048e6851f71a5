"""The join of near vectors against all pairs of a small table."""

import math

import numpy as np

from marketlens.llm.embeddings import near_duplicates


def test_near_duplicates(spark):
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(12, 16))
    vectors = [(centres[k % 12] + chance.normal(size=16) * 0.13).astype(np.float32).tolist() for k in range(900)]
    rows = [(k, vector, k % 12 // 4) for k, vector in enumerate(vectors)]
    rows += [(1000 + k, vectors[0], 0) for k in range(30)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf] * 16, [1.0] * 3]
    rows += [(2000 + k, vector, 0) for k, vector in enumerate(odd)] + [(3000, vectors[0], None)]
    whole = [row for row in rows if row[0] < 2000]
    unit = np.array([row[1] for row in whole], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([row[2] for row in whole])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    ids = np.array([row[0] for row in whole])
    component, before = ids, None
    while before is None or (component != before).any():
        before = component
        component = np.minimum(before, np.where(linked, before, 10**6).min(axis=1))
    expected = {row[0]: (0, row[0], True) for row in rows}
    rows += [(4000, [1.0, 2.0], 0), (4001, [1.0, 2.0], 0), (4002, [2.0, 4.1], 0), (4003, [2.0, 4.1], 1), (4004, [1.0, -2.0], 0)]
    expected |= {4000: (2, 4000, True), 4001: (2, 4000, False), 4002: (2, 4000, False), 4003: (0, 4003, True), 4004: (0, 4004, True)}
    expected |= {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), component)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    assert linked.any() and {row[0]: tuple(row)[1:] for row in near_duplicates(table, 0.98).collect()} == expected
    assert near_duplicates(table.limit(0), 0.98).count() == 0
