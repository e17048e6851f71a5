"""Forests grown side by side against trees grown one after the other."""

from __future__ import annotations

import time

import numpy as np
import pytest

from marketlens.operators import forests


def _best_cut(column, y):
    cuts = np.unique(np.quantile(column, np.linspace(0, 1, forests.BINS + 1)[1:-1]))
    left = column[:, None] <= cuts
    n_left, sum_left, sq_left = left.sum(axis=0), y @ left, (y * y) @ left
    ok = (n_left > 0) & (n_left < len(y))
    if not ok.any():
        return None
    with np.errstate(divide="ignore", invalid="ignore"):
        n_right, sum_right, sq_right = len(y) - n_left, y.sum() - sum_left, (y * y).sum() - sq_left
        sse = np.where(ok, (sq_left - sum_left ** 2 / n_left) + (sq_right - sum_right ** 2 / n_right), np.inf)
    return sse.min(), cuts[sse.argmin()]


def _tree(x, y, depth, rng, score):
    """Grow one tree and return its values for ``score``."""
    if depth == 0 or len(y) < 2 or np.all(y == y[0]):
        return np.full(len(score), y.mean())
    best = None
    for f in rng.choice(x.shape[1], size=max(1, -(-x.shape[1] // 3)), replace=False):
        found = _best_cut(x[:, f], y)
        if found is not None and (best is None or found[0] < best[0]):
            best = (*found, f)
    if best is None or best[0] >= ((y - y.mean()) ** 2).sum():
        return np.full(len(score), y.mean())
    _, cut, f = best
    left, to_left = x[:, f] <= cut, score[:, f] <= cut
    out = np.empty(len(score))
    out[to_left] = _tree(x[left], y[left], depth - 1, rng, score[to_left])
    out[~to_left] = _tree(x[~left], y[~left], depth - 1, rng, score[~to_left])
    return out


def _one_by_one(x, y, score, seed, trees):
    rng, total = np.random.default_rng(seed), np.zeros(len(score))
    for _ in range(trees):
        rows = rng.integers(0, len(y), len(y))
        total += _tree(x[rows], y[rows], forests.DEPTH, rng, score)
    return total / trees


def _group(n, seed):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, 10)).cumsum(axis=0), 2)
    x[:, 0], x[:, 1], x[:, 2] = rng.integers(-1, 2, n), rng.integers(2, 6, n), rng.random(n) < 0.02
    return x, np.round(100 + rng.normal(size=n).cumsum(), 2), x[: n // 3], seed


def test_side_by_side_equals_one_by_one():
    groups = [_group(n, seed) for seed, n in enumerate([10, 11, 33, 64, 159, 201])]
    groups.append((groups[2][0], np.full(33, 5.0), groups[2][2], 9))
    grown = forests.fit_predict(*zip(*groups), n_trees=10)
    for group, predicted in zip(groups, grown):
        assert predicted == pytest.approx(_one_by_one(*group, trees=10), rel=1e-12)


def test_many_groups_cost_little_each():
    groups = [_group(160, seed) for seed in range(60)]
    start = time.process_time()
    forests.fit_predict(*zip(*groups), n_trees=5)
    together = (time.process_time() - start) / len(groups)
    start = time.process_time()
    for group in groups[:6]:
        _one_by_one(*group, trees=5)
    assert together < (time.process_time() - start) / 6 / 2


def test_drawn_features_are_those_of_choice():
    one, other = np.random.default_rng(3), np.random.default_rng(3)
    for p, k in ((10, 4), (3, 1), (5, 5)):
        drawn = one.integers(0, forests._draw_bounds(p, k, 20))
        assert forests._chosen(drawn, p, k).tolist() == [other.choice(p, size=k, replace=False).tolist() for _ in range(20)]
