"""Random forests of many groups, grown side by side.

A node of a tree holds few rows, so growing one tree after the other spends its time on calls, not on numbers.  Here
each step splits one node of every group at once, as padded numpy arrays.  What a group's forest looks like depends on
its own rows and seed alone: its trees draw from one random generator, node after node, left before right.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

TREES = 50
DEPTH = 5
BINS = 32

#: Rows of nodes that are split at once; with all features and cuts they fill a few megabytes.
ROWS_AT_ONCE = 4096

# Interior quantile levels that give a feature's candidate split points.
_LEVELS = np.linspace(0, 1, BINS + 1)[1:-1]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _draw_bounds(p: int, k: int, times: int) -> np.ndarray:
    """Bounds of the integers that ``times`` calls of ``choice(p, k, replace=False)`` draw."""
    return np.tile([*range(p - k + 1, p + 1), *range(k, 1, -1)], (times, 1))


def _chosen(drawn: np.ndarray, p: int, k: int) -> np.ndarray:
    """What ``choice(p, k, replace=False)`` returns for each row of integers drawn within ``_draw_bounds``."""
    out = drawn[:, :k].copy()
    for i in range(1, k):
        out[(out[:, :i] == out[:, i:i + 1]).any(axis=1), i] = p - k + i
    at = np.arange(len(out))
    for i in range(k - 1, 0, -1):
        other = drawn[:, 2 * k - 1 - i]
        out[at, other], out[:, i] = out[:, i].copy(), out[at, other]
    return out


def _cuts(x: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct quantiles of the first ``n`` values of each feature, padded with infinity, and how many there are."""
    ordered = np.sort(x, axis=-1)
    pos = _LEVELS * (n - 1)[:, None]
    lo = np.floor(pos).astype(np.int64)
    hi = np.minimum(lo + 1, n[:, None] - 1)
    t = (pos - lo)[:, None]
    a, b = (np.take_along_axis(ordered, at[:, None], axis=-1) for at in (lo, hi))
    diff = b - a
    cuts = np.sort(np.where(t >= 0.5, b - diff * (1 - t), a + diff * t), axis=-1)
    repeated = cuts[..., 1:] == cuts[..., :-1]
    cuts[..., 1:][repeated] = np.inf
    out = np.full((*cuts.shape[:-1], BINS), np.inf)
    out[..., :-1] = np.sort(cuts, axis=-1)
    return out, BINS - 1 - repeated.sum(axis=-1)


def _left_sums(x: np.ndarray, y: np.ndarray, n: np.ndarray, cuts: np.ndarray, n_cuts: np.ndarray) -> np.ndarray:
    """Count, sum and sum of squares of ``y`` up to each cut.

    Cuts that part the rows alike tie but for rounding, so each sum adds up in the same order as in the product
    ``y @ (x <= cuts)`` of one node and feature alone: rows by fours, twos and ones, the last columns beyond a multiple
    of four row by row.  Here those columns follow all others once more.
    """
    x, y, odd = x.copy(), y.copy(), np.flatnonzero(n % 4 == 3)
    last = n[odd] - 1
    x[odd, :, last + 2], y[odd, last + 2] = x[odd, :, last], y[odd, last]
    x[odd, :, last], y[odd, last] = np.inf, 0.0
    filled = np.arange(y.shape[1]) < n[:, None]
    filled[odd, last], filled[odd, last + 2] = False, True
    main, place = (n_cuts - n_cuts % 4)[..., None], np.arange(BINS)
    again = np.take_along_axis(cuts, np.minimum(main + np.arange(3), BINS - 1), axis=-1)
    left = (x[..., None] <= np.concatenate([cuts, again], axis=-1)[:, :, None]).astype(float)
    column = np.where(place < main, place, np.minimum(BINS + place - main, BINS + 2))
    summed = np.stack([filled, y, y * y])[:, :, None, None] @ left
    return np.take_along_axis(summed[:, :, :, 0], column[None], axis=-1)


def _totals(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The sum of the first ``n`` values of each row, added up as ``sum`` adds them."""
    padded = np.zeros((len(values), values.shape[1] + 2))
    padded[:, 1:-1] = values
    start = np.arange(len(values)) * padded.shape[1]
    return np.add.reduceat(padded.ravel(), np.stack([start, start + 1 + n], axis=1).ravel())[::2]


def _best_cuts(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's feature and cut with the lowest squared error, and whether it is lower than without a cut.

    ``x`` is (nodes, features, rows), padded with infinity behind the ``n`` rows of a node; ``y`` is padded with 0.
    """
    cuts, n_cuts = _cuts(x, n)
    n_left, sum_left, sq_left = _left_sums(x, y, n, cuts, n_cuts)
    ok = (n_left > 0) & (n_left < n[:, None, None]) & (np.arange(BINS) < n_cuts[..., None])
    for i, f in np.argwhere((n_cuts < 4) & ok.any(axis=-1)):  # products this narrow add up in yet another order
        c, own = n_cuts[i, f], y[i, :n[i]]
        left = x[i, f, :n[i], None] <= cuts[i, f, :c]
        sum_left[i, f, :c], sq_left[i, f, :c] = own @ left, (own * own) @ left
    total, squares = _totals(np.concatenate([y, y * y]), np.tile(n, 2)).reshape(2, -1)
    n_right, sum_right, sq_right = n[:, None, None] - n_left, total[:, None, None] - sum_left, squares[:, None, None] - sq_left
    with np.errstate(divide="ignore", invalid="ignore"):
        sse = (sq_left - sum_left ** 2 / n_left) + (sq_right - sum_right ** 2 / n_right)
    sse = np.where(ok, sse, np.inf).reshape(len(n), -1)
    best, at = sse.argmin(axis=1), np.arange(len(n))
    uncut = np.where(np.arange(y.shape[1]) < n[:, None], (y - (total / n)[:, None]) ** 2, 0.0)
    return best // BINS, cuts.reshape(len(n), -1)[at, best], sse[at, best] < _totals(uncut, n)


class _Forests:
    """The trees of all groups. Nodes are numbered from 1, the children of ``i`` are ``2 i`` and ``2 i + 1``."""

    def __init__(self, xs: Sequence[np.ndarray], ys: Sequence[np.ndarray], seeds: Sequence[int], trees: int, depth: int):
        groups, self.p, self.depth = len(xs), xs[0].shape[1], depth
        self.k = max(1, int(np.ceil(self.p / 3)))
        self.n = np.array([len(y) for y in ys])
        self.x, self.y = np.zeros((groups, self.p, self.n.max())), np.zeros((groups, self.n.max()))
        for g, (x, y) in enumerate(zip(xs, ys)):
            self.x[g, :, :len(y)], self.y[g, :len(y)] = x.T, y
        self.rngs = [np.random.default_rng(seed) for seed in seeds]
        self.feature = np.full((groups, trees, 2 << depth), -1, dtype=np.int32)
        self.cut, self.value = np.zeros(self.feature.shape), np.zeros(self.feature.shape)
        self.tree = np.full(groups, -1)
        self.rows = np.zeros(self.y.shape, dtype=np.int64)
        #: Nodes yet to split of each group's current tree: node, first row, number of rows.
        self.waiting, self.n_waiting = np.zeros((groups, depth + 2, 3), dtype=np.int64), np.zeros(groups, dtype=np.int64)
        self.bounds = _draw_bounds(self.p, self.k, (1 << depth) - 1)
        self.drawn, self.used = np.zeros((groups, *self.bounds.shape), dtype=np.int64), np.zeros(groups, dtype=np.int64)
        self.before = [None] * groups

    def grow(self) -> None:
        idle = np.arange(len(self.n))
        while True:
            for g in idle:
                while self.n_waiting[g] == 0 and self.tree[g] + 1 < self.feature.shape[1]:
                    self._next_tree(g)
            at = np.flatnonzero(self.n_waiting)
            if not len(at):
                return
            self.n_waiting[at] -= 1
            node, start, n = self.waiting[at, self.n_waiting[at]].T
            order = np.argsort(n)
            begin = 0
            while begin < len(order):  # nodes of about the same size at once, so that little is padding
                least = n[order[begin]]
                most = max(2 * least, 16)
                end = min(np.searchsorted(n[order], most, side="right"), begin + max(1, ROWS_AT_ONCE // most))
                some = order[begin:end]
                self._split(at[some], node[some], start[some], n[some])
                begin = end
            idle = at[self.n_waiting[at] == 0]

    def _next_tree(self, g: int) -> None:
        rng, n = self.rngs[g], self.n[g]
        if self.before[g] is not None and self.used[g] < len(self.bounds):
            # Features were drawn for all nodes that a tree can have; go back to where those of this one end.
            rng.bit_generator.state = self.before[g]
            rng.integers(0, self.bounds[:self.used[g]])
        self.tree[g] += 1
        self.rows[g, :n] = rng.integers(0, n, n)
        self.before[g], self.used[g] = rng.bit_generator.state, 0
        self.drawn[g] = rng.integers(0, self.bounds)
        y = self.y[g, self.rows[g, :n]]
        self.value[g, self.tree[g], 1] = y.mean()
        if self.depth and n > 1 and (y != y[0]).any():
            self.waiting[g, 0], self.n_waiting[g] = (1, 0, n), 1

    def _split(self, g: np.ndarray, node: np.ndarray, start: np.ndarray, n: np.ndarray) -> None:
        """Split one node of each of the groups ``g``, if a cut lowers its error."""
        place = np.arange((n.max() + 5) // 4 * 4)
        filled = place < n[:, None]
        rows = self.rows[g[:, None], start[:, None] + np.minimum(place, n[:, None] - 1)]
        y = np.where(filled, self.y[g[:, None], rows], 0.0)
        features = _chosen(self.drawn[g, self.used[g]], self.p, self.k)
        self.used[g] += 1
        x = np.where(filled[:, None], self.x[g[:, None, None], features[..., None], rows[:, None]], np.inf)
        best, cut, better = _best_cuts(x, y, n)
        g, node, start, n, rows, y, filled, best, cut, x, features = (
            v[better] for v in (g, node, start, n, rows, y, filled, best, cut, x, features))
        if not len(g):
            return
        at = np.arange(len(g))
        self.feature[g, self.tree[g], node], self.cut[g, self.tree[g], node] = features[at, best], cut
        left = (x[at, best] <= cut[:, None]) & filled
        order = np.argsort(np.where(left, 0, np.where(filled, 1, 2)).astype(np.uint8), axis=1, kind="stable")
        rows, y = np.take_along_axis(rows, order, axis=1), np.take_along_axis(y, order, axis=1)
        i, j = np.nonzero(filled)
        self.rows[g[i], start[i] + j] = rows[i, j]
        n_left = left.sum(axis=1)
        ends = (at * len(place))[:, None] + np.stack([np.zeros_like(n), n_left, n], axis=1)
        least, most, sums = (f.reduceat(y.ravel(), ends.ravel()).reshape(-1, 3) for f in (np.minimum, np.maximum, np.add))
        for side, first, size in ((1, start + n_left, n - n_left), (0, start, n_left)):  # the last to wait is the next to split
            child = 2 * node + side
            self.value[g, self.tree[g], child] = sums[:, side] / size
            on = (child < 1 << self.depth) & (least[:, side] < most[:, side])
            self.waiting[g[on], self.n_waiting[g[on]]] = np.stack([child, first, size], axis=1)[on]
            self.n_waiting[g[on]] += 1

    def predict(self, g: int, x: np.ndarray) -> np.ndarray:
        """The mean over the trees of group ``g`` for each row of ``x``."""
        tree, row = np.arange(self.feature.shape[1])[:, None], np.arange(len(x))
        node = np.ones((len(tree), len(x)), dtype=np.int64)
        for _ in range(self.depth):
            feature = self.feature[g, tree, node]
            right = ~(x[row, feature] <= self.cut[g, tree, node])
            node = np.where(feature < 0, node, 2 * node + right)
        return self.value[g, tree, node].sum(axis=0) / len(tree)


def fit_predict(train_x: Sequence[np.ndarray], train_y: Sequence[np.ndarray], score_x: Sequence[np.ndarray], seeds: Sequence[int],
                n_trees: int = TREES, depth: int = DEPTH) -> list[np.ndarray]:
    """Per group, bagged regression trees with a third of the features tried per split, and their mean for ``score_x``."""
    forests = _Forests(train_x, train_y, seeds, n_trees, depth)
    forests.grow()
    return [forests.predict(g, x) for g, x in enumerate(score_x)]
