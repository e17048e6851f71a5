"""Suffix arrays by induced sorting, and permuted longest common prefixes, as array operations."""

from __future__ import annotations

import numpy as np


def _pushed(text, found, heads, step, sa):
    """Put ``found`` at the free ends of their buckets, in order; ``step`` is 1 for fronts and -1 for backs."""
    symbols = text[found]
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    first = np.searchsorted(ordered, ordered)
    sa[heads[ordered] + step * (np.arange(len(found)) - first)] = found[order]
    np.add.at(heads, symbols, step)


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost-smaller ones, bucket by bucket.

    A bucket's suffixes put those one place to their left, where these are larger (then where they are smaller), into
    their own buckets; a whole run of suffixes is handled at once.
    """
    count = np.bincount(text)
    ends = np.cumsum(count)
    fronts, backs = ends - count, ends - 1
    sa = np.full(len(text), -1, dtype=np.int64)
    seeds_at = np.searchsorted(text[seeds], np.arange(len(count) + 1))
    heads, done = fronts.copy(), fronts.copy()
    _pushed(text, np.array([len(text) - 1]), heads, 1, sa)

    def left_of(some: np.ndarray, kind: bool) -> np.ndarray:
        some = some[some > 0] - 1
        return some[smaller[some] == kind]

    for symbol in np.flatnonzero(count):
        while done[symbol] < heads[symbol]:
            wave = sa[done[symbol] : heads[symbol]]
            done[symbol] = heads[symbol]
            _pushed(text, left_of(wave, False), heads, 1, sa)
        _pushed(text, left_of(seeds[seeds_at[symbol] : seeds_at[symbol + 1]], False), heads, 1, sa)
    larger_end, tails, done = heads, backs.copy(), backs.copy()
    for symbol in np.flatnonzero(count)[::-1]:
        while done[symbol] > tails[symbol]:
            wave = sa[tails[symbol] + 1 : done[symbol] + 1][::-1]
            done[symbol] = tails[symbol]
            _pushed(text, left_of(wave, True), tails, -1, sa)
        _pushed(text, left_of(sa[fronts[symbol] : larger_end[symbol]][::-1], True), tails, -1, sa)
    return sa


def _ranked(names: np.ndarray) -> np.ndarray:
    """Suffix array of a string over a large alphabet, by doubling the length that the order is right for."""
    rank, width = names.astype(np.int64), 1
    while True:
        beyond = np.zeros_like(rank)
        beyond[:-width] = rank[width:] + 1
        key = rank * (rank.max() + 2) + beyond
        order = np.argsort(key, kind="stable")
        new = np.empty_like(rank)
        new[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) > 0)))
        if new.max() == len(new) - 1:
            return order
        rank, width = new, min(2 * width, len(rank) - 1)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes of ``text`` (small non-negative integers) in ascending order; a prefix comes first."""
    if len(text) < 2:
        return np.arange(len(text))
    change = np.sign(np.diff(text.astype(np.int64)))
    change = np.append(change, -1)
    decided = np.where(change != 0, np.arange(len(text)), len(text))
    smaller = change[np.minimum.accumulate(decided[::-1])[::-1]] > 0
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        by_symbol = seeds[np.argsort(text[seeds], kind="stable")]
        sa = _induced(text, smaller, by_symbol)
        is_seed = np.zeros(len(text), dtype=bool)
        is_seed[seeds] = True
        ordered = sa[is_seed[sa]]
        stop = np.full(len(text), len(text))
        stop[seeds[:-1]] = seeds[1:]
        a, b = ordered[:-1], ordered[1:]
        equal = (stop[a] - a == stop[b] - b) & (stop[a] < len(text)) & (stop[b] < len(text))
        active, offset = np.flatnonzero(equal), 0
        while len(active):
            same = text[a[active] + offset] == text[b[active] + offset]
            equal[active[~same]] = False
            active = active[same & (a[active] + offset < stop[a[active]])]
            offset += 1
        names = np.empty(len(text), dtype=np.int64)
        names[ordered] = np.concatenate(([0], np.cumsum(~equal)))
        seeds = seeds[_ranked(names[seeds])] if not (~equal).all() else ordered
    return _induced(text, smaller, seeds)


def permuted_common_prefixes(text: np.ndarray, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the length its suffix shares with the one before it in order, and where that one starts.

    Where both are preceded by the same symbol, the length is one less than a place earlier; only the others are compared.
    """
    before = np.full(len(text), -1, dtype=np.int64)
    before[sa[1:]] = sa[:-1]
    places = np.arange(len(text))
    follows = (places > 0) & (before > 0)
    follows[follows] = text[places[follows] - 1] == text[before[follows] - 1]
    start = np.flatnonzero(~follows)
    length = np.zeros(len(text), dtype=np.int64)
    active = start[before[start] >= 0]
    while len(active):
        i, j = active + length[active], before[active] + length[active]
        active = active[(i < len(text)) & (j < len(text))]
        i, j = active + length[active], before[active] + length[active]
        active = active[text[i] == text[j]]
        length[active] += 1
    last = np.maximum.accumulate(np.where(follows, 0, places))
    return length[last] - (places - last), before
