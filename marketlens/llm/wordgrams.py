"""Word and word n-gram hashes of whole texts, computed on the UTF-8 bytes of an Arrow batch.

Texts of one batch are looked at as one byte array, so the cost is a few array
passes whatever the number of documents. A word is a maximal run of word bytes;
A-Z count as a-z. Words and n-grams are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Word bytes when words are split at ASCII white space.
SPACE_SEPARATED = np.ones(256, dtype=bool)
SPACE_SEPARATED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Word bytes when words are letters and digits; every non-ASCII character counts as a letter.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive documents. ``first[d]:first[d + 1]`` are those of document ``d``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts and the last one ends. Null reads as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def bounded_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``most_bytes``, each with the index of its first text."""
    sizes = np.diff(text_bytes(texts)[1])
    groups = (np.cumsum(sizes) - sizes) // most_bytes
    edges = np.concatenate(([0], np.flatnonzero(np.diff(groups)) + 1, [len(texts)])) if len(texts) else [0]
    for start, end in zip(edges[:-1], edges[1:]):
        yield int(start), texts.slice(start, end - start)


@lru_cache(maxsize=4)
def _powers(base: np.uint64, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``."""
    powers = np.full(size, base)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def words_of(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split and hash the words of every text; no word spans two texts."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.diff(inside)
    opens, closes = edges == 1, edges == -1
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    opens[joined] = closes[joined] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    with np.errstate(over="ignore"):
        size = 1 << len(data).bit_length()
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_RADIX, size)[: len(data)], out=sums[1:])
        hashes = mixed((sums[ends] - sums[starts]) * _powers(_RADIX_INVERSE, size)[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; empty when there are fewer."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total = total * _RADIX + words[k : k + count]
        return mixed(total + np.uint64(size))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each document its sorted distinct n-gram hashes.

    A document with fewer than ``size`` words has its whole sequence as its only n-gram; one without words has none.
    """
    grams = gram_hashes(words.hashes, size)
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= size:
            yield np.unique(grams[start : end - size + 1])
        else:
            yield gram_hashes(words.hashes[start:end], end - start) if end > start else grams[:0]
