"""Weighted automata, and phrases against a count of every sequence of words."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from marketlens.llm import collocations as module
from marketlens.llm.collocations import collocations
from marketlens.llm.transducers import CountTransducer, union


def random_counts(seed: int) -> dict:
    chosen = random.Random(seed)
    return {tuple(chosen.choices([b"a", b"b", b"ab", b"\x01", "ü".encode()], k=chosen.randrange(5))): chosen.randrange(1, 9) for _ in range(300)}


def test_transducer_holds_its_entries():
    counts = random_counts(1)
    held = CountTransducer.loads(CountTransducer.build(sorted(counts.items())).dumps())
    assert list(held) == sorted(counts.items())
    assert all(held.count(phrase) == count for phrase, count in counts.items())
    assert held.count((b"a", b"c")) == held.count((b"a",) * 6) == 0
    assert list(CountTransducer.build([])) == []


def test_equal_endings_share_states():
    entries = [((first, b"x", b"y"), k) for k, first in enumerate([b"a", b"b", b"c", b"d"])]
    assert len(CountTransducer.build(entries).states) == 4


def test_union_sums_counts():
    shards = [random_counts(seed) for seed in range(4)]
    total = sum(map(Counter, shards), Counter())
    merged = union([CountTransducer.build(sorted(shard.items())) for shard in shards], 6)
    assert dict(merged) == {phrase: count for phrase, count in total.items() if count >= 6}


def brute_collocations(docs, times, top):
    words, counts = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    rows = []
    for lang, own in counts.items():
        frequent = {phrase: a for phrase, a in own.items() if a >= times and len(phrase) > 1}
        inside = defaultdict(int)
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for k in range(len(phrase) - size + 1):
                    inside[phrase[k : k + size]] = max(inside[phrase[k : k + size]], a)
        scored = []
        for phrase, a in frequent.items():
            if inside[phrase] >= a:
                continue
            score, _, left, right = min((1000 * a * words[lang] // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_match_brute_force(spark, top, monkeypatch):
    if top == 7:
        # Tasks and ranges that don't hold all their phrases at once.
        monkeypatch.setattr(module, "TASK_PHRASES", 50)
        monkeypatch.setattr(module, "HELD_PHRASES", 3)
    chosen = random.Random(5)
    words = ["the", "The", "of", "house", "é", "Éa", "x y", "a\x01", "a", "　", "|", "zz"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " ; "]
    docs = [(chosen.choice(["en", "de", None, "und"]), "".join(chosen.choice(words) + chosen.choice(gaps) for _ in range(chosen.randrange(60))))
            for _ in range(400)]
    docs += [("en", None), ("en", ""), ("fr", " . "), (None, None)] + [("en", "so it goes on and on")] * 9
    table = spark.createDataFrame([(lang, text, "clash") for lang, text in docs], "lang string, text string, words string")
    got = sorted(map(tuple, collocations(table.repartition(5), times=8, top=top).collect()))
    want = brute_collocations(docs, 8, top)
    assert got == want and len({row[0] for row in want}) == 3


def test_long_texts_and_empty_tables(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string"), 2).collect() == []
    long = [("en", "to be or not " * 300_000)]
    got = collocations(spark.createDataFrame(long, "lang string, text string"), 100).collect()
    assert sorted(map(tuple, got)) == brute_collocations(long, 100, 2000)


def test_hashing_texts_takes_little_memory():
    texts = pa.array(["understanding international collocations. " * 50] * 900)
    tracemalloc.start()
    try:
        found = module._Sequences(texts, pa.array(["en"] * 900))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found.words) == 900 * 150 and peak < 20 * texts.nbytes
