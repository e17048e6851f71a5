"""Phrases whose words go together more often than their parts would by chance, per language.

Three passes over the texts find out by hashes which words, pairs and triples are frequent enough to be part of a phrase. The
last counts all sequences made of them. Each task keeps its counts as weighted acyclic automata, one for each language and
range of beginnings; the automata of a range are united and their weights summed, and the counts of a phrase's parts are looked
up in the united ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import bound_batches, let_go, stored
from .transducers import CountTransducer, union
from .wordgrams import _LOWER, _RADIX, bounded_slices, mixed, text_bytes, words_of

#: Most words of a phrase.
LONGEST = 5

#: Sequences of up to this many words are counted by hash first. Few longer ones are left that turn out to be rare.
HASHED = 3

#: Bytes that end a piece of text, which no phrase spans: ``.,;:!?`` and line breaks.
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = True
_WORD_BYTES = ~_ENDS
_WORD_BYTES[[0x20, 0x09]] = False

#: A filter of hashes is this many 64-bit words at most, 8 MB, however many hashes it holds. With very many of them it lets
#: more through, which costs time but no result.
_FILTER_BITS = 20

#: Bytes of text whose words are hashed at once; the arrays for it take over fifty times as much.
TEXT_AT_ONCE = 1 << 18

#: Hashes that a task gathers before it counts them.
HASHES_AT_ONCE = 1 << 21

#: Bytes of a phrase's beginning by which automata are split.
RANGE_BYTES = 3

#: Phrases that a task counts before it writes its automata and starts afresh.
TASK_PHRASES = 500_000

#: Phrases in the automata of one range that are held before they are united.
HELD_PHRASES = 50_000


def _language_key(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class _Sequences:
    """Hashes of the word sequences in a slice of texts, told apart by language."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.data, offsets = text_bytes(texts)
        runs = [(offsets[first], words_of(run, _WORD_BYTES)) for first, run in bounded_slices(texts, TEXT_AT_ONCE)]
        self.starts = np.concatenate([words.starts + offset for offset, words in runs])
        self.ends = np.concatenate([words.ends + offset for offset, words in runs])
        hashes = np.concatenate([words.hashes for _, words in runs])
        self.doc = np.repeat(np.arange(len(texts)), np.concatenate([np.diff(words.first) for _, words in runs]))
        # Rises with every end of a piece and of a text.
        self.piece = np.searchsorted(np.flatnonzero(_ENDS[self.data]), self.starts) + self.doc
        self.langs = langs.fill_null("und").dictionary_encode()
        keys = np.array([_language_key(lang) for lang in self.langs.dictionary.to_pylist()], dtype=np.uint64)
        with np.errstate(over="ignore"):
            self.words = mixed(hashes + keys[self.langs.indices.to_numpy()[self.doc]])

    def likely(self, filters: Sequence[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size up to ``longest``, the hashes of the words from each word on, and which of them may be frequent.

        Those lie in one piece, all shorter sequences in them may be frequent, and the filter of their size, if there is one,
        holds them.
        """
        hashes, kept = self.words, np.ones(len(self.words), dtype=bool)
        for size in range(1, longest + 1):
            if size > 1:
                count = max(0, len(self.words) - size + 1)
                with np.errstate(over="ignore"):
                    hashes = mixed(hashes[:count] * _RADIX + self.words[size - 1 :])
                kept = kept[:count] & kept[1 : count + 1] & (self.piece[:count] == self.piece[size - 1 :])
            if size <= len(filters):
                kept[kept] = _held(filters[size - 1], hashes[kept])
            yield hashes, kept


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Sequences]:
    for batch in batches:
        for start, texts in bounded_slices(batch.column("text"), 2 << 20):
            yield _Sequences(texts, batch.column("lang").slice(start, len(texts)))


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the filter; surely those that are. The filter knows their first half, of 32 bits."""
    wanted = np.zeros_like(hashes)
    for shift in (32, 38):
        wanted |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return bits[hashes >> np.uint64(64 - _FILTER_BITS)] & wanted == wanted


def _filter(counts: DataFrame, times: int) -> np.ndarray:
    """A filter of the hashes counted ``times`` or more, put together by Spark."""
    bit = lambda shift: F.expr(f"shiftleft(1L, shiftrightunsigned(hash, {shift}) & 63)")
    words = counts.groupBy("hash").agg(F.sum("times").alias("times")).where(F.col("times") >= times).select(
        F.expr(f"shiftrightunsigned(hash, {32 - _FILTER_BITS})").alias("word"), bit(0).bitwiseOR(bit(6)).alias("bits")
    )
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(1 << _FILTER_BITS, dtype=np.int64)
    bits[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return bits.view(np.uint64)


def _hash_counts(hashes: list[np.ndarray]) -> pa.RecordBatch:
    found, times = np.unique(np.concatenate(hashes), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int32)), pa.array(times, pa.int64())], ["hash", "times"])


def _automata(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    """A task's counts as automata, one for each language and range."""
    for lang, phrases in counts.items():
        ranges, data = [], []
        for beginning, own in groupby(sorted(phrases), key=lambda phrase: phrase[:RANGE_BYTES]):
            ranges.append(beginning)
            data.append(CountTransducer.build(sorted((tuple(phrase.split()), phrases[phrase]) for phrase in own)).dumps())
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(data), pa.string()), pa.array(ranges, pa.binary()), pa.array(data, pa.binary())],
                                         ["lang", "range", "automaton"])


def phrase_counts(docs: DataFrame, times: int) -> DataFrame:
    """Automata of all phrases of up to ``LONGEST`` words that occur ``times`` or more, as ``lang, range, automaton``.

    The empty phrase counts all words of a language. Single words are held if they may be part of a longer phrase.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))

    filters: list[np.ndarray] = []
    for size in range(1, HASHED + 1):

        def hashed(batches: Iterator[pa.RecordBatch], size: int = size, filters: tuple = tuple(filters)) -> Iterator[pa.RecordBatch]:
            let_go()
            held: list[np.ndarray] = []
            for found in _slices(batches):
                *_, (hashes, kept) = found.likely(filters, size)
                # Half of a hash is enough for a filter: hashes that share it can only be let through together.
                held.append((hashes[kept] >> np.uint64(32)).astype(np.uint32))
                if sum(map(len, held)) > HASHES_AT_ONCE:
                    yield _hash_counts(held)
                    held.clear()
            if held:
                yield _hash_counts(held)

        filters.append(_filter(texts.mapInArrow(hashed, "hash int, times long"), times))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        counts: dict[str, Counter] = defaultdict(Counter)
        for found in _slices(batches):
            langs = found.langs.dictionary.to_pylist()
            lang_of = found.langs.indices.to_numpy()[found.doc] if langs else found.doc
            for lang, total in zip(langs, np.bincount(lang_of, minlength=len(langs)).tolist()):
                counts[lang][b""] += total
            text = _LOWER[found.data].tobytes()
            for size, (hashes, kept) in enumerate(found.likely(filters, LONGEST), 1):
                at = np.flatnonzero(kept)
                _, first, own = np.unique(hashes[at], return_index=True, return_counts=True)
                places = at[first]
                for start, end, lang, number in zip(found.starts[places].tolist(), found.ends[places + size - 1].tolist(),
                                                    lang_of[places].tolist(), own.tolist()):
                    counts[langs[lang]][b" ".join(text[start:end].split())] += number
            if sum(map(len, counts.values())) > TASK_PHRASES:
                yield from _automata(counts)
                counts.clear()
        yield from _automata(counts)

    schema = "lang string, range binary, automaton binary"
    parts = stored(texts.mapInArrow(phrases, schema), "phrase-counts")

    def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, room = None, [], 0

        def whole() -> pa.RecordBatch:
            data = union(held, times).dumps()
            return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.string()), pa.array([key[1]], pa.binary()), pa.array([data], pa.binary())],
                                              ["lang", "range", "automaton"])

        for batch in batches:
            for lang, beginning, data in zip(*(column.to_pylist() for column in batch.columns)):
                if key != (lang, beginning):
                    if held:
                        yield whole()
                    key, held, room = (lang, beginning), [], HELD_PHRASES
                elif room < 0:
                    held = [union(held)]
                    # Room for as many phrases again, so that each is united a few times only.
                    room = max(HELD_PHRASES, len(held[0].counts))
                held.append(CountTransducer.loads(data))
                room -= len(held[-1].counts)
        if held:
            yield whole()

    return stored(parts.repartition("lang", "range").sortWithinPartitions("lang", "range").mapInArrow(united, schema), "phrases")


def _listed(automata: DataFrame) -> DataFrame:
    """The phrases that automata hold, as ``lang, words, times``."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, data in zip(batch.column("lang").to_pylist(), batch.column("automaton").to_pylist()):
                automaton = CountTransducer.loads(data)
                held = [[word.decode() for word in phrase] for phrase, _ in automaton]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held), pa.string()), pa.array(held, pa.list_(pa.string())),
                                                  pa.array(automaton.counts, pa.int64())], ["lang", "words", "times"])

    return automata.select("lang", "automaton").mapInArrow(entries, "lang string, words array<string>, times long")


def _looked_up(automata: DataFrame, parts: DataFrame) -> DataFrame:
    """``parts`` (``lang, words``) with their counts in ``times``.

    In each range the automaton comes first and the parts after it, so a task holds one automaton at a time.
    """
    beginning = F.substring(F.array_join("words", " ").cast("binary"), 1, RANGE_BYTES)
    empty = F.lit(None).cast("array<string>")
    rows = automata.select("lang", "range", "automaton", empty.alias("words")).unionByName(
        parts.select("lang", beginning.alias("range"), F.lit(None).cast("binary").alias("automaton"), "words"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for batch in batches:
            asked, times = [], []
            for at, (data, words) in enumerate(zip(batch.column("automaton").to_pylist(), batch.column("words").to_pylist())):
                if data is not None:
                    automaton = CountTransducer.loads(data)
                else:
                    asked.append(at)
                    times.append(automaton.count(tuple(word.encode() for word in words)))
            kept = batch.take(pa.array(asked, pa.int64()))
            yield pa.RecordBatch.from_arrays([kept.column("lang"), kept.column("words"), pa.array(times, pa.int64())], ["lang", "words", "times"])

    dealt = rows.repartition("lang", "range").sortWithinPartitions("lang", "range", F.col("automaton").isNull())
    return dealt.mapInArrow(counted, "lang string, words array<string>, times long")


def collocations(docs: DataFrame, times: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would together.

    ``docs`` has ``text`` and ``lang``; null counts as empty text and as language ``und``. A-Z are lower-cased. Texts are cut into
    pieces at ``.,;:!?`` and line breaks, and pieces into words at blanks and tabs. Phrases have two to ``LONGEST`` words and
    occur ``times`` or more within pieces, overlaps included. Cut in two, a phrase that occurs ``a`` times scores
    ``1000 a n / (l r)``, rounded down, with the counts ``l`` and ``r`` of its parts and ``n`` of all words; its worst cut
    counts, the first of equal ones. Phrases inside a longer one that is as frequent are left out. Ties go to the more frequent
    phrase and then to the first by UTF-8 bytes. Repeated rows count again; an empty table has no phrases.
    """
    automata = phrase_counts(docs, times)
    counts = stored(_listed(automata), "phrase-list")
    phrases = counts.where(F.size("words") > 1)
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = stored(phrases.select("lang", "words", "times", cut).withColumns({
        "left": F.slice("words", 1, F.col("k")), "right": F.expr("slice(words, k + 1, size(words) - k)")}), "cuts")
    parts = cuts.select("lang", F.col("left").alias("words")).union(cuts.select("lang", "right")).distinct()
    known = stored(_looked_up(automata, parts), "part-counts")
    total = counts.where(F.size("words") == 0).select("lang", F.col("times").alias("n"))
    of = lambda side, name: known.select("lang", F.col("words").alias(side), F.col("times").alias(name))
    score = F.expr("cast(1000 * cast(times as decimal(18, 0)) * n as decimal(38, 0)) div (cast(l as decimal(19, 0)) * r)")
    scored = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).join(total, "lang")
    best = scored.groupBy("lang", "words", "times", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Longer phrases are never more frequent, so it is enough to look at those longer by one word.
    longer = phrases.where(F.size("words") > 2).select("lang", "times", F.explode(F.array(
        F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"))
    kept = best.join(longer, ["lang", "words", "times"], "left_anti").select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("times").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First in shares, so that no task ranks all phrases of a language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
