"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of length 0 to 3 counts which byte follows. A byte not seen after a context
costs an escape (method C: as likely as the number of distinct bytes seen there) and is coded by the next shorter
context. With the statistics frozen, the code length of every byte after every context is one table, and the length of a
text is the sum over its bytes. The language that codes a text in the fewest bits is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import bound_batches, held_alone
from .wordgrams import bounded_slices, text_bytes

ORDER = 3
UNDETERMINED = "und"

#: Bytes of letters. Numbers and marks say nothing about whether a text is in some language.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

#: Bits a letter byte beyond a language's own texts from which a text is in none of the languages. Short texts vary more, so
#: each text may take ``SHORT_TEXT_BITS`` in all besides.
FOREIGN_EXCESS = 3.0
SHORT_TEXT_BITS = 100.0


@dataclass(eq=False)
class LanguageModel:
    """Contexts seen in each language. ``symbols`` maps bytes; rare ones share symbol 0.

    ``counts`` has, for each language, the contexts with their next symbol as numbers, and how often each occurred.
    ``usual`` is the mean code length of a letter byte of each language's own texts, coded as if it had not been counted.
    """

    languages: list[str]
    symbols: np.ndarray
    counts: list[tuple[np.ndarray, np.ndarray]]
    usual: np.ndarray


@held_alone
def code_lengths(model: LanguageModel) -> np.ndarray:
    """Code lengths in bits, by context and symbol (rows) and language. Each worker makes the table of its last model itself."""
    shape = (int(model.symbols.max()) + 1,) * (ORDER + 1)
    bits = np.zeros((*shape, len(model.languages)), dtype=np.float32)
    for k, seen in enumerate(model.counts):
        counts = _dense(*seen, shape)
        shorter = _probabilities(counts.sum(axis=0))
        for first, after in enumerate(counts):
            bits[first, ..., k] = -np.log2(_escaped(after, shorter))
    return bits.reshape(-1, len(model.languages))


def _dense(codes: np.ndarray, n: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    counts = np.zeros(np.prod(shape), dtype=np.int32 if n.sum() < 1 << 31 else np.int64)
    counts[codes] = n
    return counts.reshape(shape)


def _codes(data: np.ndarray, offsets: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in its text as one number; before the start all are symbol 0."""
    here = symbols[data].astype(np.int32)
    size, codes, starts = int(symbols.max()) + 1, here.copy(), offsets[:-1]
    for back in range(1, ORDER + 1):
        before = np.zeros_like(here)
        before[back:] = here[:-back]
        for place in range(back):
            at = starts + place
            before[at[at < len(before)]] = 0
        codes += before * np.int32(size**back)
    return codes


def _samples(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled documents of each language, all if there are fewer, drawn by a hash of the id."""
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled.select("lang", "text")
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)
    return labelled.where(drawn).select("lang", "text")


def fit(docs: DataFrame, per_language: int = 2000, alphabet: int = 40) -> LanguageModel:
    """Count contexts over a sample of ``docs`` (``doc_id``, ``lang``, ``text``).

    The sample is bounded by ``per_language`` expected documents. ``alphabet`` - 1 frequent bytes get their own symbol.
    What reaches the driver is bounded by ``alphabet ** 4`` counts a language.
    """
    bound_batches(docs.sparkSession)
    sample = _samples(docs, per_language)

    def bytes_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _ = text_bytes(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"byte": np.arange(256), "n": np.bincount(lower[data], minlength=256)})

    lower = np.arange(256)
    lower[65:91] += 32
    seen = sample.mapInArrow(bytes_seen, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).where("n > 0")
    frequent = [row["byte"] for row in seen.orderBy(F.desc("n"), "byte").limit(alphabet - 1).collect()]
    symbols = np.zeros(256, dtype=np.int32)
    symbols[frequent] = np.arange(1, len(frequent) + 1)
    symbols = symbols[lower]

    def contexts_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                texts = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text")
                for _, some in bounded_slices(texts):
                    codes, n = np.unique(_codes(*text_bytes(some), symbols), return_counts=True)
                    names = pa.array([lang.as_py()] * len(codes), pa.string())
                    yield pa.RecordBatch.from_pydict({"lang": names, "code": codes.astype(np.int64), "n": n})

    counted = sample.mapInArrow(contexts_seen, "lang string, code long, n long").groupBy("lang", "code")
    table = counted.agg(F.sum("n").alias("n")).toPandas()
    size, languages = int(symbols.max()) + 1, sorted(table["lang"].unique())
    counts, usual = [], np.zeros(len(languages))
    for k, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        codes, n = own["code"].to_numpy(), own["n"].to_numpy()
        counts.append((codes.astype(np.int32), n))
        own_bits = -np.log2(_probabilities(_dense(codes, n, (size,) * (ORDER + 1)), 1).ravel()[codes])
        last = codes % size
        n = n * np.isin(last, symbols[LETTERS])
        usual[k] = (n @ own_bits + n[last == 0].sum() * _rare_bits(symbols)) / max(n.sum(), 1)
    return LanguageModel(languages, symbols, counts, usual)


def _probabilities(counts: np.ndarray, uncounted: int = 0) -> np.ndarray:
    """How likely each symbol (last axis) is after each context, by way of the escapes.

    With ``uncounted`` 1, how likely each symbol seen would be if one of its occurrences had not been counted; the values of
    symbols not seen mean nothing then.
    """
    shorter = _probabilities(counts.sum(axis=0), uncounted) if counts.ndim > 1 else np.full(counts.shape, 1 / len(counts))
    return _escaped(counts, shorter, uncounted)


def _escaped(counts: np.ndarray, shorter: np.ndarray, uncounted: int = 0) -> np.ndarray:
    """How likely each symbol is after each context; those not seen there are as likely as after the ``shorter`` context."""
    total, distinct = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
    if uncounted:
        total, distinct, counts = total - 1, distinct - (counts == 1), np.maximum(counts - 1, 0)
        total = np.broadcast_to(total, counts.shape)
    escape = np.divide(distinct, total + distinct, out=np.ones_like(total, dtype=np.float64), where=total > 0)
    return np.where(counts > 0, counts / np.maximum(total + distinct, 1), escape * shorter)


def _rare_bits(symbols: np.ndarray) -> float:
    """Bits that tell which of the bytes sharing symbol 0 is meant; the same in all languages."""
    return float(np.log2(max(1, np.count_nonzero(symbols == 0))))


def language_of(model: LanguageModel, text: str = "text"):
    """A column ``struct<lang: string, score: double, excess: double>`` predicted from the whole text alone.

    ``score`` is the probability of the language if all learned ones are equally likely beforehand. ``excess`` is how many
    bits a letter byte of the text takes beyond those of the language's own texts. Texts that are null or have no letter are
    ``und`` with score 0, as are all texts if nothing was learned; their excess is null. Ties go to the first name.
    """
    shared = _session().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, excess: double>")
    def predict(texts: pa.Array) -> pa.Array:
        learned = shared.value
        table = code_lengths(learned)
        best, score, excess = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts)), np.zeros(len(texts))
        for at, some in bounded_slices(texts, 1 << 18):
            data, offsets = text_bytes(some)
            filled = np.flatnonzero(np.diff(offsets))
            if len(filled):
                bits = table[_codes(data, offsets, learned.symbols)]
                lengths = np.add.reduceat(bits, offsets[filled], axis=0, dtype=np.float64)
                best[at + filled] = lengths.argmin(axis=1)
                score[at + filled] = 1 / np.exp2(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
                letter, own = LETTERS[data], best[at + filled]
                own_bits = bits[np.arange(len(data)), np.repeat(own, np.diff(offsets)[filled])]
                own_bits = (own_bits + (learned.symbols[data] == 0) * _rare_bits(learned.symbols)) * letter
                letters = np.add.reduceat(letter, offsets[filled], dtype=np.int64)
                excess[at + filled] = np.add.reduceat(own_bits, offsets[filled]) / np.maximum(letters, 1) - learned.usual[own]
        names = pa.array(learned.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(excess)], ["lang", "score", "excess"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("excess"))
    if not model.languages:
        return unknown
    return F.when(F.col(text).rlike(r"\p{L}"), predict(F.col(text))).otherwise(unknown)


def in_some_language(model: LanguageModel, text: str = "text"):
    """Whether a text has letters and is coded about as well as texts of a learned language; if none was, letters suffice."""
    excess = language_of(model, text)["excess"]
    most = FOREIGN_EXCESS + SHORT_TEXT_BITS / F.greatest(F.octet_length(F.col(text)), F.lit(1))
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.coalesce(excess <= most, F.lit(True))


def _session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()
