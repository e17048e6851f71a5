"""Licences of files, found by comparing their texts with templates and passed on from directories to the files below.

Every template is held against the passages of a text that have as many words as it has. Of neighbouring passages the one
that shares most weight with the template counts, and the cosine of their TF-IDF vectors tells how alike they are. Files
without a notice of their own take the licence of the nearest directory above them that holds a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .license_texts import TEMPLATES
from .storage import stored
from .wordgrams import ALPHANUMERIC, Words, bounded_slices, words_of

#: Names of files that state the licence of their directory.
LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying"

_NOTICES = "array<struct<license: string, score: double>>"
_ARROW_NOTICES = pa.list_(pa.struct([("license", pa.string()), ("score", pa.float64())]))

#: Shares of weight are summed as integers, so a passage weighs the same wherever it stands in a batch.
_UNIT = 1 << 20


@dataclass
class Templates:
    """TF-IDF vectors over ``vocabulary`` (ascending word hashes); the last column stands for all other words."""

    licenses: list[str]
    lengths: np.ndarray
    vocabulary: np.ndarray
    rarity: np.ndarray
    vectors: np.ndarray


def weighted(templates: Sequence[tuple[str, str]]) -> Templates:
    """Weigh the words of ``(license, text)`` templates by how few of the templates have them."""
    words = words_of(pa.array([text for _, text in templates]), ALPHANUMERIC)
    lengths = np.diff(words.first)
    vocabulary, codes = np.unique(words.hashes, return_inverse=True)
    counts = np.zeros((len(templates), len(vocabulary) + 1))
    np.add.at(counts, (np.repeat(np.arange(len(templates)), lengths), codes), 1)
    rarity = 1 + np.log((1 + len(templates)) / (1 + (counts > 0).sum(axis=0)))
    return Templates([license for license, _ in templates], lengths, vocabulary, rarity, counts * rarity)


def _cosine(codes: np.ndarray, hashes: np.ndarray, templates: Templates, template: int) -> float:
    _, first, times = np.unique(hashes, return_index=True, return_counts=True)
    passage, vector = times * templates.rarity[codes[first]], templates.vectors[template]
    return float(passage @ vector[codes[first]] / np.sqrt((passage @ passage) * (vector @ vector)))


def _passages(words: Words, templates: Templates, least: float) -> Iterator[tuple[int, float, int, int, str]]:
    """``document, score, start, end, license`` of every passage that is like a template."""
    vocabulary = templates.vocabulary
    codes = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    codes = np.where(vocabulary[codes] == words.hashes, codes, len(vocabulary))
    document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    text_end = words.first[1:][document]
    sums = np.zeros(len(codes) + 1, dtype=np.int64)
    for template, (license, length) in enumerate(zip(templates.licenses, templates.lengths)):
        vector = templates.vectors[template]
        np.cumsum(np.rint(vector * templates.rarity * _UNIT).astype(np.int64)[codes], out=sums[1:])
        ends = np.minimum(np.arange(len(codes)) + length, text_end)
        shared = sums[ends] - sums[:-1]
        hopeful = np.flatnonzero(shared >= least**2 * (vector @ vector) * _UNIT)
        breaks = np.flatnonzero((np.diff(hopeful) > 1) | (np.diff(document[hopeful]) > 0)) + 1
        for run in np.split(hopeful, breaks) if len(hopeful) else []:
            start = run[np.argmax(shared[run])]
            end = ends[start]
            score = _cosine(codes[start:end], words.hashes[start:end], templates, template)
            if score >= least:
                yield int(document[start]), round(score, 6), int(start), int(end), license


def _notices(words: Words, templates: Templates, least: float) -> list[list[dict]]:
    """Licences of each document, most alike first. Where passages overlap, the most alike counts, then the longest."""
    kept = [{} for _ in words.first[1:]]
    taken = [[] for _ in kept]
    for document, score, start, end, license in sorted(
        _passages(words, templates, least), key=lambda one: (-one[1], one[2] - one[3], one[4], one[2])
    ):
        if all(end <= other_start or start >= other_end for other_start, other_end in taken[document]):
            taken[document].append((start, end))
            kept[document].setdefault(license, score)
    return [[{"license": license, "score": score} for license, score in found.items()] for found in kept]


def with_notices(files: DataFrame, templates: Sequence[tuple[str, str]], least: float) -> DataFrame:
    """``doc_id, path, notices`` of every row: the licences that its whole text states, with their cosines."""
    weights = weighted(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in bounded_slices(batch.column("text")):
                notices = pa.array(_notices(words_of(texts, ALPHANUMERIC), weights, least), _ARROW_NOTICES)
                same = [batch.column(name).slice(first, len(texts)) for name in ("doc_id", "path")]
                yield pa.RecordBatch.from_arrays([*same, notices], ["doc_id", "path", "notices"])

    rows = files.select(F.col("doc_id").cast("long"), F.col("path").cast("string"), "text")
    return rows.mapInArrow(scan, f"doc_id long, path string, notices {_NOTICES}")


def directory_licenses(files: DataFrame) -> DataFrame:
    """``directory, inherited`` for the directories of ``files`` that have a licensed directory above them, or are one.

    Each directory is joined with all that lie above it, and the nearest one counts. Of several licence files in one
    directory the notice most like its template counts, then the first licence by name.
    """
    stated = files.where(F.col("name").rlike(LICENSE_FILE) & (F.size("notices") > 0))
    best = F.min(F.struct((-F.col("notices")[0]["score"]).alias("rank"), F.col("notices")[0]["license"].alias("license")))
    licensed = stated.groupBy(F.col("directory").alias("above")).agg(best["license"].alias("license"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    directories = files.where("directory is not null").select("directory").distinct()
    return (
        directories.select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "license")).alias("inherited"))
    )


def file_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.8
) -> DataFrame:
    """The licence of every file: ``doc_id, path, license, score, inherited_from, notices``.

    ``files`` has ``doc_id``, ``path`` (parts separated by ``/``) and ``text``; other columns are ignored. ``notices``
    lists the licences that the text itself states, with a cosine of at least ``least``; ``license`` and ``score`` are
    the first of them. A file without any takes the licence of the nearest directory above, named by
    ``inherited_from`` (empty for the root), and has no score. A null or empty text states nothing; a file without a path
    inherits nothing. Repeated rows each get their result.
    """
    place = F.regexp_extract("path", r"(?s)^(?:(.*)/)?([^/]*)$", 1), F.regexp_extract("path", r"([^/]*)$", 1)
    found = stored(with_notices(files, templates, least), "notices").select(
        "*", place[0].alias("directory"), place[1].alias("name")
    )
    rows = found.join(directory_licenses(found), "directory", "left")
    own = F.size("notices") > 0
    return rows.select(
        "doc_id",
        "path",
        F.when(own, F.col("notices")[0]["license"]).otherwise(F.col("inherited.license")).alias("license"),
        F.when(own, F.col("notices")[0]["score"]).alias("score"),
        F.when(~own, F.col("inherited.above")).alias("inherited_from"),
        "notices",
    )
