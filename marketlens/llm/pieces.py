"""SentencePiece ids of whole texts and back, with each distinct marked word segmented once.

SentencePiece writes every space as a mark. Where no piece of the model holds a mark after another character, as in models
trained with words kept apart, nothing is merged across the start of a mark or run of marks. Texts are cut there into marked
words. Each task keeps a table of the distinct ones it has met with their ids, and joins the ids of a text by position.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .wordgrams import bounded_slices

MARK = "▁"

#: The first space of a run after another character starts a marked word.
WORD_START = re.compile(r"(?<=[^ ]) ")

#: Characters and ids held in a worker's table of words before it starts afresh.
TABLE_SIZE = 4_000_000


class MarkedWords:
    """A SentencePiece model with a table of the marked words already segmented."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.vocab_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("pieces of this model go on after a space, so words can't be encoded on their own")
        self.forget()

    def forget(self) -> None:
        # A mark with nothing after it, at the end of a text. On its own the library would drop it.
        self.ids, self.size = {"": array("i", [self.processor.piece_to_id(MARK)]).tobytes()}, 0

    def words(self, text: str) -> list[str]:
        """The marked words of a text, each without its first mark, which the library adds when it encodes one."""
        if MARK in text:
            text = text.replace(MARK, " ")
        if not text:
            return []
        return WORD_START.split(text) if text[0] == " " or "  " in text else text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit integers; null encodes as empty."""
        if self.size > TABLE_SIZE:
            self.forget()
        words = [self.words(text or "") for text in texts]
        new = list(set().union(*words).difference(self.ids))
        for word, ids in zip(new, self.processor.encode(new, num_threads=1)):
            self.ids[word] = array("i", ids).tobytes()
            self.size += len(word) + len(ids)
        return [b"".join(map(self.ids.__getitem__, own)) for own in words]


@lru_cache(maxsize=2)
def marked_words(model: bytes) -> MarkedWords:
    """The worker's table, kept from task to task."""
    return MarkedWords(model)


def _with_column(rows: DataFrame, field: T.StructField) -> T.StructType:
    return T.StructType([f for f in rows.schema.fields if f.name.lower() != field.name.lower()] + [field])


def _appended(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [k for k, other in enumerate(batch.schema.names) if other.lower() != name.lower()]
    return pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), values], [*(batch.schema.names[k] for k in kept), name])


def with_piece_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with the ids of their whole ``text`` in ``ids``, as the library gives them without begin or end ids.

    ``model`` is the content of a SentencePiece model file. Null and empty texts have no ids. All other columns stay, repeated
    rows too; one named ``ids`` is replaced.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = marked_words(model)
        for batch in batches:
            for start, texts in bounded_slices(batch.column("text"), 4 << 20):
                ids = table.encode(texts.to_pylist())
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield _appended(batch.slice(start, len(texts)), "ids", lists)

    return docs.mapInArrow(encoded, _with_column(docs, T.StructField("ids", T.ArrayType(T.IntegerType()))))


def with_decoded_text(rows: DataFrame, model: bytes) -> DataFrame:
    """``rows`` with the text that the library decodes from their ``ids`` in ``decoded``; null ids decode as empty."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = marked_words(model).processor
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [processor.decode(ids or []) for ids in part.column("ids").to_pylist()]
                yield _appended(part, "decoded", pa.array([text or "" for text in texts], pa.string()))

    return rows.mapInArrow(decoded, _with_column(rows, T.StructField("decoded", T.StringType())))


def model_file(path: str) -> bytes:
    """A SentencePiece model, read once where the job starts and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()
