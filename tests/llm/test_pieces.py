"""SentencePiece ids word by word against the library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from marketlens.llm import pieces, queries

ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  ", "  a  b   c ", "a\nb", "\n", "\t x", "a▁b", "▁", "▁ ▁a", "<s> a </s>", "<unk>", "<0x41>",
    "a b", "　", "é", "é", "🎬 film", "\x00", "ends. Here", "漢字 かな", "x" * 3000, "one two " * 40_000,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    chosen = random.Random(3)
    return ODD_TEXTS + ["".join(chosen.choices("ab e▁\n.é🎬", k=chosen.randrange(40))) for _ in range(3000)]


def test_documents_encode_and_decode_as_the_library_does(spark, scratch, library, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.piece_round_trip(spark, scratch).collect()}
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        decoded = library.decode(ids) if ids else ""
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in (",".join(map(str, ids)), decoded)]
        assert got[doc_id] == (len(ids), *digests), repr(text)[:80]


def test_words_are_forgotten_and_columns_kept(spark, library, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_SIZE", 10)
    table = pieces.MarkedWords(library.serialized_model_proto())
    for text in ["some words here", "and some more", "some words here"]:
        assert table.encode([text]) == [b"".join(i.to_bytes(4, "little") for i in library.encode(text))]
    docs = spark.createDataFrame([("a b", "old", 7)] * 2, "text string, IDS string, n int")
    rows = pieces.with_piece_ids(docs, library.serialized_model_proto())
    assert rows.columns == ["text", "n", "ids"]
    assert [tuple(r) for r in rows.collect()] == [("a b", 7, library.encode("a b"))] * 2
    assert pieces.with_piece_ids(docs.limit(0), library.serialized_model_proto()).collect() == []
