"""Exact token ids of whole texts with a tokenizer file, remembering the ids of words already seen."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa

from .storage import held_alone

#: A single space between two visible characters. Tokenizers that split words at white space never merge across it,
#: so the texts on both sides encode on their own, the right one with its space.
WORD_BREAK = re.compile(r" (?<=\S )(?=\S)")

#: A single line break between two visible characters. It belongs to the text on its right.
LINE_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")

#: Words remembered by each Python worker before it starts afresh; about 200 bytes each.
REMEMBERED_WORDS = 250_000


#: A word of Latin letters, and the ASCII marks that close it. Without U+0130, whose lower case has two characters, and
#: without the apostrophe, which may belong to the letters after it.
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")

#: Byte-level vocabularies write each byte as one character: printable Latin-1 as itself, the rest from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SYMBOLS = {byte: 0x100 + k for k, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}


def _only_lowers(normalizer) -> bool:
    """Whether all that the normalizer does to a word of composed Latin letters is to put it in lower case."""
    steps = json.loads(normalizer.__getstate__()) if normalizer else {}
    steps = steps.get("normalizers", [steps])
    others = [step for step in steps if step.get("type") not in ("NFC", "Lowercase")]
    return {"type": "Lowercase"} in steps and all(
        step.get("type") == "Replace" and step["pattern"] == {"Regex": r"\s+"} for step in others)


class WordIds(dict):
    """Ids of words that follow a space, worked out when first asked for. Words that follow a line break start with it."""

    def __init__(self, tokenizer):
        self.tokenizer, self.model, self.normalizer = tokenizer, tokenizer.model, tokenizer.normalizer
        self.only_lowers = _only_lowers(self.normalizer)
        self.marks: dict[str, bytes] = {"": b""}
        split = tokenizer.pre_tokenizer.pre_tokenize_str(" ab,") if tokenizer.pre_tokenizer else []
        #: Whether letters are split from marks; then a word of letters goes straight to the vocabulary's merges.
        self.letters_apart = [piece[-2:] for piece, _ in split] == ["ab", ","]
        self.lead = split[0][0][:-2] if self.letters_apart else ""
        lines = tokenizer.pre_tokenizer.pre_tokenize_str("a,\nab,") if self.letters_apart else []
        #: Whether marks, line breaks and letters are split from each other; then lines encode on their own.
        self.lines_apart = [piece for piece, _ in lines[-2:]] == ["ab", ","] and all(end <= 2 or start >= 2 for _, (start, end) in lines)
        self.line_break = self.encoded("\n")

    def encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        after_line = word[0] == "\n"
        parts = LATIN_WORD.fullmatch(word, after_line) if self.letters_apart else None
        if not parts:
            ids = self.encoded(word if after_line else " " + word)
        elif marks := parts[2]:
            if marks not in self.marks:
                self.marks[marks] = self.encoded(marks)
            ids = self[word[: -len(marks)]] + self.marks[marks]
        elif after_line and not self.lead:
            ids = self.line_break + self[parts[1]]
        else:
            if self.only_lowers:
                form = parts[1].lower()
            else:
                form = self.normalizer.normalize_str(parts[1]) if self.normalizer else parts[1]
            if self.only_lowers and form != word and not after_line:
                ids = self[form]
            elif form.isalpha():
                symbols = form if form.isascii() else form.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                tokens = self.model.tokenize(symbols if after_line else self.lead + symbols)
                ids = array("I", [token.id for token in tokens]).tobytes()
                ids = self.line_break + ids if after_line else ids
            else:
                ids = self.encoded(word if after_line else " " + word)
        self[word] = ids
        return ids


class WordTokenizer:
    """Encodes texts word by word. Its ids equal those of encoding the whole text at once.

    A text that holds one of the tokenizer's added tokens, such as an end marker, is encoded as a whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)", re.IGNORECASE)
        self.after_space = WordIds(self.tokenizer)

    def words(self, text: str) -> list[str]:
        """The parts of ``text`` that encode on their own: its start, then words that follow a space or line break."""
        if self.added.search(text):
            return [text]
        if not self.after_space.lines_apart:
            return WORD_BREAK.split(text)
        if " ".join(text.split()) == text.replace("\n", " "):  # each white space stands alone, so plain splitting will do
            return text.replace("\n", " \n").split(" ")
        first, *lines = LINE_BREAK.split(text)
        words = WORD_BREAK.split(first)
        for line in lines:
            words += WORD_BREAK.split("\n" + line)
        return words

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers; null encodes as empty."""
        known = self.after_space
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        pieces = [self.words(text or "") for text in texts]
        firsts = [known.encoded(words.pop(0)) for words in pieces]
        return [first + b"".join(map(known.__getitem__, words)) for first, words in zip(firsts, pieces)]


@held_alone
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task."""
    return WordTokenizer(definition)


def encoded_batches(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, most_characters: int = 1 << 19
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Document ids and their token ids, each document closed by ``end_id``, for half a megabyte of text at a time."""
    encoder, end = word_tokenizer(definition), array("I", [end_id]).tobytes()
    for batch in batches:
        texts = batch.column("text").to_pylist()
        start = size = 0
        for at, text in enumerate(texts):
            size += len(text or "")
            if size >= most_characters or at + 1 == len(texts):
                encoded = [ids + end for ids in encoder.encode(texts[start : at + 1])]
                yield batch.column("doc_id").slice(start, at + 1 - start), encoded
                start, size = at + 1, 0


def tokenizer_definition(path: str) -> str:
    """The tokenizer's JSON file, read once where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
