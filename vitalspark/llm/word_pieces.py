"""Encoding whole texts with a word-level vocabulary of the tokenizers library.

Such a vocabulary drops white space and lower-cases, so a text's ids are those
of its words in a row.  Each Python worker remembers the words it has encoded;
new lower-case words skip the library's text normalisation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from vitalspark.llm.words import WordMemory

def visible_bytes() -> dict[int, int]:
    """The character that stands for each byte inside a byte-level vocabulary:
    visible Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


class WordPieces:
    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.shown = visible_bytes()
        self.marks = {mark: self.plain(mark) for mark in ".,;:"}
        self.memory = WordMemory(lambda words: list(map(self.encode_word, words)), with_space=False)

    def encode_word(self, word: bytes) -> bytes:
        """The ids of a word whose A-Z are in lower case already."""
        text = word.decode()
        if text[-1] in self.marks and text[:-1].isalpha():
            return self.encode_word(word[:-1]) + self.marks[text[-1]]
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            shown = text if text.isascii() else word.decode("latin-1").translate(self.shown)
            return b"".join([piece.id.to_bytes(4, "little") for piece in self.model.tokenize(shown)])
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text; none for null."""
        # Names of special tokens are told from words by their case.
        special = {i for i, text in enumerate(texts) if text and "<|" in text}
        ids = self.memory.encode([b"" if not text or i in special else text.encode().lower()
                                  for i, text in enumerate(texts)])
        for i in special:
            ids[i] = self.plain(texts[i])
        return ids


@lru_cache(maxsize=2)
def word_pieces(definition: str) -> WordPieces:
    return WordPieces(definition)
