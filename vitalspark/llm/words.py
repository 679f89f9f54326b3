"""Words of whole texts as 64-bit numbers, computed for many texts at once.

White space is ASCII white space throughout.  A word's number depends on its
bytes alone, so it is the same on every machine.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)

SPACE = np.zeros(256, dtype=bool)
SPACE[list(b" \t\n\x0b\x0c\r")] = True
WORD_END = re.compile(rb"(?<=[^ \t\n\x0b\x0c\r])[ \t\n\x0b\x0c\r]")

# Bytes of text that are cut at once; they stay in the processor's cache.
CUT_BYTES = 1 << 18
# The number of a word of at most this many bytes is the sum of its bytes'
# numbers, each times a power; longer words are hashed one by one.
SHORT_WORD = 48
BYTE_NUMBERS = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], dtype=np.uint64)
POWERS = np.cumprod(np.full(4 * CUT_BYTES, MIX))
INVERSE_POWERS = np.cumprod(np.full(4 * CUT_BYTES, np.uint64(pow(int(MIX), -1, 1 << 64))))


class Cut(NamedTuple):
    """The words of some texts: where they lie in ``data``, their numbers, and
    how many each text has."""
    data: bytes
    begins: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


def cut(texts: list[bytes], with_space: bool) -> Cut:
    """Words, or with ``with_space`` words with the white space before them
    (and what white space ends a text), of texts in a row."""
    data = b"".join(texts)
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.cumsum([0, *map(len, texts)])
    if not len(codes):
        none = np.zeros(0, dtype=np.int64)
        return Cut(data, none, none, none.astype(np.uint64), np.zeros(len(texts), dtype=np.int64))
    filled = edges[:-1][np.diff(edges) > 0]
    space = SPACE[codes]
    opens = np.empty(len(codes), dtype=bool)
    if with_space:
        opens[1:] = space[1:] & ~space[:-1]
        opens[filled] = True
        begins = np.flatnonzero(opens)
        ends = np.append(begins[1:], len(codes))
    else:
        opens[1:] = space[:-1]
        opens[filled] = True
        closes = np.empty(len(codes), dtype=bool)
        closes[:-1] = space[1:]
        closes[np.append(filled[1:], len(codes)) - 1] = True
        begins, ends = np.flatnonzero(opens & ~space), np.flatnonzero(closes & ~space) + 1
    powers, inverse = POWERS, INVERSE_POWERS
    if len(codes) > len(powers):  # a single word longer than a cut
        powers = np.cumprod(np.full(len(codes), MIX))
        inverse = np.cumprod(np.full(len(codes), INVERSE_POWERS[0]))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(BYTE_NUMBERS[codes] * powers[:len(codes)], out=sums[1:])
    numbers = (sums[ends] - sums[begins]) * inverse[begins]
    # Sums of powers modulo 2 ** 64 can be equal for long words that differ.
    for i in np.flatnonzero(ends - begins > SHORT_WORD).tolist():
        numbers[i] = xxhash.xxh3_64_intdigest(data[begins[i]:ends[i]])
    return Cut(data, begins, ends, numbers, np.diff(np.searchsorted(begins, edges)))


def in_cuts(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in groups of about CUT_BYTES, with their places in the list.  Long
    texts come in parts, each of which ends after a word."""
    places, group, size = [], [], 0
    for place, text in enumerate(texts):
        at = 0
        while at == 0 or at < len(text):
            stop = len(text)
            if stop - at > 2 * CUT_BYTES and (match := WORD_END.search(text, at + CUT_BYTES)):
                stop = match.start()
            places.append(place)
            group.append(text[at:stop])
            size += stop - at
            at = max(stop, 1)
            if size >= CUT_BYTES:
                yield places, group
                places, group, size = [], [], 0
    if group:
        yield places, group


def word_numbers(texts: list[bytes]) -> list[np.ndarray]:
    """The numbers of each text's words, in order."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for places, group in in_cuts(texts):
        words = cut(group, with_space=False)
        for place, numbers in zip(places, np.split(words.numbers, np.cumsum(words.counts)[:-1])):
            found[place].append(numbers)
    return [parts[0] if len(parts) == 1 else np.concatenate(parts) for parts in found]


def run_numbers(numbers: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``size`` consecutive words."""
    count = max(0, len(numbers) - size + 1)
    runs = numbers[:count].copy()
    for i in range(1, size):
        runs ^= runs >> SHIFT
        runs *= MIX
        runs += numbers[i:i + count]
    runs ^= runs >> SHIFT
    return runs * MIX


# Words, and ids of words, that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_IDS = 8_000_000


class WordMemory:
    """Remembers the token ids of words in flat arrays: a hash table from word
    numbers to places in a list of ids."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], with_space: bool) -> None:
        """``encode`` gives the ids of words as 32-bit little-endian integers."""
        self.encode_words, self.with_space = encode, with_space
        self.clear()

    def clear(self) -> None:
        self.numbers, self.starts, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.resize(16)

    def resize(self, bits: int) -> None:
        self.bits, self.mask = bits, (1 << bits) - 1
        self.keys, self.entries = np.zeros(1 << bits, dtype=np.uint64), np.zeros(1 << bits, dtype=np.int64)
        self.place(self.numbers, np.arange(len(self.numbers)))

    def home(self, numbers: np.ndarray) -> np.ndarray:
        return ((numbers * MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The entry of each word, -1 for unknown ones."""
        at = self.home(numbers)
        keys = self.keys[at]
        found = np.where(keys == numbers, self.entries[at], -1)
        left = np.flatnonzero((keys != numbers) & (keys != 0))
        while len(left):
            at[left] = (at[left] + 1) & self.mask
            keys = self.keys[at[left]]
            hit = keys == numbers[left]
            found[left[hit]] = self.entries[at[left[hit]]]
            left = left[~hit & (keys != 0)]
        return found

    def place(self, numbers: np.ndarray, entries: np.ndarray) -> None:
        at, left = self.home(numbers), np.arange(len(numbers))
        while len(left):
            free = left[self.keys[at[left]] == 0]
            self.keys[at[free]] = numbers[free]
            done = self.keys[at[left]] == numbers[left]
            self.entries[at[left[done]]] = entries[left[done]]
            left = left[~done]
            at[left] = (at[left] + 1) & self.mask

    def learn(self, words: dict[int, bytes]) -> None:
        """Enter new words, given with their numbers."""
        found = self.encode_words(list(words.values()))
        numbers = np.fromiter(words, dtype=np.uint64, count=len(words))
        entries = np.arange(len(self.numbers), len(self.numbers) + len(words))
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), dtype="<u4")])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.numbers = np.concatenate([self.numbers, numbers])
        if 2 * len(self.numbers) > len(self.keys):
            self.resize((2 * len(self.numbers)).bit_length())
        else:
            self.place(numbers, entries)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text: those of its words in a row."""
        if len(self.numbers) > REMEMBERED_WORDS or len(self.ids) > REMEMBERED_IDS:
            self.clear()
        cuts, new = [], {}
        for places, group in in_cuts(texts):
            words = cut(group, self.with_space)
            numbers = np.where(words.numbers == 0, MIX, words.numbers)
            cuts.append((places, numbers, words.counts))
            unknown = np.flatnonzero(self.find(numbers) < 0)
            for number, a, b in zip(numbers[unknown].tolist(), words.begins[unknown].tolist(),
                                    words.ends[unknown].tolist()):
                if number not in new:
                    new[number] = words.data[a:b]
        if new:
            self.learn(new)
        results: list[list[bytes]] = [[] for _ in texts]
        for places, numbers, counts in cuts:
            entries = self.find(numbers)
            starts = self.starts[entries]
            lengths = self.starts[entries + 1] - starts
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
            edges = (4 * ends[np.concatenate([[0], np.cumsum(counts)])]).tolist()
            for place, a, b in zip(places, edges, edges[1:]):
                results[place].append(ids[a:b])
        return [parts[0] if len(parts) == 1 else b"".join(parts) for parts in results]
