"""Weighted word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SHINGLE_WORDS = 5
#: Texts are hashed together up to this many bytes; a longer text stands alone.
BLOCK_BYTES = 1 << 20

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
#: Letters and digits of ASCII and all bytes of other characters.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of several texts: those of text i are from ``starts[i]`` to ``starts[i + 1]``, sorted."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray


def hash_words(data: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word, from one running sum over the bytes."""
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data), FACTOR, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)))
    back = np.cumprod(np.full(len(data) + 1, INVERSE, np.uint64))
    return starts, mix((sums[ends] - sums[starts]) * back[starts])


def shingle(texts: Sequence[str]) -> Shingles:
    """The distinct five-word shingles of each text with their counts.

    Case and punctuation do not count.  A text of one to four words is one
    shingle; one without words has none.
    """
    encoded = [text.lower().encode() for text in texts]
    starts, words = hash_words(np.frombuffer(b" ".join(encoded), np.uint8))
    ends = np.cumsum([len(e) + 1 for e in encoded])
    text = np.searchsorted(ends, starts, side="right")
    padded = np.concatenate((text, np.full(SHINGLE_WORDS, -1)))
    more = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    hashes = words.copy()
    for k in range(1, SHINGLE_WORDS):
        same = padded[k: len(text) + k] == text
        hashes = hashes * FACTOR + np.where(same, more[k: len(text) + k], np.uint64(0))
    first = np.concatenate(([True], text[1:] != text[:-1])) if len(text) else np.zeros(0, bool)
    whole = (padded[SHINGLE_WORDS - 1: len(text) + SHINGLE_WORDS - 1] == text) | first
    hashes, text = mix(hashes[whole]), text[whole]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))) if len(text) else np.zeros(0, int)
    counts = np.diff(np.concatenate((new, [len(text)])))
    return Shingles(hashes[new], counts, np.searchsorted(text[new], np.arange(len(texts) + 1)))


def blocks(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are hashed together."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)
