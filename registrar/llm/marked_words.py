"""Texts as marked words: each word with the white space before it.

A tokenizer that puts a space before a text and never joins characters across
the start of a space that follows a visible character gives a text the ids of
its marked words, one after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many characters; a longer text stands alone.
BLOCK_CHARS = 1 << 22
#: Words are handed to a tokenizer in slices of this many.
SLICE_WORDS = 10_000

_START = re.compile(r"(?<=\S) ")
_MORE_SPACE = re.compile(r" \s")


def marked_words(text: str | None) -> list[str]:
    """The marked words of a space and ``text``, each without its first space; none for an empty or null text."""
    if not text:
        return []
    alone = text[0] != " " != text[-1] and not _MORE_SPACE.search(text)
    return text.split(" ") if alone else _START.split(text)


class Numbering(dict):
    """Gives each new word the next number."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


@dataclass
class Block:
    """Some texts: the rows' ids, the numbers of each text's words in order, and the distinct words by number."""

    doc_ids: list[int | None]
    numbers: list[np.ndarray]
    words: list[str]

    def slices(self) -> Iterator[list[str]]:
        """The distinct words in short lists."""
        return (self.words[at: at + SLICE_WORDS] for at in range(0, len(self.words), SLICE_WORDS))


def numbered_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Blocks of the rows' texts (columns doc_id and text), in which every distinct word has one number."""
    ids, numbers, numbering, size = [], [], Numbering(), 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py()
            words = marked_words(text)
            ids.append(doc_id)
            numbers.append(np.fromiter(map(numbering.__getitem__, words), np.int32, len(words)))
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield Block(ids, numbers, list(numbering))
                ids, numbers, numbering, size = [], [], Numbering(), 0
    if ids:
        yield Block(ids, numbers, list(numbering))


def flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All values of the lists, one after another, and the length of each list."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((value for values in lists for value in values), np.int64, int(counts.sum())), counts


def as_lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list for each array."""
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *values]), kind))


@dataclass
class Runs:
    """Values of many words: those of word i are ``values[starts[i]:starts[i] + counts[i]]``."""

    values: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray) -> Runs:
        return cls(values, np.cumsum(counts) - counts, counts)

    @classmethod
    def of_lists(cls, slices: Iterable[list[list[int]]]) -> Runs:
        """The runs in several lists of lists, of which only one is held at a time."""
        flat = [flatten(lists) for lists in slices]
        return cls.of(*(np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*flat))) if flat else cls.of(*flatten([]))

    def take(self, words: np.ndarray) -> np.ndarray:
        """The values of the given words, one after another."""
        counts = self.counts[words]
        ends = np.cumsum(counts)
        return self.values[np.repeat(self.starts[words] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]
