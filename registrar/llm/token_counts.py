"""Greedy word-piece lengths by one pass of a longest-match automaton."""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from registrar.llm.tokens import WordMemo


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a rank file: one in base64 on each line, before its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """Counts the pieces into which greedy longest match cuts a word, without cutting it.

    The pieces form a trie.  ``popped[node]`` is the number of pieces that are
    complete once no further byte fits at a node, and ``fallback[node]`` the
    node of what is left after them; both are computed once.  Every byte of a
    word then moves the automaton forward once, so the time is linear in the
    word's length.  Every byte that occurs must be a piece of its own.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.child: dict[int, int] = {}  # node * 256 + byte -> node
        complete, edges, nodes = set(), [], 1
        for piece in pieces:
            node = 0
            for byte in piece:
                if (to := self.child.get(node << 8 | byte)) is None:
                    to = self.child[node << 8 | byte] = nodes
                    edges.append((node, byte))
                    nodes += 1
                node = to
            complete.add(node)
        self.fallback, self.popped = [-1] * nodes, [0] * nodes
        below: list[list[int]] = [[] for _ in range(nodes)]
        for node, (parent, _) in enumerate(edges, 1):
            below[parent].append(node)
        waiting = deque(below[0])
        while waiting:
            node = waiting.popleft()
            waiting.extend(below[node])
            parent, byte = edges[node - 1]
            if node in complete:
                self.fallback[node], self.popped[node] = 0, 1
                continue
            rest, count = self.fallback[parent], self.popped[parent]
            while rest >= 0 and (rest << 8 | byte) not in self.child:
                count, rest = count + self.popped[rest], self.fallback[rest]
            if rest >= 0:
                self.fallback[node], self.popped[node] = self.child[rest << 8 | byte], count

    def count(self, word: bytes) -> int:
        node = total = 0
        child, fallback, popped = self.child, self.fallback, self.popped
        for byte in word:
            while (to := child.get(node << 8 | byte)) is None:
                if fallback[node] < 0:
                    raise ValueError(f"no piece covers byte {byte}")
                total, node = total + popped[node], fallback[node]
            node = to
        while node:
            total, node = total + popped[node], fallback[node]
        return total


@lru_cache(maxsize=2)
def word_lengths(path: str) -> tuple[PieceCounter, WordMemo]:
    """The automaton of a vocabulary and the counts of words after a space, once for each Python process."""
    counter = PieceCounter(read_pieces(path))
    return counter, WordMemo(lambda word: counter.count(b" " + word.encode()))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The number of words and of greedy word pieces of every document: (doc_id, n_words, n_tokens).

    A word is what stands between two spaces, with the space before it.  Null
    and empty texts have no words.  Repeated rows are counted each.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, spaced = word_lengths(vocabulary)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                first, *rest = (text.as_py() or "").split(" ")
                words.append(len(rest) + bool(first))
                tokens.append(counter.count(first.encode()) + sum(map(spaced.__getitem__, rest)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(words, pa.int64()),
                                   "n_tokens": pa.array(tokens, pa.int64())})

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
