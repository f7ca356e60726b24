"""Which tokens of two tokenizers cover the same bytes of a text, and how common each pair of ids is."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.marked_words import Runs, as_lists, flatten, numbered_blocks
from registrar.llm.pieces import MARK, piece_model, segment_words


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {**{chr(b): b for b in visible}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


class TokenizerPair:
    """A byte-level tokenizer A, a SentencePiece model B, the bytes of their tokens, and each A id's twin.

    ``twins[a]`` is the B id with the same bytes as A id ``a``, or -1.
    """

    def __init__(self, tokenizer: str, model: str):
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(tokenizer), piece_model(model)
        self.a.encode_special_tokens = True
        characters = byte_characters()
        names = {i: token for token, i in self.a.get_vocab().items()}
        a_bytes = [bytes(characters.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        ids = {b_bytes[i]: i for i in sorted(range(len(pieces)), key=lambda i: not self.b.is_byte(i))}
        self.twins = np.array([ids.get(b, -1) for b in a_bytes])
        self.a_bytes, self.b_bytes = a_bytes, b_bytes
        self.a_sizes, self.b_sizes = (np.array([len(b) for b in x]) for x in (a_bytes, b_bytes))

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of marked words by A and by B."""
        spaced = self.a.encode_batch_fast([" " + word for word in words], add_special_tokens=False)
        return [e.ids for e in spaced], segment_words(self.b, words)

    @staticmethod
    def joined(token_bytes: list[bytes], ids: list[list[int]]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        return [b"".join([token_bytes[i] for i in word]) for word in ids]


@lru_cache(maxsize=2)
def tokenizer_pair(tokenizer: str, model: str) -> TokenizerPair:
    """One pair for each Python process."""
    return TokenizerPair(tokenizer, model)


@dataclass
class AlignedWords:
    """Alignment of many words.  A word is ``whole`` if both tokenizers keep its bytes; others have no tokens.

    ``counts`` has columns A tokens, B tokens and groups; ``links`` are A id * ``width`` + B id.
    """

    whole: np.ndarray
    counts: np.ndarray
    groups: list[str]
    links: Runs

    @classmethod
    def joined(cls, parts: list[AlignedWords]) -> AlignedWords:
        """The words of all parts, one after another."""
        join = lambda kind, width, arrays: np.concatenate([np.zeros((0, *width), kind), *arrays])
        return cls(join(bool, (), [p.whole for p in parts]), join(np.int64, (3,), [p.counts for p in parts]),
                   [text for p in parts for text in p.groups],
                   Runs.of(join(np.int64, (), [p.links.values for p in parts]), join(np.int64, (), [p.links.counts for p in parts])))


def align_words(pair: TokenizerPair, words: list[str]) -> AlignedWords:
    """Cut every word's tokens into the smallest groups that cover the same bytes, and link all tokens of a group."""
    a, b = pair.encode(words)
    expected = [b" " + word.encode() for word in words]
    whole = np.array([x == y == z for x, y, z in zip(pair.joined(pair.a_bytes, a), expected, pair.joined(pair.b_bytes, b))], bool)
    a, b = ([ids if kept else [] for ids, kept in zip(x, whole.tolist())] for x in (a, b))
    (a, a_counts), (b, b_counts) = flatten(a), flatten(b)
    a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    a_sizes = np.diff(np.searchsorted(a_ends, cuts, side="right"), prepend=0)
    b_sizes = np.diff(np.searchsorted(b_ends, cuts, side="right"), prepend=0)
    sizes = a_sizes * b_sizes
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = np.repeat(b_sizes, sizes)
    a_first, b_first = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    links = a[np.repeat(a_first, sizes) + within // width] * len(pair.b_bytes) + b[np.repeat(b_first, sizes) + within % width]

    word_of_cut = np.searchsorted(np.cumsum(a_counts), a_first, side="right")
    n_groups = np.bincount(word_of_cut, minlength=len(words))
    a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
    texts = [f"{a_text[i]}|{b_text[j]}" if m == n == 1 else f"{','.join(a_text[i:i + m])}|{','.join(b_text[j:j + n])}"
             for i, m, j, n in zip(a_first.tolist(), a_sizes.tolist(), b_first.tolist(), b_sizes.tolist())]
    ends = np.cumsum(n_groups).tolist()
    return AlignedWords(whole, np.stack((a_counts, b_counts, n_groups), axis=1),
                        [";".join(texts[s:e]) for s, e in zip([0, *ends], ends)],
                        Runs.of(links, np.bincount(word_of_cut, sizes, len(words)).astype(np.int64)))


def align_texts(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Align the tokens of every text by a byte-level tokenizer (A) and a SentencePiece model (B).

    A sees a space and the text, as B does by itself; names of special tokens
    are plain text.  Where tokens of both end at the same byte, the text is cut
    into groups, and every A token of a group is linked with every B token of it.

    Columns, one row for each row of ``docs``: row (unique), doc_id, n_a, n_b,
    n_groups, n_links, groups (text such as ``a1,a2|b1;a3|b2,b3``), and the
    distinct links with how often each occurs: same (A ids linked to their
    twin, the B id with the same bytes) and same_times, other (A id * B's
    vocabulary size + B id) and other_times.  A null or empty text, and one
    whose bytes either tokenizer changes, has no tokens: zeros and empty text.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = tokenizer_pair(tokenizer, model), TaskContext.get().partitionId() << 32
        for block in numbered_blocks(batches):
            words = AlignedWords.joined([align_words(pair, words) for words in block.slices()])
            counts, groups, links = [], [], {"same": [], "same_times": [], "other": [], "other_times": []}
            for numbers in block.numbers:
                if not words.whole[numbers].all():
                    numbers = numbers[:0]
                found, times = np.unique(words.links.take(numbers), return_counts=True)
                a, b = np.divmod(found, len(pair.b_bytes))
                same = pair.twins[a] == b
                for name, values in zip(links, (a[same], times[same], found[~same], times[~same])):
                    links[name].append(values)
                counts.append([*words.counts[numbers].sum(axis=0), times.sum()])
                groups.append(";".join([words.groups[i] for i in numbers.tolist()]))
            n, columns = len(counts), np.array(counts, np.int64).T
            yield pa.record_batch({
                "row": pa.array(np.arange(row, row + n)), "doc_id": pa.array(block.doc_ids, pa.int64()),
                **{name: pa.array(column) for name, column in zip(("n_a", "n_b", "n_groups", "n_links"), columns)},
                "groups": pa.array(groups, pa.string()),
                **{name: as_lists(values, pa.int64() if name == "other" else pa.int32()) for name, values in links.items()}})
            row += n

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, (
        "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "same array<int>, same_times array<int>, other array<long>, other_times array<int>"))


def count_links(aligned: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Add to the written rows of ``align_texts`` how common each text's links are.

    A pair of ids counts as often as texts have it linked.  Columns: count_sum,
    the sum of the counts of all links of the text, and n_best, the links whose
    count is the highest that their A id has with any B id.  ``same`` links are
    counted in vectors as long as A's vocabulary; only ``other`` links are
    shuffled.  The links' own columns are dropped.
    """
    pair = tokenizer_pair(tokenizer, model)
    size, width = len(pair.twins), len(pair.b_bytes)

    def count_same(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(size, np.int64)
        for batch in batches:
            texts += np.bincount(batch.column("same").flatten(), minlength=size)
        found = np.flatnonzero(texts)
        yield pa.record_batch({"a": pa.array(found, pa.int32()), "texts": pa.array(texts[found])})

    same = aligned.select("same").mapInArrow(count_same, "a int, texts long").groupBy("a").agg(F.sum("texts").alias("texts"))
    links = aligned.select("row", F.inline(F.arrays_zip("other", "other_times")))
    other = links.groupBy("other").agg(F.count("*").alias("texts"))
    highest = other.groupBy(F.floor(F.col("other") / width).cast("int").alias("a")).agg(F.max("texts").alias("texts"))
    # Both have at most one row for each id of A's vocabulary.
    same_texts, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for row in same.collect():
        same_texts[row.a] = best[row.a] = row.texts
    for row in highest.collect():
        best[row.a] = max(best[row.a], row.texts)

    def score_same(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_times"))
            text = np.repeat(np.arange(len(batch)), batch.column("same").value_lengths())
            sums, hits = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums, text, times * same_texts[a])
            np.add.at(hits, text, times * (same_texts[a] == best[a]))
            yield pa.record_batch({**{c: batch.column(c) for c in kept}, "same_sum": pa.array(sums), "same_best": pa.array(hits)})

    kept = [c for c in aligned.columns if c not in ("same", "same_times", "other", "other_times")]
    scored = aligned.select(*kept, "same", "same_times").mapInArrow(
        score_same, T.StructType([aligned.schema[c] for c in kept]).add("same_sum", "long").add("same_best", "long"))
    tops = aligned.sparkSession.createDataFrame([(a, int(n)) for a, n in enumerate(best) if n], "a int, best long")
    rated = other.withColumn("a", F.floor(F.col("other") / width).cast("int")).join(F.broadcast(tops), "a")
    sums = links.join(rated, "other").groupBy("row").agg(
        F.sum(F.col("other_times") * F.col("texts")).alias("other_sum"),
        F.sum(F.when(F.col("texts") == F.col("best"), F.col("other_times")).otherwise(0)).alias("other_best"))
    total = lambda part: F.col(f"same_{part}") + F.coalesce(F.col(f"other_{part}"), F.lit(0))
    return scored.join(sums, "row", "left").select(*[c for c in kept if c != "row"], total("best").alias("n_best"), total("sum").alias("count_sum"))
