"""Pack documents into training sequences by cutting-stock patterns."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.numbering import number_within
from registrar.llm.tokens import text_encoder
from registrar.session import materialize

#: Lengths are rounded up to this many classes for the linear program.
CLASSES = 128
#: Pieces that are packed together when sequences follow an order.
STRETCH = 1 << 14


def cut_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, order: str | None = None) -> DataFrame:
    """Cut every document's ids into pieces of ``length``, the last one shorter.

    Columns: doc_id, start, length, ids_crc32 (of the piece's ids as
    little-endian unsigned 32-bit integers), doc_tokens, and place, the value of
    column ``order``, if one is given.  Each document ends with ``end_id``; a null text is an empty one.
    """
    placed = ["place"] if order else []
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *placed]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text, *place in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                            *(batch.column(c).to_pylist() for c in placed)):
                ids = encoder.encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at: at + 4 * length]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, *place))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(names), names)

    rows = docs.select(F.col("doc_id").cast("long"), "text", *[F.col(order).cast("long").alias(name) for name in placed])
    return rows.mapInArrow(cut, ", ".join(f"{name} long" for name in names))


def best_pattern(values: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1 .. n whose sum is at most n, by dynamic programming."""
    n = len(values)
    best, last = np.zeros(n + 1), np.zeros(n + 1, dtype=int)
    for room in range(1, n + 1):
        gains = values[:room] + best[room - 1:: -1][:room]
        take = int(np.argmax(gains))
        best[room], last[room] = max((gains[take], take + 1), (best[room - 1], 0))
    pattern, room = np.zeros(n), n
    while room > 0:
        size = last[room]
        if size:
            pattern[size - 1] += 1
        room -= size or 1
    return best[n], pattern


def cutting_patterns(demand: np.ndarray, gap: float = 2e-3, smoothing: float = 0.9) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that ``demand[c - 1]`` pieces of each class c are covered exactly.

    Column generation: the linear program over the patterns found so far gives
    each class a price, and the best pattern at these prices enters the basis,
    until the program is within ``gap`` of its lower bound.  Patterns are
    sought at prices near those of the best bound so far, which takes fewer
    rounds.  Whole parts of the solution are taken as they are; the few pieces
    that remain, fewer than the patterns have in all, are put largest first
    into sequences of their own.
    """
    n = len(demand)
    basis = np.diag([float(n // c) for c in range(1, n + 1)])
    inverse = np.diag(1 / np.diag(basis))
    used, bound, centre = inverse @ demand, 0.0, inverse.sum(axis=0)
    while used.sum() > bound * (1 + gap):
        prices = inverse.sum(axis=0)
        for tried in (smoothing * centre + (1 - smoothing) * prices, prices):
            value, pattern = best_pattern(tried)
            if demand @ tried / value > bound:
                bound, centre = demand @ tried / value, tried / value
            if prices @ pattern > 1 + 1e-7:
                break
        else:
            break
        change = inverse @ pattern
        ratios = np.divide(used, change, out=np.full(n, np.inf), where=change > 1e-9)
        leaves = int(np.argmin(ratios))
        used = np.maximum(used - ratios[leaves] * change, 0)
        used[leaves] = ratios[leaves]
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        basis[:, leaves] = pattern
    rest, plan = demand.astype(int).copy(), []
    for pattern, times in zip(basis.T.astype(int), np.floor(used + 1e-6).astype(int)):
        held = pattern > 0
        times = min(times, int((rest[held] // pattern[held]).min())) if held.any() else 0
        if times > 0:
            rest -= times * pattern
            plan.append((pattern, times))
    while rest.any():
        pattern, room = np.zeros(n, dtype=int), n
        while (fits := np.flatnonzero(rest[:room])).size:
            size = int(fits[-1]) + 1
            count = min(rest[size - 1], room // size)
            pattern[size - 1] += count
            rest[size - 1] -= count
            room -= count * size
        plan.append((pattern, 1))
    return plan


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add sequence_id and offset to the pieces of ``cut_documents``.

    The histogram of lengths, at most ``CLASSES`` counts, gives the patterns.
    The pieces of each class are numbered, and the patterns' shares of a class
    are ranges of these numbers, so each piece finds its sequence by itself.
    A sequence's pieces follow each other without gaps; what it lacks to
    ``length`` is padding.
    """
    unit = -(-length // CLASSES)
    ranked = number_within(pieces.withColumn("class", F.ceil(F.col("length") / unit).cast("int")),
                           ["class"], ["length", "doc_id", "start"], "rank")
    demand = np.zeros(-(-length // unit))
    for row in pieces.groupBy(F.ceil(F.col("length") / unit).cast("int").alias("class")).count().collect():
        demand[row["class"] - 1] = row["count"]
    ranges, taken, sequences = [], Counter(), 0
    for pattern, times in cutting_patterns(demand):
        times = int(times)
        for size in (np.flatnonzero(pattern) + 1).tolist():
            each = int(pattern[size - 1])
            ranges.append((size, taken[size], taken[size] + each * times, each, sequences))
            taken[size] += each * times
        sequences += times
    plan = pieces.sparkSession.createDataFrame(
        ranges, "size int, first_rank long, end_rank long, each long, first_sequence long")
    # At most a few rows for each pattern and class, however many pieces there are.
    placed = ranked.join(F.broadcast(plan), (F.col("class") == F.col("size")) & (F.col("rank") >= F.col("first_rank"))
                         & (F.col("rank") < F.col("end_rank")))
    placed = placed.withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("each")))
    before = Window.partitionBy("sequence_id").orderBy("class", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def fill_patterns(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; the pieces of each class fill evenly spread patterns in order."""
    classes = -(-lengths // -(-length // CLASSES))
    plan = cutting_patterns(np.bincount(classes, minlength=-(-length // -(-length // CLASSES)) + 1)[1:].astype(float))
    uses = sorted(((use + 0.5) / times, i) for i, (_, times) in enumerate(plan) for use in range(int(times)))
    waiting = {c: iter(np.flatnonzero(classes == c).tolist()) for c in np.unique(classes).tolist()}
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, (_, i) in enumerate(uses):
        end = 0
        for c in np.flatnonzero(plan[i][0]).tolist():
            for _ in range(int(plan[i][0][c])):
                piece = next(waiting[c + 1])
                sequence[piece], offset[piece] = number, end
                end += int(lengths[piece])
    return sequence, offset


def pack_in_order(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Like ``pack_pieces``, with sequences that follow the column ``place`` of the pieces.

    Every ``STRETCH`` pieces in a row are packed by themselves, because what
    lengths there are can change along the order, as when a source is used up.
    """
    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        sequence, offset = fill_patterns(rows["length"].to_numpy(), length)
        return rows.drop_columns(["rank", "place"]).append_column("sequence", pa.array(sequence)).append_column("offset", pa.array(offset))

    names = [c for c in pieces.columns if c != "place"]
    ranked = number_within(pieces, [], ["place", "start"], "rank").withColumn("stretch", F.floor(F.col("rank") / STRETCH))
    packed = materialize(ranked.groupBy("stretch").applyInArrow(
        pack, ", ".join(f"{name} long" for name in [*names, "stretch", "sequence", "offset"])))
    # One row per stretch.
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    firsts = packed.groupBy("stretch").agg((F.max("sequence") + 1).alias("sequences")).select(
        "stretch", F.coalesce(F.sum("sequences").over(earlier), F.lit(0)).alias("first"))
    return packed.join(F.broadcast(firsts), "stretch").select(
        *names, (F.col("first") + F.col("sequence")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, order: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens with little padding.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset.  Every id lies in exactly one piece.  Null and empty
    texts are packed as their end id; repeated rows and rows without an id are
    packed like any other; an empty table gives no rows.  If ``order`` names a
    column of whole numbers, the sequences follow it; other columns are left out.
    """
    pack = pack_in_order if order else pack_pieces
    return pack(materialize(cut_documents(docs, tokenizer, length, end_id, order)), length)
