"""Remove passages that other documents have already, found by the hashes of their lines, sentences and clauses."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.session import materialize_table

#: Where a unit ends: at a line end, or behind punctuation that white space follows (in some scripts nothing needs to).
UNIT_END = re.compile(r"[\n\r  。！？；，、]|[.!?,;:](?=\s)")
#: What ends a unit isn't part of its words.
END_MARKS = "\n\r  。！？；，、.!?,;:"
#: Units of fewer words repeat by chance.
TELLING_WORDS = 3
#: Units passed on at once, so that a very long text needs little memory besides its own.
BATCH_UNITS = 1 << 15
UNITS = pa.schema([("digest", pa.int64()), ("row_key", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()),
                   ("start", pa.int64()), ("end", pa.int64()), ("n_words", pa.int32())])


def cut_units(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and lower-case words of every unit that has any."""
    start = 0
    for end in [*(m.end() for m in UNIT_END.finditer(text)), len(text)]:
        unit = text[start:end]
        words = unit.lower().rstrip(END_MARKS).split()
        if words:
            yield end - len(unit.lstrip()), start + len(unit.rstrip()), words
        start = end


def list_units(docs: DataFrame) -> DataFrame:
    """One row per unit of ``docs`` (row_key, doc_id, text), with the digest of its words and its number in the text.

    Of a billion different units, two share a 64-bit digest with a probability of about 0.03.
    """

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for key, doc_id, text in zip(*(batch.column(name) for name in ("row_key", "doc_id", "text"))):
                key, doc_id = key.as_py(), doc_id.as_py()
                for at, (start, end, words) in enumerate(cut_units(text.as_py() or "")):
                    digest = int.from_bytes(blake2b(" ".join(words).encode(errors="replace"), digest_size=8).digest(), signed=True)
                    rows.append((digest, key, doc_id, at, start, end, len(words)))
                    if len(rows) == BATCH_UNITS:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), UNITS)], schema=UNITS)
                        rows.clear()
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), UNITS)], schema=UNITS)

    return docs.mapInArrow(split, "digest long, row_key long, doc_id long, at int, start long, end long, n_words int")


def trim_run(run: list[dict]) -> list[dict]:
    """Neighbouring copied units without short ones at the ends, unless those are next to their neighbours in the first document too."""

    def by_chance(unit: dict, neighbour: dict) -> bool:
        first, beside = unit["first"], neighbour["first"]
        together = first["row_key"] == beside["row_key"] and first["at"] - beside["at"] == unit["at"] - neighbour["at"]
        return unit["n_words"] < TELLING_WORDS and not together

    low, high = 0, len(run) - 1
    while low < high and by_chance(run[low], run[low + 1]):
        low += 1
    while low < high and by_chance(run[high], run[high - 1]):
        high -= 1
    return run[low: high + 1]


def find_spans(copies: pa.ListArray, min_words: int) -> list[list[dict] | None]:
    """For every list of copied units, in text order, the spans of neighbouring ones that come to ``min_words`` words."""
    spans: list[list[dict] | None] = [None] * len(copies)
    units = copies.flatten()
    if not len(units):
        return spans
    at, n_words = (pc.struct_field(units, name).to_numpy() for name in ("at", "n_words"))
    text = np.repeat(np.arange(len(copies)), copies.value_lengths().fill_null(0).to_numpy())
    starts = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1]))))
    long_enough = np.add.reduceat(n_words, starts) >= min_words
    for start, end in zip(starts[long_enough], np.append(starts[1:], len(at))[long_enough]):
        run = trim_run(units[start:end].to_pylist())
        if sum(unit["n_words"] for unit in run) >= min_words:
            first = run[0]["first"]
            own = spans[text[start]] = spans[text[start]] or []
            own.append({"start": run[0]["start"], "end": run[-1]["end"], "first_doc_id": first["doc_id"], "first_start": first["start"]})
    return spans


def take_out(text: str, spans: list[dict]) -> str:
    """The text without the spans; of the white space around each, the part that separates more stays."""
    kept = text[: spans[0]["start"]]
    for span, following in zip(spans, [*spans[1:], {"start": len(text)}]):
        before, after = kept.rstrip(), text[span["end"]: following["start"]]
        gap = max(kept[len(before):], after[: len(after) - len(after.lstrip())], key=lambda space: (space.count("\n"), len(space)))
        kept = before + (gap if before and after.strip() else "") + after.lstrip()
    return kept


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Take every repeated passage out of all documents but the first that has it.

    Texts are cut into units at the ends of lines, sentences and clauses.  Of
    units with the same words, the occurrence with the smallest ``doc_id``
    stays, then the first in the text; a null id comes first.  Case, spacing
    and the mark at a unit's end do not count.  Neighbouring units that occur earlier are a repeated passage
    if they have ``min_words`` words together, on however many lines; fewer
    repeat by chance and stay.  Where a passage begins or ends inside a unit,
    that unit stays.  Words are what white space separates.

    Fully repeated rows count as one document and stay alike.  A null text
    stays null; an empty table gives an empty one.

    One row per document: doc_id, text (what stays), n_removed and removed,
    the spans taken out: start and end in the original text in characters, and
    first_doc_id and first_start of the place where the span's first unit occurs first.
    """
    key = F.xxhash64("doc_id", "text")
    units = materialize_table(list_units(docs.select(key.alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")), "text-units")
    place = F.struct("doc_id", "row_key", "at", "start")
    # Both sides of the join are read from storage, so a very common unit is a skewed join that Spark splits.
    first = materialize_table(units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "first < last").select("digest", "first"), "first-places")
    copies = units.join(first, "digest").where("row_key != first.row_key or at != first.at").groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("at", "start", "end", "n_words", "first"))).alias("copies"),
        F.sum("n_words").alias("n_words")).where(F.col("n_words") >= min_words).drop("n_words")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "end", "first_doc_id", "first_start")]))
        for batch in batches:
            texts, removed = batch.column("text").to_pylist(), find_spans(batch.column("copies"), min_words)
            for i, spans in enumerate(removed):
                if spans:
                    texts[i] = take_out(texts[i], spans)
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(
                [len(r or ()) for r in removed], pa.int32()), pa.array(removed, kind)], ["doc_id", "text", "n_removed", "removed"])

    return docs.select("doc_id", "text", key.alias("row_key")).join(copies, "row_key", "left").select("doc_id", "text", "copies").mapInArrow(
        remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_removed int, "
        "removed array<struct<start: long, end: long, first_doc_id: long, first_start: long>>")
