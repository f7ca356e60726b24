"""SentencePiece ids of a corpus through tables of distinct marked words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.marked_words import Runs, as_lists, numbered_blocks

#: The mark that stands for a space in pieces.
MARK = "▁"


@lru_cache(maxsize=2)
def piece_model(path: str):
    """The model in ``path``, once for each Python process.

    Marked words can be segmented alone only if no piece has a mark after
    another character and white space is kept as it is; other models are refused.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any(MARK in piece.lstrip(MARK) for piece in pieces) or model.decode(model.encode(" a  b ")) != " a  b ":
        raise ValueError(f"{path} joins words or changes white space, so its words cannot be segmented one by one")
    return model


def segment_words(model, words: list[str]) -> list[list[int]]:
    """The ids of marked words given without their first space; the empty one is a mark alone."""
    return [ids or [model.piece_to_id(MARK)] for ids in model.encode(words, num_threads=1)]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode every text as the SentencePiece model in file ``model`` does, with its end id at the end.

    Columns: doc_id and ids (array of int), one row for each row of ``docs``.
    No piece crosses the start of a marked word.  So each task keeps a table of
    the distinct marked words of a block of its texts, segments each of them
    once, and joins the ids back by the words' positions in the texts.  Nothing
    is shuffled, and a task holds one block at a time.

    A null or empty text has the end id only.  Null and repeated ids and rows
    stay as they are, further columns are left out, and an empty table gives
    an empty one.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = piece_model(model)
        end = np.array([processor.eos_id()])
        for block in numbered_blocks(batches):
            table = Runs.of_lists(segment_words(processor, words) for words in block.slices())
            ids = [np.concatenate((table.take(numbers), end)) for numbers in block.numbers]
            yield pa.record_batch({"doc_id": pa.array(block.doc_ids, pa.int64()), "ids": as_lists(ids, pa.int32())})

    # A mark in a text is a space to the model.
    spaced = F.replace("text", F.lit(MARK), F.lit(" ")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), spaced).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``: what the model in file ``model`` decodes from ``ids``; null ids give a null text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = piece_model(model)
        for batch in batches:
            texts = [processor.decode(ids.as_py()) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    rows = encoded.drop("text")
    return rows.mapInArrow(decode, T.StructType(list(rows.schema)).add("text", "string"))
