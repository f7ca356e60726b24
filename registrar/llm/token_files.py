"""Token ids of a corpus in memory-mapped Arrow stream files of equal-length sequences."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.tokens import text_encoder

#: Sequences in a record batch; every batch of a file but the last has as many.
BATCH_SEQUENCES = 256


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path there; local files are memory-mapped."""
    system, path = fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


class SequenceWriter:
    """Writes ids as record batches of fixed-size lists; the mask is false where the last sequence is padded."""

    def __init__(self, sink, length: int, id_type: np.dtype):
        self.length, self.id_type, self.waiting, self.count = length, id_type, [], 0
        self.schema = pa.schema([
            ("tokens", pa.list_(pa.field("item", pa.from_numpy_dtype(id_type), nullable=False), length)),
            ("mask", pa.list_(pa.field("item", pa.bool_(), nullable=False), length))])
        self.stream = pa.ipc.new_stream(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.id_type))
        self.count += len(ids)
        if self.count >= BATCH_SEQUENCES * self.length:
            self._write(self.count - self.count % (BATCH_SEQUENCES * self.length))

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        self.waiting, self.count = [ids[n:]], len(ids) - n
        for at in range(0, n, BATCH_SEQUENCES * self.length):
            part = ids[at: min(n, at + BATCH_SEQUENCES * self.length)]
            padded = np.zeros(-(-len(part) // self.length) * self.length, self.id_type)
            padded[: len(part)] = part
            mask = np.arange(len(padded)) < len(part)
            self.stream.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(column), type=field.type)
                for column, field in zip((padded, mask), self.schema)], schema=self.schema))

    def close(self) -> None:
        if self.count:
            self._write(self.count)
        self.stream.close()


class TokenFile:
    """Random access to one token file; what it returns points into the mapped file where it can."""

    def __init__(self, system: fs.FileSystem, path: str):
        self.batches = pa.ipc.open_stream(system.open_input_file(path)).read_all().to_batches()
        self.length = self.batches[0].schema.field("tokens").type.list_size if self.batches else 1

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """The tokens of a sequence, and its mask."""
        batch, row = self.batches[number // BATCH_SEQUENCES], number % BATCH_SEQUENCES
        return (self._tokens(batch)[row * self.length: (row + 1) * self.length],
                batch.column("mask").flatten().slice(row * self.length, self.length))

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` tokens from place ``start`` of the file on."""
        size, parts = BATCH_SEQUENCES * self.length, []
        while count > 0:
            part = self._tokens(self.batches[start // size])[start % size:][:count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint32)])

    @staticmethod
    def _tokens(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("tokens").flatten().to_numpy(zero_copy_only=True)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 0) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order to ``folder``.

    ``folder/tokens`` gets one Arrow stream file per partition of the sorted
    documents, with columns ``tokens`` and ``mask`` of ``length`` values each;
    only the last sequence of a file is padded.  Each document ends with
    ``end_id``.  ``folder/documents`` (Parquet) says where each document lies:
    part, file, doc_id, start (in its file) and n_tokens.  A task that runs
    again writes a new file; only files named there belong to the result.

    A null text is an empty one; rows without an id come first; repeated rows
    are all written.  ``folder`` must be one that all executors share.
    """
    system, path = open_folder(folder)
    system.create_dir(f"{path}/tokens")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, system, path = text_encoder(tokenizer), *open_folder(folder)
        id_type = np.dtype("uint16" if max(encoder.tokenizer.get_vocab_size(), end_id) < 1 << 16 else "uint32")
        part, start = TaskContext.get().partitionId(), 0
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        with system.open_output_stream(f"{path}/tokens/{name}") as sink:
            writer = SequenceWriter(sink, length, id_type)
            for batch in batches:
                counts = []
                for text in batch.column("text"):
                    ids = np.frombuffer(encoder.encode(text.as_py()), "<u4")
                    writer.add(ids)
                    writer.add(np.array([end_id]))
                    counts.append(len(ids) + 1)
                ends = start + np.cumsum(counts, dtype=np.int64)
                yield pa.record_batch({
                    "part": pa.array([part] * len(counts), pa.int32()), "file": pa.array([name] * len(counts), pa.string()),
                    "doc_id": batch.column("doc_id"), "start": ends - counts, "n_tokens": pa.array(counts, pa.int64())})
                start = int(ends[-1]) if counts else start
            writer.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.crc32(F.encode("text", "UTF-8")))
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode, "part int, file string, doc_id long, start long, n_tokens long").write.parquet(f"{folder}/documents")


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document's ids back from the files of ``write_token_files``.

    Columns: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, path), name, file = open_folder(folder), None, None
        for batch in batches:
            sums = []
            for wanted, start, count in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "n_tokens"))):
                if wanted != name:
                    name, file = wanted, TokenFile(system, f"{path}/tokens/{wanted}")
                sums.append(zlib.crc32(file.tokens(start, count).astype("<u4").tobytes()))
            yield pa.record_batch({**{c: batch.column(c) for c in ("part", "doc_id", "start", "n_tokens")},
                                   "ids_crc32": pa.array(sums, pa.int64())})

    index = spark.read.parquet(f"{folder}/documents")
    # One row per file.
    offsets = index.groupBy("part").agg(F.sum("n_tokens").alias("size")).select("part", F.coalesce(
        F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    found = index.mapInArrow(read, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
