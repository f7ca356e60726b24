"""From raw documents to packed training sequences.

``STAGES`` are applied in order.  Each takes (spark, docs, folder), with the
documents that the stage before it kept, and returns a DataFrame; all but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import exact_duplicates, jobs, mixing, near_duplicates, packing, toxicity
from registrar.llm.tokens import tokenizer_file
from registrar.session import materialize_table


def written_place() -> Column:
    """A number for each row that Spark wrote, growing in the order of writing: by partition, file of the partition and row."""
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("long")
    return F.shiftleft(number(r"^part-(\d+)"), 43) + F.shiftleft(number(r"-c(\d+)"), 33) + F.col("_metadata.row_index")


def join_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Join rows of ``docs``, as column ``row``, with ``places`` by their written place, so that each row has its own match."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), written_place().alias("place"))
    return rows.join(places, "place", how)


def keep_documents(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``find`` keeps; it sees each row's place as its id, so repeated and missing ids do not matter."""
    kept = find(docs.select(written_place().alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("place"))
    return join_places(docs, kept, "left_semi").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is less likely than not, by a chain trained on the labelled ones."""
    chain = toxicity.train_chain(docs.select("doc_id", "text"), jobs.category_labels(spark, folder), jobs.CATEGORIES)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return toxicity.score_categories(rows, chain).where("toxic_probability < 0.5").select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_documents(docs, exact_duplicates.find_exact_duplicates)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_documents(docs, near_duplicates.find_near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents in mixed order: the rows of the written files follow the target weights."""
    mixed = mixing.mix_sources(docs.select(written_place().alias("doc_id"), "source"))
    placed = join_places(docs, mixed.select(F.col("doc_id").alias("place"), "position"), "inner")
    return placed.orderBy("position").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens, which follow the mixed order of the files."""
    ordered = docs.select("doc_id", "text", written_place().alias("place"))
    return packing.pack_documents(ordered, tokenizer_file("word_bpe_49k.json"), order="place")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; each one's result is written before the next begins."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
