"""Corpus jobs over the tables of one folder: ``f(spark, folder) -> DataFrame``.

Each reads ``<folder>/documents.parquet`` as a whole.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import (alignment, exact_duplicates, fingerprints, mixing, near_duplicates, packing, pieces, repeated_passages,
                           shards, token_counts, token_files, toxicity, whitening)
from registrar.llm.tokens import tokenizer_file
from registrar.session import ensure_checkpoint_dir, materialize_table

#: The chain's categories: what text quality says about a document helps to tell whether it is toxic.
CATEGORIES = ("low_quality", "toxic")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def category_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def write_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as memory-mapped token files and read every document back from them."""
    target = os.path.join(ensure_checkpoint_dir(spark), f"tokens-{uuid.uuid4().hex}")
    token_files.write_token_files(documents(spark, folder), target, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_documents(spark, target)


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many greedy word pieces every document has, for budgets before any encoding."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))


def mix_corpus_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents, with small sources lifted to square-root weights."""
    return mixing.mix_sources(documents(spark, folder))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.find_near_duplicates(documents(spark, folder))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how near they are to an edited version and to the next document."""
    return fingerprints.compare_edited(documents(spark, folder))


def remove_corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return repeated_passages.remove_repeated_passages(documents(spark, folder))


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_duplicates.find_exact_duplicates(documents(spark, folder))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes."""
    return shards.assign_shards(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every category for every document, and whether it is toxic."""
    docs = documents(spark, folder)
    chain = toxicity.train_chain(docs, category_labels(spark, folder), CATEGORIES)
    return toxicity.score_categories(docs.select("doc_id", "text"), chain).drop("text").withColumn(
        "toxic", F.col("toxic_probability") >= 0.5)


def whiten_corpus_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, for distances that no common direction dominates."""
    return whitening.whiten_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))


def encode_corpus_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(documents(spark, folder), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def align_corpus_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, for carrying embeddings or labels from one to the other."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = alignment.align_texts(documents(spark, folder), *files).withColumn("groups_sha256", digest).drop("groups")
    return alignment.count_links(materialize_table(aligned, "aligned-texts"), *files)
