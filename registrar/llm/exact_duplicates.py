"""Exact duplicates by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.session import materialize

#: ASCII white space, which does not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_exact_duplicates(docs: DataFrame, runs: int = 256, fan_in: int = 16) -> DataFrame:
    """One row per document with the document that stays of its group of equal texts.

    Texts are equal when they are identical without ASCII white space; a null
    text is an empty one.  The row with the longest original text stays, then
    the smallest ``doc_id``; a null id loses to any other, and of fully
    repeated rows one stays.  An empty table gives an empty result.

    Every row belongs to one of ``runs`` runs.  Each run is reduced to one
    entry per digest, then ``fan_in`` neighbouring runs are merged at a time
    until one is left, so the copies of a very common text are combined in
    many tasks at every level.  The length of the compared text goes along
    with its digest and must agree as well.  The way back splits a group by
    its runs in the same manner.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    squeezed = text
    for blank in WHITE_SPACE:
        squeezed = F.replace(squeezed, F.lit(blank), F.lit(""))
    rows = materialize(
        docs.select("doc_id", F.length(text).alias("n_chars"), squeezed.alias("squeezed"))
        .select("doc_id", "n_chars", F.unhex(F.sha2("squeezed", 256)).alias("digest"),
                F.octet_length("squeezed").alias("n_bytes"), F.monotonically_increasing_id().alias("row_id"))
        .withColumn("run", F.pmod(F.xxhash64("row_id"), F.lit(runs))))

    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.isnull("doc_id").alias("no_id"), "doc_id", "row_id")
    leaves = rows.groupBy("digest", "n_bytes", "run").agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))
    merged, left = leaves, runs
    while left > 1:
        left = -(-left // fan_in)
        merged = merged.groupBy("digest", "n_bytes", F.floor(F.col("run") / fan_in).alias("run")).agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size"))

    shared = merged.where("group_size > 1").drop("run")
    by_run = leaves.select("digest", "n_bytes", "run").join(shared, ["digest", "n_bytes"])
    return rows.join(by_run, ["digest", "n_bytes", "run"], "left").select(
        "doc_id",
        F.when(F.isnull("best"), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row_id") == F.col("row_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
