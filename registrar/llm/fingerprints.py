"""Document fingerprints by one-permutation MinHash."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 128
#: The low bits of a hash, which are compared inside its bin; the 7 bits above them name the bin.
LOW_BITS = 57
LOW = (1 << LOW_BITS) - 1
SHINGLE_WORDS = 5
#: Bins that an empty bin asks in turn for a value, before all are compared.
PROBES = 24
DIGITS = "0123456789abcdef"


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text``: 128 hexadecimal digits, one per bin.

    Each shingle of five words is hashed once and falls into one of 128 bins;
    the smallest hash of a bin stands for it.  An empty bin takes the value of
    a filled one, chosen by the same random order in every document, so equal
    shingle sets stay equal and similar ones similar.  The digit is the low
    four bits.  Words stand between white space; case does not count.  A text
    of fewer words is one shingle; a null text is an empty one.
    """
    plain = F.lower(F.coalesce(F.col(text), F.lit("")))
    for blank in "\n\t\r":
        plain = F.replace(plain, F.lit(blank), F.lit(" "))
    docs = docs.withColumn("_words", F.array_remove(F.split(plain, " "), ""))
    docs = docs.withColumn("_words", F.when(F.size("_words") > 0, F.col("_words")).otherwise(F.array(F.lit(""))))
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.lit(1)))
    hashes = F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get("_words", i + k) for k in range(1, SHINGLE_WORDS)]))
    # Each bin also gets the smallest value it can hold, so its smallest hash is what follows that value.
    floors = F.lit([b << LOW_BITS for b in range(-BINS // 2, BINS // 2)])
    docs = docs.withColumn("_hashes", F.sort_array(F.concat(hashes, floors))).drop("_words")
    smallest = F.filter("_hashes", lambda _, i: F.get("_hashes", i - 1).bitwiseAND(F.lit(LOW)) == 0)
    values = F.transform(smallest, lambda h: F.nullif(h.bitwiseAND(F.lit(LOW)), F.lit(0)))
    docs = docs.withColumn("_bins", F.slice(F.concat(values, F.array(F.lit(None).cast("long"))), 1, BINS)).drop("_hashes")
    order = random.Random(BINS)
    probes = [F.lit([order.randrange(BINS) for _ in range(BINS)]) for _ in range(PROBES)]

    def value(own: Column, i: Column) -> Column:
        nearest = F.array_min(F.transform("_bins", lambda v, bin: F.when(
            v.isNotNull(), F.struct(F.xxhash64(i, bin).alias("order"), v.alias("value")))))
        return F.coalesce(own, *[F.get("_bins", F.get(probe, i)) for probe in probes], nearest.value)

    digits = F.transform("_bins", lambda own, i: F.substring(F.lit(DIGITS), value(own, i).bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1)))
    return docs.withColumn(name, F.array_join(digits, "")).drop("_bins")


def likeness(one: str, other: str) -> Column:
    """The estimated share of common shingles, 0 to 1, corrected for digits that agree by chance."""
    same = F.array_remove(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b), False)
    chance = 1 / len(DIGITS)
    return F.greatest(F.lit(0.0), (F.size(same) / F.lit(BINS) - chance) / (1 - chance))


def with_next_document(docs: DataFrame, columns: list[str], buckets: int) -> DataFrame:
    """Add ``next_<column>`` of the document with the next smaller ``doc_id``; after the smallest comes the largest.

    Documents are put into ranges of ids, and each range also gets a copy of
    the last document of the range before it, so all neighbours are found
    inside one range.  Null ids come below all others.
    """
    splits = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), [i / buckets for i in range(1, buckets)], 10 * buckets)).first()[0]
    splits = F.lit(sorted(set(splits or [0])))
    ranged = docs.withColumn("_range", F.size(F.filter(splits, lambda s: s < F.coalesce("doc_id", F.lit(-(1 << 63))))))
    # One row per range.
    last = ranged.groupBy("_range").agg(F.max("doc_id").alias("_last"))
    following = F.coalesce(F.lead("_range").over(Window.orderBy("_range")),
                           F.min("_range").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    guests = docs.join(F.broadcast(last.select("_last", following.alias("_range"))), F.col("doc_id") == F.col("_last")).drop("_last")
    both = ranged.withColumn("_own", F.lit(True)).unionByName(guests.withColumn("_own", F.lit(False)))
    order = Window.partitionBy("_range").orderBy("_own", "doc_id", *columns)
    return both.withColumns({f"next_{c}": F.lag(c).over(order) for c in columns}).where("_own").drop("_own", "_range")


def compare_edited(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Fingerprint every text, an edited version of it and its neighbour, and compare them.

    The edited text has its last third replaced by as many of the first
    characters of the next document, in descending ``doc_id``.  One row per
    document; a null text is an empty one.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = with_fingerprint(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "fingerprint")
    pairs = with_next_document(texts, ["text", "fingerprint"], buckets).withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = pairs.select(
        "doc_id", "n_chars", "fingerprint", F.coalesce("next_fingerprint", "fingerprint").alias("next_fingerprint"),
        F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third),
                 F.substring(F.coalesce("next_text", "text"), F.lit(1), third)).alias("edited"))
    return with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
