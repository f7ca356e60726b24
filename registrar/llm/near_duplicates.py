"""Near duplicates by consistent weighted sampling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.components import connected_components
from registrar.llm.numbering import number_within
from registrar.llm.shingles import FACTOR, Shingles, blocks, mix, shingle
from registrar.session import materialize, materialize_table

BANDS, ROWS = 8, 3
#: Characters of text whose shingles are counted and weighted together.
BLOCK_CHARS = 1 << 23
#: Blocks for which there is one part of the range of shingle hashes.
BLOCKS_PER_PART = 4
#: Bytes of a shingle's hash that tell it from the others of its part.
KEY_BYTES = 5
#: By this factor the part of a bucket grows in which all pairs have been compared.
STRIDE = 64
#: Texts of a bucket that are compared in one task: so many, or fewer if they have more shingles together.
CHUNK_TEXTS, CHUNK_SHINGLES = 256, 1 << 20
#: Shingles of a text that are looked up at once among those of a chunk.
LOOKUP = 1 << 13


def weigh(found: Shingles, documents: np.ndarray, total: int) -> np.ndarray:
    """TF-IDF weights of shingles, from the number of ``documents`` out of ``total`` that have each.

    The weight is the count in the text times a factor that falls with the
    logarithm of that number, from 1 for a shingle of one document to 0.75 for
    one that all have.  The factor is damped this much because the members of
    a large group of near copies make their own text frequent; at full
    strength it would hide the group.
    """
    return (found.counts * (1 - 0.25 * np.log(documents) / np.log(max(total, 2)))).astype(np.float32)


def weigh_texts(texts: list[str], documents: list[bytes], total: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted shingles of each text and their weights; ``documents`` as :func:`with_bands` gives them."""
    for start, end in blocks(texts):
        found = shingle(texts[start:end])
        weights = weigh(found, np.frombuffer(b"".join(documents[start:end]), np.int32), total)
        yield from ((found.hashes[i:j], weights[i:j]) for i, j in zip(found.starts, found.starts[1:]))


def shingle_all(texts: list[str]) -> tuple[list[Shingles], np.ndarray]:
    """The shingles of many texts, and all their hashes in one array."""
    found = [shingle(texts[start:end]) for start, end in blocks(texts)]
    return found, np.concatenate([np.zeros(0, np.uint64), *(own.hashes for own in found)])


def count_documents(placed: DataFrame, parts: int) -> DataFrame:
    """How many documents have each shingle of each block of texts, for all shingles: (block, part, documents).

    Every block deals its distinct shingles to ``parts`` ranges of hashes.
    Each range is summed over all blocks, and every block gets the sums of its
    own shingles back, in the order of their hashes.
    """
    edges = np.array([(part << 64) // parts for part in range(1, parts)], np.uint64)

    def deal(table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(shingle_all(table["text"].to_pylist())[1], return_counts=True)
        cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
        keys, counts = hashes.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES], counts.astype(np.int32)
        rows = [(part, keys[i:j].tobytes(), counts[i:j].tobytes()) for part, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
        block = table["block"][0].as_py()
        return pa.table({"block": pa.array([block] * len(rows), pa.int64()), "part": pa.array([r[0] for r in rows], pa.int64()),
                         "keys": pa.array([r[1] for r in rows], pa.binary()), "counts": pa.array([r[2] for r in rows], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        counts = [np.frombuffer(own, np.int32) for own in table["counts"].to_pylist()]
        keys = np.zeros((sum(map(len, counts)), 8), np.uint8)
        keys[:, :KEY_BYTES] = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
        which = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)[1]
        sums = np.bincount(which, np.concatenate(counts))[which].astype(np.int32)
        own = np.split(sums, np.cumsum([len(c) for c in counts])[:-1])
        return pa.table({"block": table["block"], "part": table["part"], "documents": pa.array([o.tobytes() for o in own], pa.binary())})

    dealt = placed.groupBy("block").applyInArrow(deal, "block long, part long, keys binary, counts binary")
    return dealt.groupBy("part").applyInArrow(add_up, "block long, part long, documents binary")


def sample_bands(found: Shingles, weights: np.ndarray) -> np.ndarray:
    """Band keys of every text by improved consistent weighted sampling.

    Each of the ``BANDS * ROWS`` samples picks a shingle with a probability in
    proportion to its weight, and two texts pick the same one with a
    probability equal to their weighted Jaccard similarity.  The logarithm of
    the smallest draw stands for the pick.  Texts without shingles get zeros.
    """
    texts = len(found.starts) - 1
    picks = np.zeros((texts, BANDS, ROWS), np.uint32)
    filled = np.flatnonzero(np.diff(found.starts))
    log_weights, one = np.log(weights), np.float32(1)
    scale = np.float32(2.0 ** -24)

    def uniform(bits: np.ndarray, shift: int) -> np.ndarray:
        return (((bits >> np.uint64(shift)) & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)) * scale

    for sample in range(BANDS * ROWS):
        if not len(filled):
            break
        bits = mix(found.hashes + np.uint64(int(FACTOR) * (sample + 1) % 2 ** 64))
        more = mix(bits + FACTOR)
        step = -np.log(uniform(bits, 0) * uniform(bits, 40))
        shift = uniform(bits, 20)
        level = np.floor(log_weights / step + shift)
        draw = np.log(-np.log(uniform(more, 0) * uniform(more, 40))) - step * (level - shift + one)
        picks[filled, sample // ROWS, sample % ROWS] = np.minimum.reduceat(draw, found.starts[filled]).view(np.uint32)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (texts, BANDS))
    for row in range(ROWS):
        keys = mix(keys * FACTOR + picks[:, :, row])
    return keys


def with_bands(texts: DataFrame, total: int, chars: int) -> DataFrame:
    """The band keys of every one of ``total`` documents with ``chars`` characters: (row, doc_id, text_id, shingles, bands, documents).

    Bands are null for texts without words.  ``documents`` holds, as 32-bit
    integers, how many documents have each distinct shingle of the text.
    """
    count = chars // BLOCK_CHARS + 1
    placed = texts.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "block", F.pmod(F.xxhash64("text_id", "doc_id"), F.lit(count)).cast("long"))

    def sample(table: pa.Table, counted: pa.Table) -> pa.Table:
        found, hashes = shingle_all(table["text"].to_pylist())
        sums = np.frombuffer(b"".join(counted.sort_by("part")["documents"].to_pylist()), np.int32)
        documents, at = sums[np.unique(hashes, return_inverse=True)[1]], 0
        bands, sizes, own_documents = [], [], []
        for own in found:
            of_block = documents[at: at + len(own.hashes)]
            keys = sample_bands(own, weigh(own, of_block, total)).view(np.int64).tolist()
            sizes.extend(np.diff(own.starts).tolist())
            bands.extend(row if some else None for row, some in zip(keys, np.diff(own.starts)))
            own_documents.extend(of_block[i:j].tobytes() for i, j in zip(own.starts, own.starts[1:]))
            at += len(own.hashes)
        return pa.table({"row": table["row"], "doc_id": table["doc_id"], "text_id": table["text_id"], "shingles": pa.array(sizes, pa.int64()),
                         "bands": pa.array(bands, pa.list_(pa.int64())), "documents": pa.array(own_documents, pa.binary())})

    counted = count_documents(placed, -(-count // BLOCKS_PER_PART))
    return placed.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        sample, "row long, doc_id long, text_id long, shingles long, bands array<long>, documents binary")


def weighted_jaccard(one: tuple, other: tuple, threshold: float) -> float:
    """The similarity of two texts' (sorted hashes, weights, total weight); 0 where the totals rule out ``threshold``."""
    if len(one[0]) > len(other[0]):
        one, other = other, one
    if not len(one[0]) or min(one[2], other[2]) < threshold * max(one[2], other[2]):
        return 0.0
    at = np.minimum(np.searchsorted(other[0], one[0]), len(other[0]) - 1)
    common = float((np.minimum(one[1], other[1][at]) * (other[0][at] == one[0])).sum(dtype=float))
    return common / (one[2] + other[2] - common)


def similar_pairs(pairs: DataFrame, texts: DataFrame, total: int, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) whose weighted Jaccard similarity is at least ``threshold``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, *documents = (batch.column(name).to_pylist() for name in ("text_a", "text_b", "documents_a", "documents_b"))
            distinct = dict(zip(left + right, documents[0] + documents[1]))
            weighted = weigh_texts(list(distinct), list(distinct.values()), total)
            sets = {text: (hashes, weights, float(weights.sum(dtype=float))) for text, (hashes, weights) in zip(distinct, weighted)}
            same = [weighted_jaccard(sets[one], sets[other], threshold) >= threshold for one, other in zip(left, right)]
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b")}).filter(pa.array(same, pa.bool_()))

    both = pairs.join(texts.toDF("a", "text_a", "documents_a"), "a").join(texts.toDF("b", "text_b", "documents_b"), "b")
    return both.select("a", "b", "text_a", "text_b", "documents_a", "documents_b").mapInArrow(compare, "a long, b long")


def link_chunks(rows: pa.Table, total: int, threshold: float) -> pa.Table:
    """Links (a, b) that join the groups of one chunk of texts with those of its pivots.

    ``rows`` has text_id, component, pivot, text and documents.  Each text is compared
    with all pivots of other groups at once.  Groups that a link has joined
    count as one from then on, so there are fewer links than groups.
    """
    rows = rows.sort_by([("pivot", "descending"), ("text_id", "ascending")])
    pivots, ids = int(np.sum(rows["pivot"].to_numpy())), rows["text_id"].to_numpy()
    group = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
    sets = list(weigh_texts(rows["text"].to_pylist(), rows["documents"].to_pylist(), total))
    totals = np.array([weight.sum(dtype=float) for _, weight in sets])
    hashes = np.concatenate([own for own, _ in sets[:pivots]])
    order = np.argsort(hashes)
    hashes, weight = hashes[order], np.concatenate([own for _, own in sets[:pivots]])[order]
    owner = np.repeat(np.arange(pivots), [len(own) for own, _ in sets[:pivots]])[order]
    links: list[tuple[int, int]] = []
    for text in range(pivots, len(sets)):
        if (group[:pivots] == group[text]).all():
            continue
        common = np.zeros(pivots)
        for at in range(0, len(sets[text][0]), LOOKUP):
            sought, own = (part[at: at + LOOKUP] for part in sets[text])
            first = np.searchsorted(hashes, sought)
            times = np.searchsorted(hashes, sought, side="right") - first
            found_at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            common += np.bincount(owner[found_at], np.minimum(weight[found_at], np.repeat(own, times)), pivots)
        similar = np.flatnonzero(common >= threshold * (totals[:pivots] + totals[text] - common))
        for pivot in similar:
            if group[pivot] != group[text]:
                links.append((ids[pivot], ids[text]))
                group[group == group[pivot]] = group[text]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def link_buckets(buckets: DataFrame, reached: int, texts: DataFrame, total: int, threshold: float) -> DataFrame:
    """Links (a, b) between the texts of each bucket and its pivots, those in places ``reached`` to ``reached * STRIDE``.

    A task compares one chunk of texts with one chunk of pivots, so what is
    shuffled are texts and not pairs.  A chunk whose pivots are all of a
    text's own group is not compared with it.
    """
    room = F.greatest(F.lit(1), F.least(F.lit(CHUNK_TEXTS), F.floor(CHUNK_SHINGLES / F.pow(F.lit(2), F.ceil(F.log2("shingles"))))))
    placed = buckets.withColumn("chunk", F.struct(room.cast("long").alias("room"), F.floor(F.col("place") / room).alias("number")))
    pivots = placed.where((F.col("place") >= reached) & (F.col("place") < reached * STRIDE)).withColumnRenamed("chunk", "pivots")
    chunks = pivots.groupBy("bucket", "pivots").agg(
        F.min("place").alias("from"), F.min("component").alias("low"), F.max("component").alias("high"))
    compared = placed.withColumnRenamed("chunk", "texts").join(chunks, "bucket").where(
        (F.col("place") > F.col("from")) & ((F.col("low") != F.col("high")) | (F.col("low") != F.col("component"))))
    sides = ["bucket", "pivots", "texts"]
    rows = compared.select(*sides, "text_id", "component", F.lit(False).alias("pivot")).union(
        compared.select(sides).distinct().join(pivots.select("bucket", "pivots", "text_id", "component"), ["bucket", "pivots"])
        .select(*sides, "text_id", "component", F.lit(True)))
    return rows.join(texts, "text_id").groupBy(sides).applyInArrow(
        lambda table: link_chunks(table, total, threshold), "a long, b long")


def mixed_buckets(buckets: DataFrame, groups: DataFrame, reached: int) -> DataFrame:
    """The buckets that hold several groups and two texts or more after the first ``reached``, with each text's ``component``."""
    grouped = buckets.join(groups.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn(
        "component", F.coalesce("component", "text_id"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("texts"))
    return grouped.join(mixed.where((F.col("low") != F.col("high")) & (F.col("texts") > reached + 1)).select("bucket"), "bucket", "left_semi")


def find_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents whose five-word shingles are similar, directly or through others.

    Equal texts are taken together first.  Texts that share a band key are
    candidates.  Each is compared with one text of its bucket; where a bucket
    still holds texts of several groups, these are compared with the next 63,
    then 4032 texts of other groups and so on, until every pair of the bucket
    is in one group or has been compared.  So no link inside a bucket is lost, and the
    pairs of a large group are never listed.  Two texts at the threshold share
    a bucket with a probability of 0.997.

    Documents without words are equal only to texts identical to theirs; a
    null text is an empty one.  Repeated rows fall into one group, of which
    one row is kept, even if several have its smallest id or none has an id.

    One row per document: doc_id, group_id (the smallest doc_id of the group),
    group_size, kept (whether the row is the one that stays of its group).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_id", F.xxhash64("text"))
    size = texts.agg(F.count("*").alias("total"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    sampled = materialize_table(with_bands(texts, size.total, size.chars), "text-bands")
    members = sampled.groupBy("text_id").agg(F.any_value("shingles").alias("shingles"), F.any_value("bands").alias("bands")).select(
        "text_id", "shingles", F.explode("bands").alias("bucket"))
    firsts = members.groupBy("bucket").agg(F.min("text_id").alias("first"), F.count("*").alias("texts")).where("texts > 1")
    shared = materialize(members.join(firsts, "bucket").select("bucket", "text_id", "shingles", "first"))
    candidates = materialize(shared.select("text_id").distinct())
    compared = materialize_table(
        texts.select("text_id", "text").join(candidates, "text_id", "left_semi").dropDuplicates(["text_id"]).join(
            sampled.select("text_id", "documents").join(candidates, "text_id", "left_semi").dropDuplicates(["text_id"]), "text_id"),
        "compared-texts")

    pairs = shared.where("text_id != first").select(F.col("first").alias("a"), F.col("text_id").alias("b")).distinct()
    groups = connected_components(similar_pairs(pairs, compared, size.total, threshold))
    reached, buckets = 1, mixed_buckets(shared.drop("first"), groups, 1)
    buckets = materialize(number_within(buckets, ["bucket"], ["text_id"], "place"))
    while not buckets.isEmpty():
        more = link_buckets(buckets, reached, compared, size.total, threshold)
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(known.union(more))
        reached *= STRIDE
        buckets = materialize(mixed_buckets(buckets.drop("component"), groups, reached))

    rows = sampled.select("row", "doc_id", "text_id").join(groups.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "row", "doc_id", F.coalesce("component", "text_id").alias("component"))
    first = F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "row")).alias("first")
    sizes = materialize(rows.groupBy("component").agg(first, F.count("*").alias("group_size")))
    return rows.join(sizes, "component").select(
        "doc_id", F.col("first.doc_id").alias("group_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"))
