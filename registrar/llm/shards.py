"""Shards of equal size by histogram sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.numbering import number_within
from registrar.session import materialize

KEY_BITS = 63
#: Leading bits of the sort key that depend on the text alone.
TEXT_BITS = 40
#: Bits by which one pass over the keys refines the candidate boundaries.
STEP_BITS = 8


def assign_shards(docs: DataFrame, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    The size of a document is its text's UTF-8 length plus 1; a null text has
    none.  Documents are ordered by a key that starts with a hash of the text
    and ends with one of ``doc_id``, and cut into shards at boundaries of this
    key.  Equal texts therefore share a shard, unless their group is so large
    that a boundary between groups would miss the equal size by more than
    ``tolerance`` of a shard; then it is cut inside.  Rows without an id and
    repeated rows are placed like any other; an empty table gives no rows.

    Columns: doc_id, size, text_crc32, shard, slot (gapless from 0 in each shard).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS), KEY_BITS - TEXT_BITS).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - (KEY_BITS - TEXT_BITS)))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), key.alias("key")))
    shard: Column = F.lit(0)
    for boundary in find_boundaries(rows, shards, tolerance):
        shard = shard + (F.col("key") >= F.lit(boundary)).cast("int")
    return number_within(rows.withColumn("shard", shard), ["shard"], ["key", "doc_id"], "slot").drop("key")


def find_boundaries(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys at which the running sum of ``size`` is nearest to equal parts.

    Every pass sums the bytes between the candidate boundaries exactly, for
    the open key intervals only, and keeps the interval in which a target
    lies.  A pass returns at most ``2 ** STEP_BITS`` sums per open interval.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    open_at = {i: (0, 0) for i in range(1, shards)}  # target -> (leading bits of its interval, bytes below it)
    found: dict[int, int] = {}
    nearest = {i: (float("inf"), 0) for i in open_at}
    bits = 0
    while open_at and total:
        step = min(STEP_BITS, KEY_BITS - bits)
        lead = F.shiftright("key", KEY_BITS - bits) if bits else F.lit(0)
        sums = sorted(
            rows.where(lead.isin(sorted({p for p, _ in open_at.values()})))
            .groupBy(F.shiftright("key", KEY_BITS - bits - step).alias("lead")).agg(F.sum("size").alias("size")).collect())
        bits += step
        for i, (parent, below) in list(open_at.items()):
            target = total * i / shards
            inside = None
            for child, size in (s for s in sums if s[0] >> step == parent):
                for at, edge in ((below, child), (below + size, child + 1)):
                    nearest[i] = min(nearest[i], (abs(at - target), edge << (KEY_BITS - bits)))
                if below <= target < below + size:
                    inside = (child, below)
                below += size
            if nearest[i][0] <= allowed or inside is None or bits == KEY_BITS:
                found[i] = nearest[i][1]
                del open_at[i]
            else:
                open_at[i] = inside
    return [min(found[i], (1 << KEY_BITS) - 1) for i in sorted(found)]
