"""Interleave the sources of a corpus so that every stretch of it follows target weights."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.numbering import number_within

#: Slots that one task row schedules.
PERIOD = 8192
#: Release times and deadlines this close to a whole slot count as whole.
TOLERANCE = 1e-6


def schedule_blocks(spark: SparkSession, shares: Sequence[float], slots: int) -> DataFrame:
    """Which source's block takes each of the first ``slots`` slots, by earliest deadline first.

    Block k of a source with share w, which add up to 1, is released at slot
    k / w and due before slot (k + 1) / w, both widened to whole slots.  Each
    slot takes the released block that is due first.  All deadlines are met,
    so after any number of slots every source is less than one block away from
    its share.

    The schedule is one sequence, but stretches of ``PERIOD`` slots are worked
    out apart: each begins a run-up of 1 / w slots earlier, w being the
    smallest share, with the blocks that are due first taken as done.  Two
    schedules of the same blocks differ at most until the blocks open at their
    start are due, so after the run-up it is the schedule from slot 0.

    Columns: slot, number (the source's place in ``shares``), block (from 0).
    """
    share, run_up = F.lit([float(s) for s in shares]), math.ceil(1 / min(shares)) + 2

    def due(block: Column, own: Column) -> Column:
        return F.ceil((block + 1) / own - TOLERANCE)

    def open_block(own: Column, number: Column) -> Column:
        """The block of a source that is released before ``begin`` and due after it."""
        whole = F.floor(own * F.col("begin") + TOLERANCE)
        return F.when(own * F.col("begin") - whole > TOLERANCE, F.struct(due(whole, own).alias("due"), number.alias("number")))

    def fill_slot(state: Column, slot: Column) -> Column:
        released = F.transform(state.done, lambda block, i: F.when(
            F.floor(block / F.get(share, i) + TOLERANCE) <= slot,
            F.struct(due(block, F.get(share, i)).alias("due"), i.alias("number"), block.alias("block"))))
        # A list of one names the chosen block, so that it is looked for once.
        return F.transform(F.array(F.array_min(released)), lambda chosen: F.struct(
            F.transform(state.done, lambda block, i: block + F.when(chosen.number == i, 1).otherwise(0)).alias("done"),
            F.when(slot >= F.col("start"), F.array_append(state.taken, chosen)).otherwise(state.taken).alias("taken")))[0]

    stretches = spark.range(math.ceil(slots / PERIOD)).select((F.col("id") * PERIOD).alias("start")).withColumn(
        "begin", F.greatest(F.lit(0), F.col("start") - run_up))
    started = stretches.withColumn("whole", F.transform(share, lambda own: F.floor(own * F.col("begin") + TOLERANCE))).withColumn(
        "ahead", F.slice(F.array_sort(F.array_compact(F.transform(share, open_block))), 1,
                         (F.col("begin") - F.aggregate("whole", F.lit(0).cast("long"), lambda a, b: a + b)).cast("int")).number)
    nothing = F.array().cast("array<struct<due: bigint, number: int, block: bigint>>")
    state = F.struct(F.transform("whole", lambda block, i: block + F.array_contains("ahead", i).cast("long")).alias("done"), nothing.alias("taken"))
    last = F.least(F.lit(slots), F.col("start") + PERIOD) - 1
    filled = started.select("start", F.aggregate(F.sequence("begin", last), state, fill_slot).taken.alias("taken"))
    return filled.select("start", F.posexplode("taken").alias("at", "chosen")).select(
        (F.col("start") + F.col("at")).alias("slot"), "chosen.number", "chosen.block")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_docs: int = 16) -> DataFrame:
    """The place of every document in a corpus mixed to target weights.

    Without ``weights`` (source, weight) a source weighs the square root of its
    number of documents, which lifts small sources.

    The documents of each source are shuffled by a hash of their id and cut
    into blocks of ``block_docs``, which take the slots of ``schedule_blocks``.
    No document is dropped or repeated: once a source is used up, its slots
    stay empty and the others go on in proportion to their weights; what is
    left of the last source follows.  Sources without a weight or with one of
    0 come last.  A null source is a source like any other; repeated rows get
    places of their own; an empty table gives no rows.

    The number of slots is that of the longest-lasting source but one: its
    blocks divided by its share.  With square-root weights that is at most the
    number of blocks times the square root of the number of sources.

    Columns: doc_id, source, block (in its source), slot (null for the rest of the last source and without a weight),
    position (gapless from 0).
    """
    spark, kind = docs.sparkSession, docs.schema["source"].dataType.simpleString()
    counts = docs.groupBy("source").agg(F.count("*").alias("documents"))
    weights = counts.select("source", F.sqrt("documents").alias("weight")) if weights is None else weights
    weighted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
    # One row per source, however many documents there are.
    sources = weighted.join(counts.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).orderBy("source").collect()
    total = sum(s.weight for s in sources)
    lasting = sorted((math.ceil(s.documents / block_docs) * total / s.weight, i) for i, s in enumerate(sources))

    rows = docs.select("doc_id", "source", F.xxhash64("doc_id").alias("shuffle"))
    ranked = number_within(rows, ["source"], ["shuffle", "doc_id"], "rank").withColumn(
        "block", F.floor(F.col("rank") / block_docs))
    placed, rest = ranked.withColumn("slot", F.lit(None).cast("long")), F.lit(False)
    if sources:
        rest = F.col("source").eqNullSafe(F.lit(sources[lasting[-1][1]].source))
    if len(sources) > 1:
        names = F.lit([s.source for s in sources]).cast(f"array<{kind}>")
        slots = schedule_blocks(spark, [s.weight / total for s in sources], math.ceil(lasting[-2][0]) + 1).select(
            F.get(names, "number").alias("planned"), F.col("block").alias("planned_block"), "slot")
        placed = ranked.join(slots, F.col("source").eqNullSafe(F.col("planned")) & (F.col("block") == F.col("planned_block")), "left")
    stage = F.when(F.isnotnull("slot"), 0).when(rest, 1).otherwise(2)
    placed = placed.select("doc_id", "source", "block", "rank", "slot", stage.alias("stage"))
    return number_within(placed, [], ["stage", "slot", "source", "rank"], "position").drop("rank", "stage")
