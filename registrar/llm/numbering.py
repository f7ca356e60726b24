"""Gapless row numbers inside groups, computed without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.session import materialize


def number_within(rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... in ``order`` inside each value of ``groups``.

    The rows are range-partitioned on groups and order, so a group that holds
    most of the table is spread over many tasks.  A row's number is its place
    in its partition plus the group's rows in earlier partitions, which come
    from one count per partition and group.  Rows tied on every column are
    numbered in an arbitrary but fixed order; null groups form one group.
    """
    keys = [*groups, *order]
    placed = materialize(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        placed.groupBy(*groups, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
        .select(*[F.col(g).alias(f"_group_{g}") for g in groups], "_part",
                (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    same: Column = part == F.col("_part")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_group_{g}"))
    return placed.join(shifts, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name))
