"""Relational operators Spark lacks or that need care at scale.

* Quantified comparisons (``x >= ALL (S)``) become a one-row (or one-row per
  group) aggregate joined back on equality, so ties are kept and no window
  without a partition funnels a table into one task.
* Counts that keep empty groups aggregate the fact table first and then left
  join it to the parent, so the fact side shuffles only partial aggregates.
* Dense surrogate keys are assigned from range-partitioned, checkpointed data
  plus a tiny per-partition offset table, never with a global window.
* Ranks inside groups are taken the same way, so a group that holds most of
  the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.session import materialize


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def rows_at_extreme(df: DataFrame, value: str, how: str = "max", within: str | Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` equals the largest (or smallest) value, keeping ties.

    With ``within`` the extreme is taken per group.  Rows with a null value never
    qualify, and an empty input gives no rows.  The extreme is a partial
    aggregate (one row, or one row per group) joined back on equality.
    """
    keys = _cols(within)
    agg = F.max(value) if how == "max" else F.min(value)
    extreme = df.groupBy(*keys).agg(agg.alias(value)) if keys else df.agg(agg.alias(value))
    if not keys:
        extreme = F.broadcast(extreme)
    return df.join(extreme, on=[*keys, value], how="inner")


def with_missing_columns(rows: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """``rows`` with exactly the columns of ``schema``: those they lack hold their declared default, or null.

    A default fills absent columns only; a null in a column that is there stays null.
    """
    declared = defaults or {}
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(declared.get(f.name))).cast(f.dataType).alias(f.name)
                         for f in schema])


def counts_with_zero(parent: DataFrame, child: DataFrame, key: str | Sequence[str], name: str,
                     distinct: str | None = None) -> DataFrame:
    """Parent rows with the number of matching child rows (or distinct values), 0 when none."""
    keys = _cols(key)
    measure = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    counts = child.groupBy(*keys).agg(measure.alias(name))
    return parent.join(counts, on=keys, how="left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))


def not_in(df: DataFrame, column: str, values: DataFrame, value_column: str) -> DataFrame:
    """Rows whose ``column`` is provably absent from ``values``: SQL ``NOT IN`` semantics.

    One null among the values makes every test unknown, so the result is empty;
    a null in ``column`` is never provably absent from a non-empty set.  Built as
    an ordinary anti join plus a scalar existence test, which avoids the
    nested-loop plan Spark uses for a null-aware anti join it cannot broadcast.
    """
    candidates = values.select(F.col(value_column).alias("_v"))
    non_null = candidates.where(F.col("_v").isNotNull())
    absent = df.join(non_null, on=F.col(column) == F.col("_v"), how="left_anti")
    has_null = candidates.where(F.col("_v").isNull()).exists()
    is_empty = ~candidates.exists()
    return absent.where(is_empty | (~has_null & F.col(column).isNotNull()))


def dense_rank_ids(df: DataFrame, order_by: str, start: int | Column = 1, name: str = "rank_id",
                   partitions: int | None = None) -> DataFrame:
    """Add dense, repeatable ids ``start, start+1, ...`` following a unique ``order_by`` key.

    The rows are range-partitioned on the key and sorted inside each partition,
    then checkpointed so every later read sees the same partitions.  A row's id
    is its partition's offset (a running sum over the per-partition counts, one
    row per partition) plus its position inside the partition.  No step puts
    the whole table into one task.  ``start`` may be a scalar-subquery column.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(n, F.col(order_by)).sortWithinPartitions(order_by))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = tagged.join(F.broadcast(offsets), on="_part", how="inner")
    out = out.withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("long"))
    return out.drop("_mid", "_part", "_pos", "_offset")


def rank_within(df: DataFrame, within: str | Sequence[str], order_by: str | Sequence[str], name: str = "place",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3 ... in ``order_by`` order inside each value of ``within``, as ``row_number`` does.

    A window would gather each group in one task.  Here the rows are
    range-partitioned on group and order and checkpointed, so a large group
    lies in many neighbouring partitions.  A row's rank is its place in its
    partition plus the group's rows in earlier partitions, which come from one
    count per partition and group.  Rows tied on every key are ranked in an
    arbitrary but fixed order; nulls form a group of their own.
    """
    groups, keys = _cols(within), [*_cols(within), *_cols(order_by)]
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_mid", 33))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = tagged.groupBy(*groups, "_part").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_size"))
    shifts = shifts.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    same = F.col("r._part") == F.col("s._part")
    for g in groups:
        same = same & F.col(f"r.{g}").eqNullSafe(F.col(f"s.{g}"))
    rank = F.col("s._before") + F.col("r._mid") - F.col("s._first") + 1
    return tagged.alias("r").join(shifts.alias("s"), same).select(*[F.col(f"r.{c}") for c in df.columns], rank.alias(name))


def total_not_below_zero(df: DataFrame, key: str | Sequence[str], order_by: str, start: str, change: str,
                         name: str = "total") -> DataFrame:
    """Per key: ``start`` plus every ``change`` in ``order_by`` order, where each result below 0 becomes 0 at once.

    Raising a result to 0 raises all later ones alike, so the last one is the
    plain total less the lowest plain running total, if that is negative.
    ``start`` must be the same in all rows of a key; no column may be null.
    """
    keys = _cols(key)
    so_far = Window.partitionBy(*keys).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = df.withColumn("_running", F.col(start) + F.sum(change).over(so_far))
    return running.groupBy(*keys).agg(
        (F.max_by("_running", order_by) - F.least(F.min("_running"), F.lit(0))).alias(name))


def skip_rows(df: DataFrame, order_by: Sequence[str], n: int, partitions: int | None = None) -> DataFrame:
    """The rows after the first ``n`` in ``order_by`` order (SQL ``OFFSET n ROWS``), sorted.

    Spark's own offset without a limit gathers the sorted rows into one task.
    Here the rows are range-partitioned on the sort keys (equal keys share a
    partition) and sorted inside each partition; a row's global position is
    its partition's offset, from one count per partition, plus its position
    inside the partition.  Rows tied on every key are skipped in an arbitrary
    but fixed order, as ``OFFSET`` does.
    """
    if n < 0:
        raise ValueError("offset must be 0 or more")
    keys = [F.col(c) for c in order_by]
    if n == 0:
        return df.orderBy(*keys)
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    # The broadcast join keeps the range partitions and their order, so the
    # partitions read in index order are the rows in sort order.
    out = tagged.join(F.broadcast(offsets), on="_part", how="inner").where(F.col("_offset") + F.col("_pos") >= n)
    return out.sortWithinPartitions("_pos").drop("_mid", "_part", "_pos", "_offset")


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_by: str) -> DataFrame:
    """The row with the largest ``order_by`` per key, as a grouped ``max_by``.

    A partial aggregate, so a hot key is combined map-side instead of being
    gathered into one task.
    """
    keys = _cols(key)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max_by(packed, F.col(order_by)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in others])


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order_by: str) -> DataFrame:
    """The row with the smallest ``order_by`` per key, as a grouped ``min_by``."""
    keys = _cols(key)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.min_by(packed, F.col(order_by)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in others])
