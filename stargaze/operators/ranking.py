"""Exact running totals in a column's order, without one task per group.

A running sum "in score order within each group" is usually written as a
window partitioned by the group, which puts a whole group into one task.
Here the rows are cut into slices by a range partitioning on group and
order, so a large group is spread over many slices and small ones share one.
What a group holds in its earlier slices enters each slice as one extra row
ahead of the others, and the running sum is an ordinary window per group and
slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.sources.storage import checkpointed


def join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on columns of the same name, NULL matching NULL, keeping one copy."""
    if not cols:
        raise ValueError("join_on needs at least one key column")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def running_totals(
    df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str], slices: int | None = None
) -> DataFrame:
    """Add ``{v}_before``: the sum of ``v`` over rows of the same group that
    come earlier in ``order_col`` order.

    Rows must be unique on (group_cols, order_col), as after a group-by on
    those columns. Ties are therefore impossible and "earlier" means a
    strictly smaller order value. ``slices`` defaults to the session's shuffle
    partitions, merged where they are small. The sliced rows are checkpointed:
    ``df`` is computed once, and all later steps see the same slices.
    """
    order = [*group_cols, order_col]
    ranged = df.repartitionByRange(*([slices] if slices else []), *order)
    sliced = checkpointed(ranged.withColumn("_slice", F.spark_partition_id()))
    # One row per slice and group: each slice but the last ends at most one group that goes on.
    sums = sliced.groupBy(*group_cols, "_slice").agg(*[F.sum(v).alias(v) for v in value_cols])
    earlier_slices = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*group_cols, "_slice", *[F.sum(v).over(earlier_slices).alias(v) for v in value_cols])
    rows = sliced.withColumn("_carried", F.lit(False)).unionByName(
        carried.withColumn("_carried", F.lit(True)), allowMissingColumns=True
    )
    earlier = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(F.desc("_carried"), order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = rows.withColumns({f"{v}_before": F.coalesce(F.sum(v).over(earlier), F.lit(0)) for v in value_cols})
    return totals.where(~F.col("_carried")).drop("_slice", "_carried")
