"""Skew-tolerant row numbering and ranking within groups.

`row_number()` and `rank()` sort an entire group in one task. These operators return the same results
but only run windows over small groups or over aggregates of large ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive, parse_expressions
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.sources.scratch import checkpoint, checkpoint_with_metrics

POSITION = "position"
MAX_WINDOW_ROWS = 100_000


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, sorted by `order`. `df` is computed once.

    Groups of up to `max_window_rows` rows use a window, which takes one shuffle. Larger groups are
    range-partitioned into slices. This affects the query plan but not the result.
    """
    # The hash is logically redundant, but it short-circuits most comparisons and distributes groups evenly.
    hashed_df = checkpoint(df.withColumn("_hash", F.xxhash64(*keys)))
    group_sizes = hashed_df.groupBy("_hash").count()
    hot_keys, metrics = checkpoint_with_metrics(
        group_sizes.filter(F.col("count") > max_window_rows), groups="count(*)"
    )
    if not metrics["groups"]:
        return _number_with_window(hashed_df, keys, order)
    small_groups, large_groups = (
        hashed_df.join(F.broadcast(hot_keys), "_hash", how)
        for how in ("left_anti", "left_semi")
    )
    return _number_with_window(small_groups, keys, order).unionByName(
        _number_in_slices(large_groups, keys, order)
    )


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    rank_by: str,
    *,
    descending: bool = False,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `position`, the rank within each group: 1 plus the number of strictly preceding rows, nulls last.

    `rank_by` should be a low-cardinality column, such as a date, period or day count, so that even
    large groups have few distinct values to rank. `totals` maps output column names to the columns
    to sum over each group. `df` is read twice.
    """
    totals = totals or {}
    sum_exprs = [f"sum({column}) AS {name}" for name, column in totals.items()]
    value_counts = df.groupBy(*keys, rank_by).agg(
        *parse_expressions("count(*) AS _rows", *sum_exprs)
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(
        F.desc_nulls_last(rank_by) if descending else F.asc_nulls_last(rank_by)
    )
    ranks = value_counts.select(
        *keys,
        rank_by,
        (F.sum("_rows").over(ordered_window) - F.expr("_rows - 1")).alias(POSITION),
        *(F.sum(name).over(group_window).alias(name) for name in totals),
    )
    return left_join_null_safe(df, broadcast_if_small(ranks), [*keys, rank_by])


def _number_with_window(
    hashed_df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy("_hash", *keys).orderBy(*order))
    return hashed_df.withColumn(POSITION, position.cast("bigint")).drop("_hash")


def _number_in_slices(
    hashed_df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Number the rows of large groups by range-partitioning them into consecutive slices.

    A row's position is its row number within its slice plus the group's row count in earlier slices. Range
    boundaries are sampled, so the sorted rows are checkpointed to ensure counts and rows use the same slices.
    """
    sliced_df = derive(
        hashed_df.orderBy("_hash", *keys, *order),
        _slice="spark_partition_id()",
        _row="monotonically_increasing_id()",
    ).transform(checkpoint)
    slice_keys = ["_slice", *keys, "_hash"]
    slice_stats = sliced_df.groupBy(*slice_keys).agg(
        *parse_expressions("count(*) AS _rows", "max(_row) AS _last_row")
    )
    last_position = F.sum("_rows").over(
        Window.partitionBy("_hash", *keys).orderBy("_slice")
    )
    offsets = slice_stats.select(
        *slice_keys, (last_position - F.col("_last_row")).alias("_shift")
    )
    numbered_df = left_join_null_safe(sliced_df, offsets, slice_keys).withColumn(
        POSITION, F.expr("_row + _shift")
    )
    return numbered_df.drop("_hash", "_slice", "_row", "_shift")
