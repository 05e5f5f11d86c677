"""Skew-tolerant running aggregates (prefix scans) within ordered groups.

A window sorts an entire group in one task, so large groups are range-partitioned into consecutive slices.
A window over the per-slice aggregates gives each slice its starting values, and the row-level window
only spans a single slice.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column, derive
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.sources.scratch import checkpoint, checkpoint_with_metrics

SLICE_ROWS = 1_000_000


def with_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    *,
    sums: Mapping[str, ColumnLike] | None = None,
    lasts: Mapping[str, ColumnLike] | None = None,
    size: ColumnLike = "1",
    slice_size: int | None = None,
) -> DataFrame:
    """Add running aggregates over each group's preceding rows in `order`, excluding the current row.

    Each entry in `sums` adds a running total, which defaults to 0. Each entry in `lasts` adds the
    last preceding non-null value. Null keys form their own group, and ties in `order` are broken
    arbitrarily. If `keys` is empty, all rows form one group.

    A group is split into slices if the total `size` of its rows exceeds `slice_size` (default `SLICE_ROWS`).
    This affects the query plan but not the result. `rows` is read up to three times.
    """
    sums = sums or {}
    lasts = lasts or {}
    slice_size = slice_size or SLICE_ROWS
    rows = derive(rows, **sums, **lasts)
    order = list(map(as_column, order))
    group_sizes = rows.groupBy(*keys).agg(F.sum(as_column(size)).alias("_size"))
    hot_keys, metrics = checkpoint_with_metrics(
        group_sizes.filter(F.col("_size") > slice_size), size="sum(_size)"
    )
    if not metrics["size"]:
        return _scan_exclusive(rows, keys, order, sums, lasts)
    num_slices = math.ceil(metrics["size"] / slice_size)
    if not keys:
        return _scan_in_slices(
            _assign_slices(rows, order, num_slices), keys, sums, lasts
        )
    flagged_df = left_join_null_safe(rows, broadcast_if_small(hot_keys), keys)
    sliced_df = _assign_slices(
        flagged_df.filter("_size IS NOT NULL"), [*keys, *order], num_slices
    )
    small_groups = _scan_exclusive(
        flagged_df.filter("_size IS NULL"), keys, order, sums, lasts
    )
    return small_groups.unionByName(_scan_in_slices(sliced_df, keys, sums, lasts)).drop(
        "_size"
    )


def _scan_exclusive(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Collection[str],
    lasts: Collection[str],
) -> DataFrame:
    """Replace the `sums` and `lasts` columns with their aggregates over the preceding rows."""
    window = (
        Window.partitionBy(*reversed(keys))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {name: F.zeroifnull(F.sum(name).over(window)) for name in sums}
    return rows.withColumns(
        running_totals
        | {name: F.last(name, ignorenulls=True).over(window) for name in lasts}
    )


def _assign_slices(
    rows: DataFrame, order: Sequence[Column | str], num_slices: int
) -> DataFrame:
    """Add `_slice` and `_row` IDs, both ascending in `order`.

    Rows first get a unique ID so that ties can be split across partitions. IDs and sampled range
    boundaries could change on a task retry, so both steps are checkpointed.
    """
    sort_keys = [*order, "_row"]
    indexed_df = checkpoint(rows.withColumn("_row", F.monotonically_increasing_id()))
    partitioned_df = indexed_df.repartitionByRange(
        num_slices, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return checkpoint(
        derive(
            partitioned_df,
            _slice="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
    )


def _scan_in_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sums: Collection[str],
    lasts: Collection[str],
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    slice_stats = sliced_df.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col("_row"))).alias(name)
            for name in lasts
        ),
    )
    prefix_df = _scan_exclusive(slice_stats, keys, [F.col("_slice")], sums, lasts)
    carry_df = broadcast_if_small(
        prefix_df.select(*slice_keys, F.struct(*sums, *lasts).alias("_carried"))
    )
    result_df = derive(
        _scan_exclusive(
            left_join_null_safe(sliced_df, carry_df, slice_keys),
            slice_keys,
            [F.col("_row")],
            sums,
            lasts,
        ),
        **{name: f"{name} + _carried.{name}" for name in sums},
        **{name: f"coalesce({name}, _carried.{name})" for name in lasts},
    )
    return result_df.drop("_slice", "_row", "_carried")
