"""Deduplication by key and filtering to a table's latest load.

Spark optimizes a filter on a window's first row into a per-key limit that each task applies before
the shuffle. Each task therefore shuffles at most one row for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the row with the smallest `order` values for each key, nulls last."""
    return _top_row_per_key(
        df, keys, [as_column(column).asc_nulls_last() for column in order]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the row with the largest `order` values for each key, nulls last."""
    return _top_row_per_key(
        df, keys, [as_column(column).desc_nulls_last() for column in order]
    )


def filter_latest_load(df: DataFrame, loaded_at: str) -> DataFrame:
    """Return all rows from the latest load, for tables where every load is a full snapshot."""
    return df.filter(F.col(loaded_at) == df.agg(F.max(loaded_at)).scalar())


def _top_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. `keys` are listed from coarse to fine and reversed for a faster sort."""
    row_number = F.row_number().over(
        Window.partitionBy(*reversed(keys)).orderBy(*order)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
