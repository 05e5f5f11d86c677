"""Join per-key values back to rows, avoiding window functions that would send a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.scratch import checkpoint_with_metrics

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(
    dimension: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Checkpoint a derived dimension and add a broadcast hint if it fits within `max_rows` and `max_bytes`.

    Spark cannot estimate the size of a derived table and would otherwise shuffle the fact table first.
    """
    dimension, size = checkpoint_with_metrics(
        dimension,
        rows="count(*)",
        bytes="coalesce(sum(octet_length(string(struct(*)))), 0)",
    )
    return (
        F.broadcast(dimension)
        if size["rows"] <= max_rows and size["bytes"] <= max_bytes
        else dimension
    )


def left_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `lookup_df`, which must have one row per key, using null-safe equality.

    A null-safe join reshuffles an aggregated side instead of reusing its partitioning, which
    lets adaptive query execution (AQE) split a skewed key in `df` across tasks.

    Pass `keys` from least to most specific. They are compared in reverse order, which sorts faster.
    """
    key_aliases = {key: f"_attached_{key}" for key in reversed(keys)}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), "left"
    )
    return joined.drop(*key_aliases.values())


def sum_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Group by `keys` and return the sum of `value_col` as column `name`."""
    return df.groupBy(*keys).agg(F.sum(value_col).alias(name))


def allocate(
    df: DataFrame,
    amounts: DataFrame,
    keys: Sequence[str],
    *,
    amount: str,
    weight: str,
    name: str,
) -> DataFrame:
    """Allocate each key's `amount` across its rows in proportion to `weight`.

    Each row gets the key's full `amount` (0 if the key is missing from `amounts`) and its own share in
    column `name`. The share is 0 unless the key's total weight is positive. `df` is read twice.
    """
    totals = sum_by_key(df, keys, weight, "_weight").join(amounts, list(keys), "left")
    share = F.expr(f"IF(_weight > 0, {amount} * {weight} / _weight, 0)")
    return (
        left_join_null_safe(df, totals.fillna(0, [amount]), keys)
        .withColumn(name, share)
        .drop("_weight")
    )
