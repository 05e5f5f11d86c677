"""Apportion monetary amounts so that the rounded shares sum exactly to the total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column, derive
from tallymill.functions.numbers import to_unscaled, divide_truncated
from tallymill.operators.joins import left_join_null_safe, sum_by_key
from tallymill.operators.scan import with_running_values
from tallymill.sources.scratch import checkpoint


def apportion(
    df: DataFrame,
    keys: Sequence[str],
    *,
    amount: str,
    weight: str,
    name: str,
    ties: Sequence[ColumnLike]
) -> DataFrame:
    """Add each row's share of `amount` as column `name`, using the largest remainder method.

    Every row must hold its key's full `amount`. Both `amount` and `weight` are decimals, and `weight`
    must be positive. Shares are proportional to weight and truncated toward zero at the amount's scale.
    Leftover minor units go one each to the rows with the largest exact remainders, with ties broken
    by `ties` ascending, nulls last. Each key's shares therefore sum to its amount, and each rounding
    error is less than one minor unit. Hot keys are split across tasks.
    """
    amount_type = df.schema[amount].dataType
    weighted = checkpoint(
        derive(df, _weight=to_unscaled(weight, df.schema[weight].dataType.scale))
    )
    numerator = to_unscaled(F.abs(amount), amount_type.scale) * F.col("_weight")
    total_weight = F.col("_total")
    truncated = derive(
        left_join_null_safe(
            weighted, sum_by_key(weighted, keys, "_weight", "_total"), keys
        ),
        _units=divide_truncated(numerator, total_weight),
        _remainder=numerator % total_weight,
    ).transform(checkpoint)

    order_by = [
        F.desc("_remainder"),
        *(as_column(tiebreaker).asc_nulls_last() for tiebreaker in ties),
    ]
    ranked = with_running_values(truncated, keys, order_by, sums={"_rank": "1"})
    # Per key, the sum of the remainders equals the total weight times the number of leftover units.
    units = F.col("_units") + F.expr("int(_rank * _total < _remainders)")
    share = F.when(F.col(amount) < 0, -units).otherwise(units) / 10**amount_type.scale
    joined = left_join_null_safe(
        ranked, sum_by_key(truncated, keys, "_remainder", "_remainders"), keys
    )
    return joined.select(*df.columns, share.cast(amount_type).alias(name))
