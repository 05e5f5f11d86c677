"""Arithmetic on amounts."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnLike, as_column, is_in

# Sums that should cancel out leave floating-point error, so values this small are treated as zero.
EPSILON = 1e-6
HALF_CENT = 0.005

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two values, returning null if the denominator is within `EPSILON` of zero."""
    denominator = as_column(denominator)
    return F.when(
        F.abs(denominator) > EPSILON, F.try_divide(as_column(numerator), denominator)
    )


def round_to_cents(amount: ColumnLike) -> Column:
    """Round an amount to two decimal places, so that summation order cannot affect a ranking.

    Rounding to six places first keeps floating-point error from changing how an exact half cent rounds.
    """
    return F.round(F.round(as_column(amount), 6), 2)


def negate_for_kinds(
    amount: ColumnLike, kind: ColumnLike, negated_kinds: Iterable[str]
) -> Column:
    """Negate `amount` where `kind` is in `negated_kinds`."""
    amount = as_column(amount)
    return F.when(is_in(kind, negated_kinds), F.negative(amount)).otherwise(amount)


def to_unscaled(amount: ColumnLike, scale: int) -> Column:
    """Return a decimal's unscaled integer value at `scale`. Spark multiplies these without rounding."""
    return (as_column(amount) * 10**scale).cast(_INTEGER_DECIMAL_TYPE)


def divide_truncated(numerator: Column, denominator: Column) -> Column:
    """Divide integer decimals beyond the range of DIV, truncating toward zero; null on division by zero."""
    return F.try_divide(
        numerator - F.try_mod(numerator, denominator), denominator
    ).cast(_INTEGER_DECIMAL_TYPE)


def divide_half_up(numerator: Column, denominator: Column) -> Column:
    """Divide like `divide_truncated`, but round half away from zero."""
    rounding_offset = F.when(numerator < 0, -F.abs(denominator)).otherwise(
        F.abs(denominator)
    )
    return divide_truncated(2 * numerator + rounding_offset, 2 * denominator)
