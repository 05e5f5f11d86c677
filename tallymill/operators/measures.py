"""Aggregate expression builders for computing wide reports in a single pass."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from tallymill.functions.columns import parse_expressions
from tallymill.functions.periods import PeriodWindows


def sum_columns(columns: Iterable[str], *, empty: int | None = 0) -> list[Column]:
    """Return a sum per column, aliased to the column's name. Null sums default to `empty`."""
    return parse_expressions(
        *(f"{_build_sum_expr(name, empty)} AS {name}" for name in columns)
    )


def conditional_sums(
    value: str, conditions: dict[str, str], *, empty: int | None = 0
) -> list[Column]:
    """Return one sum of `value` per named SQL condition. Null sums default to `empty`."""
    return parse_expressions(
        *(
            f"{_build_sum_expr(f'IF({condition}, {value}, NULL)', empty)} AS `{name}`"
            for name, condition in conditions.items()
        )
    )


def period_sums(
    value: str, period_column: str, windows: PeriodWindows, *, empty: int | None = 0
) -> list[Column]:
    """Return one sum of `value` per named period window."""
    conditions = {
        name: f"{period_column} BETWEEN {start} AND {end}"
        for name, (start, end) in windows.items()
    }
    return conditional_sums(value, conditions, empty=empty)


def pivot_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_column: str,
    value: str,
    *,
    newest_first: bool = False,
) -> DataFrame:
    """Pivot to one row per key, with a zero-filled `<value>_<period>` column for each period in the data.

    Only the distinct periods are collected to the driver, to name the columns. `df` is read twice.
    """
    period_rows = df.select(period_column).dropna().distinct().collect()
    periods = sorted((row[period_column] for row in period_rows), reverse=newest_first)
    if not periods:
        return df.select(*keys).distinct()
    windows = {f"{value}_{period}": (period, period) for period in periods}
    return df.groupBy(*keys).agg(*period_sums(value, period_column, windows))


def _build_sum_expr(value: str, empty: int | None) -> str:
    return f"sum({value})" if empty is None else f"ifnull(sum({value}), {empty})"
