"""Building blocks for column expressions: CASE WHEN rules, buckets, map lookups and sort keys."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Parse a string as a SQL expression, or return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def derive(df: DataFrame, /, **columns: ColumnLike) -> DataFrame:
    """Add or replace columns, evaluating each against the existing columns of `df`."""
    return df.withColumns({name: as_column(value) for name, value in columns.items()})


def parse_expressions(*exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns, for DataFrame methods that do not accept SQL strings."""
    return [F.expr(expr) for expr in exprs]


def is_in(value: ColumnLike, allowed: Iterable[Any]) -> Column:
    """Return whether `value` is in `allowed`."""
    return as_column(value).isin(list(allowed))


def case_when(rules: Iterable[tuple[ColumnLike, Any]], default: Any = None) -> Column:
    """Return the result of the first matching (condition, result) rule, or `default` if none matches."""
    case_expr = None
    for condition, result in rules:
        when = F.when if case_expr is None else case_expr.when
        case_expr = when(as_column(condition), result)
    if case_expr is None:
        return F.lit(default)
    return case_expr if default is None else case_expr.otherwise(default)


def map_lookup(key: ColumnLike, mapping: Mapping[str, Any], value_type: str) -> Column:
    """Look up `key` in a small mapping, returning null if it is missing."""
    # Serializing to JSON sends the mapping to the JVM in one call, and Spark then constant-folds it.
    mapping_json = json.dumps(
        {name: value for name, value in mapping.items() if name is not None}
    )
    return F.try_element_at(
        F.from_json(F.lit(mapping_json), f"map<string,{value_type}>"), as_column(key)
    )


def bucketize(
    value: ColumnLike, upper_bounds: Mapping[str, int], overflow_label: str
) -> Column:
    """Return the label of the first bucket whose upper bound is at least `value`, preserving nulls."""
    value = as_column(value)
    bucket_rules = [(value <= bound, label) for label, bound in upper_bounds.items()]
    return case_when([*bucket_rules, (value.isNotNull(), overflow_label)])


def pinned_sort_key(
    value: ColumnLike, first: Sequence[str] = (), last: Sequence[str] = ()
) -> Column:
    """Build a sort key that orders the listed values first or last and ranks all others equally."""
    ranks = {name: rank for rank, name in enumerate(first, start=-len(first))}
    ranks |= {name: rank for rank, name in enumerate(last, start=1)}
    return F.coalesce(map_lookup(value, ranks, "int"), F.lit(0))
