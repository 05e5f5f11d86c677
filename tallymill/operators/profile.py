"""Profiling metrics for stored tables, used in the audit that each job returns."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHECKSUM_EXPRS = {
    "string": "length({})",
    "array": "array_size({})",
    "date": "unix_date({})",
    "timestamp": "unix_seconds({})",
    "timestamp_ntz": "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {})",
}


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def count_rows(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return one `row_count` per table, with the table name in `label_column`."""
    return union_all(
        df.select(F.lit(name).alias(label_column), F.expr("count(*) AS row_count"))
        for name, df in tables.items()
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts for every column of every table, scanning each table once."""

    def profile_table(table_name: str, rows: DataFrame) -> DataFrame:
        null_counts_sql = ", ".join(
            f"'{name}', count(*) - count(`{name}`)" for name in rows.columns
        )
        return rows.selectExpr(
            "count(*) AS row_count", f"map({null_counts_sql}) AS nulls"
        ).select(
            F.lit(table_name).alias("table_name"),
            F.expr("explode(nulls) AS (column_name, null_count)"),
            "row_count",
        )

    profiles = union_all(
        profile_table(table_name, df) for table_name, df in tables.items()
    )
    return profiles.selectExpr("table_name", "column_name", "row_count", "null_count")


def profile_columns(
    rows: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count`, `null_count` and `checksum` for each of `columns` per group, in a single pass.

    The checksum sums numeric values, string and array lengths, booleans (true as 1), epoch days for
    dates and epoch seconds for timestamps. It is 0 if there are no non-null values.
    """
    base_types = {
        name: re.match("[a-z_]+", data_type)[0] for name, data_type in rows.dtypes
    }
    metrics_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS row_count, count(*) - count(`{name}`) AS null_count, "
        f"ifnull(sum(double({_CHECKSUM_EXPRS.get(base_types[name], '{}').format(f'`{name}`')})), 0) AS checksum)"
        for name in columns
    )
    return (
        rows.groupBy(*group_by)
        .agg(F.expr(f"array({metrics_sql}) AS figures"))
        .select(*group_by, F.inline("figures"))
    )


def totals_by_value(
    rows: DataFrame, columns: Sequence[str], group_by: str, amount: str
) -> DataFrame:
    """Count rows and sum the absolute `amount` per `group_by` and value (cast to string) of each of `columns`."""
    string_df = rows.selectExpr(
        group_by,
        f"abs({amount}) AS size",
        *(f"string({name}) AS {name}" for name in columns),
    )
    grouped = string_df.unpivot(
        [group_by, "size"], list(columns), "column_name", "value"
    ).groupBy("column_name", group_by, "value")
    return grouped.agg(
        F.expr("count(*) AS row_count"), F.expr("ifnull(sum(size), 0) AS abs_total")
    )


def compute_control_totals(rows: DataFrame, amount: str, **groups: Column) -> DataFrame:
    """Group by the named `groups` and return `row_count` and `control_total` (the sum of `amount`, or 0 if null)."""
    grouped = rows.groupBy(*(column.alias(name) for name, column in groups.items()))
    return grouped.agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"ifnull(double(sum({amount})), 0) AS control_total"),
    )
