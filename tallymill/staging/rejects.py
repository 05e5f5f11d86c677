"""Report data quality errors that ingestion and staging silently ignore, with the export line to fix for each."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.concurrency import map_concurrently
from tallymill.functions.columns import derive, case_when
from tallymill.ingest import erp
from tallymill.sources.landing import (
    LandingFolder,
    LoadRejectedError,
    append_separator,
    parse_fields,
)
from tallymill.sources.literals import create_dataframe
from tallymill.sources.records import count_fields
from tallymill.sources.tables import SOURCE
from tallymill.staging.erp import DeclaredColumn
from tallymill.staging.spec import TEXT, FLAG_DEFAULT_FALSE, PASSTHROUGH

# The first matching rule determines a record's reject reason.
RECORD_REJECT_RULES = {
    "record IS NULL": "OVERSIZED_RECORD",
    "is_unclosed": "UNCLOSED_QUOTE",
    "n_fields < n_columns": "SHORT_RECORD",
    "n_fields > n_columns": "LONG_RECORD",
}
BAD_VALUE = "BAD_VALUE"

_PERMISSIVE_PARSERS = (TEXT, PASSTHROUGH, FLAG_DEFAULT_FALSE)
_LOCATION_COLUMNS = ["table_name", SOURCE, "file_path", "part", "line_number"]


class _FileLayout(NamedTuple):
    """File metadata, including the position, header and data type of each field to validate."""

    table_name: str
    source: str
    file_path: str
    n_columns: int
    checks: list[tuple[int, str, str]]


_FILE_LAYOUT_SCHEMA = (
    f"table_name string, {SOURCE} string, file_path string, n_columns int, "
    "checks array<struct<position: int, header_name: string, data_type: string>>"
)


def find_rejects(
    landing: LandingFolder,
    tables: Sequence[str],
    declared: Mapping[str, Sequence[DeclaredColumn]],
) -> DataFrame:
    """Validate the snapshots that a load of `tables` would ingest, and return one row per error.

    `flaw` is the reject reason. BAD_VALUE marks a non-blank value that staging parses to null, and is
    reported with its `header_name`, declared `data_type` and raw `value`. Those columns are null for
    record-level errors (`RECORD_REJECT_RULES`). `line_number` is the 1-based line where the record
    starts within its file, or within the named `part` if the export is a directory.

    File layouts are joined to the records as a DataFrame, so the plan has one parser per data type
    regardless of the number of tables and columns. Of the records, only multiline ones are shuffled.
    """
    layouts = list(_iter_file_layouts(landing, tables, declared))
    if not layouts:
        raise LoadRejectedError("There are no ERP snapshots to check")
    max_fields = max(layout.n_columns for layout in layouts) + 1
    records_df = derive(
        landing.records(
            [layout.file_path for layout in layouts], erp.SEPARATOR, numbered=True
        ),
        file_path="export",
        n_fields=count_fields(F.col("record"), erp.SEPARATOR),
        record=append_separator(F.col("record"), erp.SEPARATOR),
    )
    parsed_df = records_df.join(
        create_dataframe(landing.spark, layouts, _FILE_LAYOUT_SCHEMA), "file_path"
    ).select(
        *_LOCATION_COLUMNS,
        "checks",
        case_when(RECORD_REJECT_RULES.items()).alias("flaw"),
        parse_fields("record", max_fields, erp.SEPARATOR),
    )
    # A null check represents a record-level error.
    checks_df = derive(
        derive(
            parsed_df,
            check="explode(IF(flaw IS NULL, checks, array_append(checks, NULL)))",
        ),
        value=F.elt(
            F.col("check.position"), *(F.col(f"_{i}") for i in range(max_fields))
        ),
    )
    value = F.col("value")
    parsers = {
        column.data_type: column.parser()
        for columns in declared.values()
        for column in columns
    }
    parses_to_null = case_when(
        (F.col("check.data_type") == data_type, parser(value).isNull())
        for data_type, parser in parsers.items()
    )
    rejects_df = checks_df.filter(
        F.isnull("check") | (TEXT(value).isNotNull() & parses_to_null)
    )
    return rejects_df.selectExpr(
        *_LOCATION_COLUMNS,
        f"IF(check IS NULL, flaw, '{BAD_VALUE}') AS flaw",
        "check.header_name",
        "check.data_type",
        "value",
    )


def _iter_file_layouts(
    landing: LandingFolder,
    tables: Sequence[str],
    declared: Mapping[str, Sequence[DeclaredColumn]],
) -> Iterator[_FileLayout]:
    table_names = dict.fromkeys(table.upper() for table in tables)
    for table, snapshots in map_concurrently(
        landing.spark, table_names, lambda name: erp.find_snapshots(landing, name)
    ).items():
        columns_to_check = {
            erp.column_name(column.header_name): (column.header_name, column.data_type)
            for column in declared.get(table, ())
            if column.parser() not in _PERMISSIVE_PARSERS
        }
        for snapshot in snapshots:
            if snapshot.status == erp.LOADED:
                file_columns = map(erp.column_name, snapshot.header)
                checks = [
                    (position, *columns_to_check[name])
                    for position, name in enumerate(file_columns, 1)
                    if name in columns_to_check
                ]
                yield _FileLayout(
                    table, snapshot.source, snapshot.path, len(snapshot.header), checks
                )
