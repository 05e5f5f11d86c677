"""Builders for small test inputs. All names and amounts in the tests are synthetic."""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from tallymill.plans.warehouse import REPORTING_TIME, Warehouse
from tallymill.sources.landing import LandingFolder
from tallymill.sources.literals import create_dataframe
from tallymill.sources.tables import SCHEMAS
from tests.comparison import Rows, assert_same_rows

Record = Mapping[str, Any]


def table(spark: SparkSession, name: str, records: list[Record]) -> DataFrame:
    """Build an input table from partial records, filling omitted columns with nulls."""
    schema = StructType.fromDDL(SCHEMAS[name])
    assert {key for record in records for key in record} <= set(schema.names)
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }

    def get_value(record: Record, column: str) -> Any:
        value = record.get(column)
        return (
            Decimal(str(value))
            if column in decimal_columns and value is not None
            else value
        )

    rows = [
        [get_value(record, column) for column in schema.names] for record in records
    ]
    return create_dataframe(spark, rows, SCHEMAS[name])


class InMemoryTables:
    """A table provider backed by in-memory records. Unspecified tables are empty."""

    def __init__(self, spark: SparkSession, **records: list[Record]):
        self._spark = spark
        self._records = records

    def read(self, name: str) -> DataFrame:
        return table(self._spark, name, self._records.get(name, []))


def entry(
    list_name: str, code: str | None = None, source: str | None = None, **values: Any
) -> Record:
    """Build a record for the lookups table."""
    return {"list_name": list_name, "code": code, "source_database": source, **values}


BASIC_LOOKUPS = [
    entry("source", source="US", label="USA", category="USD"),
    entry("source", source="HK", label="ASIA", category="USD"),
    entry("source", source="CN", label="ASIA", category="RMB"),
    entry("source", source="EU", label="EUROPE", category="EUR"),
    # Treat a pound as half a kilogram to keep the test arithmetic simple.
    *(
        entry("unit", code, factor=factor)
        for code, factor in {"E": 1, "KG": 1, "LB": 2}.items()
    ),
]


def make_warehouse(
    spark: SparkSession, now: datetime = REPORTING_TIME, **records: list[Record]
) -> Warehouse:
    """Build a warehouse from the given records and `BASIC_LOOKUPS`."""
    tables = InMemoryTables(
        spark, **records | {"lookups": [*BASIC_LOOKUPS, *records.get("lookups", [])]}
    )
    return Warehouse(tables, tables, now)


def write_landing_folder(
    spark: SparkSession, folder: Path, files: Mapping[str, str]
) -> LandingFolder:
    """Write a landing folder. `|` in ERP files becomes the field delimiter; names ending in `/` are directories."""
    for name, text in files.items():
        path = folder / name
        (path if name.endswith("/") else path.parent).mkdir(parents=True, exist_ok=True)
        if not name.endswith("/"):
            path.write_bytes(
                (
                    text.replace("|", "\x01") if name.startswith("erp/") else text
                ).encode()
            )
    return LandingFolder(spark, str(folder))


def assert_rows(df: DataFrame, columns: str, expected: Rows) -> None:
    """Assert that the space-separated `columns` of `df` contain exactly the `expected` rows, in any order."""
    assert_same_rows(df.select(*columns.split()).collect(), expected)
