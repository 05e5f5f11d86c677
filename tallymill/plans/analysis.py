"""SQL access to stored warehouse tables by name, from any session and without a metastore."""

from pyspark.sql import DataFrame

from tallymill.plans.storage import Target
from tallymill.sources.literals import create_dataframe

_LISTING_SCHEMA = "table_name string, column_count int, bucket_keys array<string>, bucket_count int, location string"


def register_tables(target: Target, *, restricted: bool = False) -> DataFrame:
    """Register the stored tables in the session catalog and list them with their bucket specs.

    Tables are named `<area>.<table>`, unless the target publishes the area under another schema. Tables with
    personal data are registered only if `restricted` is set. Raises `FileNotFoundError` if there are no tables.
    """
    tables = [
        table
        for store in target.named_stores(restricted=restricted)
        for table in store.name_stored()
    ]
    if not tables:
        raise FileNotFoundError(f"There are no tables in {target.location}")
    rows = [
        (
            name,
            len(columns),
            bucket_spec and bucket_spec.keys,
            bucket_spec and bucket_spec.count,
            location,
        )
        for name, columns, bucket_spec, location in tables
    ]
    return create_dataframe(target.spark, rows, _LISTING_SCHEMA)


def select(target: Target, query: str, *, restricted: bool = False) -> DataFrame:
    """Run a SQL query against the tables from `register_tables`, wrapped in a subquery to keep it read-only."""
    register_tables(target, restricted=restricted)
    return target.spark.sql(f"SELECT * FROM (\n{query.rstrip().removesuffix(';')}\n)")
