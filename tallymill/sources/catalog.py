"""Persisted tables registered in the Spark catalog, with optional bucketing for frequent joins."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.concurrency import map_concurrently
from tallymill.sources.store import TableStore, partition_overwrite_writer

# Dropping a schema deletes its directory, so point it at an empty one next to the tables.
_SCHEMA_FOLDER = "_schema"
# The bucket spec is kept in the first column's metadata, so it is stored in the files and replaced with the data.
_BUCKET_METADATA = "buckets"
_BUCKET_FILE_PATTERN = re.compile(r"_\d{5,}\.")


class TableNameConflictError(Exception):
    """Raised when a table name belongs to a catalog entry that must not be replaced."""


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing into `count` sorted buckets by `keys`. Tables with the same spec join on `keys` without a shuffle."""

    keys: Sequence[str]
    count: int

    def clause(self) -> str:
        keys = ", ".join(self.keys)
        return f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS"


class CatalogEntry(NamedTuple):
    """Catalog metadata for a persisted table."""

    name: str
    columns: StructType
    buckets: BucketSpec | None
    location: str


class CatalogStore(TableStore):
    """A `TableStore` whose tables can be queried as `<schema>.<name>`.

    Tables are registered as external, so a failed write preserves the existing data, and dropping a
    table or a schema created here deletes no data. Without a metastore, registrations last only for
    the session; use `name_stored` to register the tables again in a new one.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str):
        if not re.fullmatch(r"\w+", schema):
            raise ValueError(f"{schema!r} is no name for a schema")
        super().__init__(spark, location)
        self._schema = schema

    def replace(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite a table's data, schema and bucketing, and return it as read from the catalog.

        Names of views and managed tables are rejected, since dropping them would lose their contents.
        """
        self._claim(name, from_elsewhere=True)
        self._create_schema()
        if buckets is None or not self._swap_in(
            name, df, lambda *args: self._write_buckets(*args, buckets)
        ):
            super().replace(name, df if buckets is None else df.limit(0))
            buckets = None
        self._name(name, df.schema, buckets)
        return self._spark.table(self._qualified(name))

    def name_stored(self) -> list[CatalogEntry]:
        """Register every table in the store, taking its schema and bucketing from file metadata. Reads no rows.

        Raises `TableNameConflictError` if a name is already registered for anything but these files.
        """

        def register_table(name: str) -> CatalogEntry:
            self._claim(name, from_elsewhere=False)
            columns = self.read(name).schema
            # A table derived from a bucketed one can inherit its metadata, so check the file names for bucket IDs.
            is_bucketed = all(
                map(
                    _BUCKET_FILE_PATTERN.search,
                    self._folder.data_files(self._rows_path(name)),
                )
            )
            bucket_metadata = (
                columns[0].metadata.get(_BUCKET_METADATA) if is_bucketed else None
            )
            return self._name(
                name,
                columns,
                BucketSpec(**bucket_metadata) if bucket_metadata else None,
            )

        self._create_schema()
        return list(
            map_concurrently(self._spark, self.names(), register_table).values()
        )

    def _create_schema(self) -> None:
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self._schema}` LOCATION ?",
            [self._folder.uri(_SCHEMA_FOLDER)],
        )

    def _claim(self, name: str, *, from_elsewhere: bool) -> None:
        """Check that `name` is unused or refers to an external table.

        An existing table must also point to its location in this store, unless `from_elsewhere` is set.
        """
        table = self._qualified(name)
        if not self._spark.catalog.tableExists(table):
            return
        details = {
            row.col_name: row.data_type
            for row in self._spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        if details["Type"] != "EXTERNAL":
            raise TableNameConflictError(
                f"{table} exists with the type {details['Type']}; choose another schema"
            )
        if not from_elsewhere and details["Location"] != self._folder.uri(
            self._rows_path(name)
        ):
            raise TableNameConflictError(
                f"{table} names the files at {details['Location']}; choose another schema"
            )

    def _name(
        self, name: str, columns: StructType, buckets: BucketSpec | None
    ) -> CatalogEntry:
        table = self._qualified(name)
        location = self._folder.uri(self._rows_path(name))
        self._spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._spark.sql(
            f"CREATE TABLE {table} ({columns.toDDL()}) USING parquet {buckets.clause() if buckets else ''} LOCATION ?",
            [location],
        )
        return CatalogEntry(table.replace("`", ""), columns, buckets, location)

    def _write_buckets(
        self, df: DataFrame, location: str, column: str, buckets: BucketSpec
    ) -> None:
        """Write bucketed files through a staging table, since Spark only supports bucketing for tables.

        Each task writes one bucket, and adaptive query execution splits skewed buckets across tasks.
        """
        staging_table = self._qualified(f"writing_{uuid.uuid4().hex}")
        annotated = df.withMetadata(df.columns[0], {_BUCKET_METADATA: asdict(buckets)})
        rebalanced = annotated.hint(
            "rebalance", buckets.count, *map(F.col, buckets.keys)
        )
        writer = (
            partition_overwrite_writer(rebalanced, column)
            .bucketBy(buckets.count, *buckets.keys)
            .sortBy(*buckets.keys)
        )
        writer.saveAsTable(staging_table, format="parquet", path=location)
        self._spark.sql(f"DROP TABLE {staging_table}")

    def _qualified(self, name: str) -> str:
        return "`{}`.`{}`".format(self._schema, re.sub(r"\W", "_", name))
