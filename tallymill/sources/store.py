"""Parquet table storage with full and dynamic partition overwrites."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources.files import Folder

# Amounts and names have high cardinality. A small dictionary makes the writer fall back to plain encoding early.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": 16 << 10}

_STATE, _CURRENT = "table_state", "current"


def partition_overwrite_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in `rows`.

    Spark writes to a staging directory and commits the partitions only after every task has succeeded.
    """
    writer = rows.write.options(**PARQUET_OPTIONS)
    return (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
    )


def overwrite_partitions(rows: DataFrame, location: str, column: str) -> None:
    partition_overwrite_writer(rows, column).parquet(location)


class TableStore:
    """Reads and writes named Parquet tables under a root directory."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def exists(self, name: str) -> bool:
        return self._folder.exists(self._rows_path(name))

    def names(self) -> list[str]:
        return [name for name in sorted(self._folder.children()) if self.exists(name)]

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.names()}

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self._spark.read if schema is None else self._spark.read.schema(schema)
        return reader.parquet(self._folder.locate(self._rows_path(name)))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table.

        A static overwrite would delete the table before computing its new rows. Dynamically
        overwriting the table's only partition preserves the existing data if the job fails.
        """
        if not self._swap_in(name, rows, overwrite_partitions):
            # Dynamic overwrite is a no-op for an empty DataFrame, so write to the partition path directly.
            rows.limit(0).write.mode("overwrite").parquet(
                self._folder.locate(self._rows_path(name))
            )
        return self.read(name, rows.schema)

    def _swap_in(
        self,
        name: str,
        rows: DataFrame,
        overwrite: Callable[[DataFrame, str, str], None],
    ) -> bool:
        """Overwrite the table's only partition with `rows`, and return whether any rows were written."""
        files_before = self._folder.data_files(self._rows_path(name))
        overwrite(
            rows.withColumn(_STATE, F.lit(_CURRENT)), self._folder.uri(name), _STATE
        )
        return self._folder.data_files(self._rows_path(name)) != files_before

    @staticmethod
    def _rows_path(name: str) -> str:
        return f"{name}/{_STATE}={_CURRENT}"
