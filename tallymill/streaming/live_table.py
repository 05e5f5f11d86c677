"""A Parquet sink that merges streaming micro-batches with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallymill.sources.files import Folder
from tallymill.sources.store import overwrite_partitions

Merge = Callable[[DataFrame, DataFrame], DataFrame]
"""Computes the new contents of the affected partitions from their stored rows and a batch of changes."""


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `stored`, matching on `keys` with null-safe equality."""
    join_condition = F.expr(
        " AND ".join(f"stored.{key} <=> changes.{key}" for key in keys)
    )
    unchanged_df = stored.alias("stored").join(
        changes.alias("changes"), join_condition, "left_anti"
    )
    return unchanged_df.selectExpr(*changes.columns).union(changes)


class LiveTable:
    """A streaming table stored under `location`, with its data in `rows` and its checkpoint in `progress`.

    Each micro-batch rewrites only the affected partitions. The merged rows are staged in `pending`
    with a marker file for the batch ID, then copied into the table. A batch replayed after a restart
    finds its marker and repeats only the copy, so it neither double-counts rows nor reads from a
    partially overwritten table.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str, partition: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._schema = StructType.fromDDL(schema)
        self._partition = partition

    def read(self) -> DataFrame:
        self._folder.make_folder("rows")
        return self._read("rows")

    def follow(
        self,
        stream: DataFrame,
        merge_fn: Merge,
        *,
        changes: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that transforms each micro-batch of `stream` with `changes` and merges the result.

        `every` is the processing-time trigger interval, such as "1 minute". If omitted, the query
        processes all available data and stops.
        """
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    changes(batch_df), batch_id, merge_fn
                )
            )
            .option("checkpointLocation", self._folder.locate("progress"))
            .trigger(**trigger)
            .start()
        )

    def apply(self, changes: DataFrame, batch_id: int, merge_fn: Merge) -> None:
        """Merge one micro-batch of changes. The partition column must not contain nulls."""
        marker_path = f"pending/_batch-{batch_id}"
        changes = changes.persist()
        try:
            # Run this on replays too: a stateful stream commits its state only if the batch is consumed.
            affected_partitions = [
                row[0] for row in changes.select(self._partition).distinct().collect()
            ]
            if not affected_partitions:
                return
            if not self._folder.exists(marker_path):
                stored = self.read().filter(
                    F.col(self._partition).isin(affected_partitions)
                )
                merged = merge_fn(stored, changes).selectExpr(*self._schema.names)
                # Rebalance to avoid small files while still splitting large partitions across tasks.
                merged = merged.hint("rebalance", self._partition)
                merged.write.mode("overwrite").parquet(self._folder.locate("pending"))
                self._folder.make_empty_file(marker_path)
            overwrite_partitions(
                self._read("pending"), self._folder.locate("rows"), self._partition
            )
        finally:
            changes.unpersist()

    def _read(self, path: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder.locate(path))
