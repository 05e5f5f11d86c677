"""Streaming file sources: inbox directories that receive input table rows as Parquet files."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.files import Folder
from tallymill.sources.tables import SCHEMAS

_HISTORY_FOLDER = "history"


def read_inbox(
    spark: SparkSession, table: str, location: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files under `location` as a stream, using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(location)


def backfill(
    history_df: DataFrame, table: str, location: str, num_batches: int
) -> DataFrame:
    """Write historical rows to the inbox at `location` and stream them in about `num_batches` micro-batches.

    The history is published atomically and only once, so a restarted stream finds the same files
    that its checkpoint references.
    """
    inbox = Folder(history_df.sparkSession, location)
    if not inbox.exists(_HISTORY_FOLDER):
        temp_folder = f"_{_HISTORY_FOLDER}-{uuid.uuid4().hex}"
        bucketed = history_df.withColumn(
            "arrival", F.expr(f"pmod(xxhash64(*), {num_batches})")
        )
        bucketed.write.partitionBy("arrival").parquet(inbox.locate(temp_folder))
        inbox.move(temp_folder, _HISTORY_FOLDER)
    num_files = sum(
        len(inbox.data_files(f"{_HISTORY_FOLDER}/arrival={n}"))
        for n in range(num_batches)
    )
    return read_inbox(
        history_df.sparkSession,
        table,
        location,
        max(1, math.ceil(num_files / num_batches)),
    )
