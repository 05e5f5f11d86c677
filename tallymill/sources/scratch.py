"""Materialize intermediate results in the shared directory set by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallymill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to reliable storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet, which is smaller than a checkpoint and supports column pruning.

    Parquet also gives Spark accurate size statistics. A checkpoint inherits its plan's size estimate,
    which iterative joins multiply until arithmetic on the huge numbers dominates planning time.
    """
    location = new_scratch_dir(frame.sparkSession, "table")
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def checkpoint_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `frame` and compute the given SQL aggregates in the same pass."""
    return _materialize_with_metrics(checkpoint, frame, aggregates)


def store_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` as Parquet and compute the given SQL aggregates in the same pass."""
    return _materialize_with_metrics(stored, frame, aggregates)


def _materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    aggregates: Mapping[str, str],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metrics = [F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()]
    return materialize(frame.observe(observation, *metrics)), observation.get
