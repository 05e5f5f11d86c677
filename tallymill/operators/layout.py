"""Data layout operators that cluster rows so that readers can skip files."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DoubleType, FloatType

from tallymill.functions.columns import derive
from tallymill.operators.joins import MAX_BROADCAST_ROWS, left_join_null_safe
from tallymill.sources.scratch import checkpoint_with_metrics

ROWS_PER_PARTITION = 1_000_000
_TASKS_PER_CORE = 3


def repartition_by_value_range(
    df: DataFrame, column: str, rows_per_piece: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Range-partition and sort `df` by a low-cardinality `column`, such as a period.

    Range boundaries come from a row count per value, for which Spark can prune unrelated columns.
    `df` is read twice, but full rows are computed and shuffled only once and are never persisted.

    A value with more than `rows_per_piece` rows is salted into chunks of about that size, which can go
    to different partitions. Rows that differ only in floating-point or nested columns share a chunk.
    """
    value_counts = df.groupBy(column).agg(F.count("*").alias("_rows"))
    offsets, metrics = checkpoint_with_metrics(
        derive(
            value_counts,
            _before=F.sum("_rows").over(Window.orderBy(column)) - F.col("_rows"),
            _pieces=f"ceil(_rows / {rows_per_piece})",
        ),
        values="count(*)",
        rows="ifnull(sum(_rows), 1)",
    )
    spark = df.sparkSession
    num_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    rows_per_task = min(rows_per_piece, math.ceil(metrics["rows"] / num_tasks))
    # Partitioning must be deterministic across task retries, and floating-point sums can vary between runs.
    hash_columns = [
        df[field.name]
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FloatType | DoubleType)
    ]
    salted_df = derive(
        left_join_null_safe(
            df,
            (
                F.broadcast(offsets)
                if metrics["values"] <= MAX_BROADCAST_ROWS
                else offsets
            ),
            [column],
        ),
        _piece=F.when(
            F.col("_pieces") > 1,
            F.pmod(F.xxhash64("_before", *hash_columns), "_pieces"),
        ).otherwise(0),
    )
    partition_id = F.expr(
        f"int((_before + _piece * _rows DIV _pieces) DIV {rows_per_task})"
    )
    assigned_df = salted_df.withColumn("_task", partition_id).drop(
        "_rows", "_before", "_pieces", "_piece"
    )
    partitioned_df = assigned_df.repartitionById(
        math.ceil(metrics["rows"] / rows_per_task), "_task"
    )
    return partitioned_df.drop("_task").sortWithinPartitions(column)
