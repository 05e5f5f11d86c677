"""Helpers for computing per-document values and adding them to DataFrames with arbitrary extra columns."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

KEY = "document"

_TEXT_BYTES_PER_BATCH = 2 << 20


def text_hash() -> Column:
    return F.xxhash64("text")


def document_key(hashed_text: Column | None = None) -> Column:
    """Return a 16-byte key that identifies a document even when ids are null or duplicated.

    Rows with the same id and text share a key. Pass `hashed_text` for rows that have a `text_hash` instead of text.
    """
    hash_col = text_hash() if hashed_text is None else hashed_text
    return F.struct(F.xxhash64("doc_id").alias("id"), hash_col.alias("text"))


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Used directly in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns. Using `explode` stops downstream filters from re-evaluating it."""
    name = unique_column_name(docs, "_fields")
    packed = docs.withColumn(name, F.explode(F.array(struct)))
    return packed.withColumns(
        {field: F.col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join `results` to `docs` and add the fields of `build_fields(result)` as columns.

    `result` is the matching row as a struct, or null if there is none. `results` must have at most one row per `KEY`.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_finding")
    packed = results.select(
        F.col(KEY).alias(key_col),
        F.struct(*results.drop(KEY).columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, document_key()).join(packed, key_col, "left")
    return with_struct_fields(joined, build_fields(F.col(result_col))).drop(
        key_col, result_col
    )


def make_row_udf(
    function: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Wrap `function` as an Arrow UDF. Rows are transferred in batches and converted to Python one at a time."""
    return make_batch_udf(lambda *columns: map(function, *columns), result_type)


def make_batch_udf(
    function: Callable[..., Iterable[Any]], result_type: str
) -> Callable[..., Column]:
    """Like `make_row_udf`, but `function` takes one iterator per column of a batch and returns one value per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(
                function(*((value.as_py() for value in column) for column in columns))
            ),
            arrow_type,
        )

    return F.arrow_udf(apply, result_type)


def replace_text(
    df: DataFrame,
    function: Callable[[bytes | None], Any],
    output_col: str,
    result_type: str,
) -> DataFrame:
    """Replace `text` with `function` applied to its bytes. Unlike `make_row_udf`, this buffers few values at once."""
    output_field = StructField(output_col, DataType.fromDDL(result_type))
    other_fields = df.drop("text").schema
    arrow_type = to_arrow_type(output_field.dataType)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            values = pa.array(
                list(map(function, batch["text"].to_pylist())), arrow_type
            )
            yield batch.drop_columns("text").append_column(output_col, values)

    return df.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        apply, StructType([*other_fields, output_field])
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices with about 2 MB of `text` each."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        boundaries = [
            0,
            *np.flatnonzero(np.diff(end_offsets // _TEXT_BYTES_PER_BATCH)) + 1,
            len(batch),
        ]
        yield from (
            batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )
