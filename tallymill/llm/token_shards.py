"""Store a corpus as a single stream of token ids in Re-Pair compressed shards with random access.

A store is a directory of Parquet files with one row per shard, so Spark commits it as a unit on any
file system. Shards are ordered by `origin` (the input file split, if input order was preserved),
then `part` (the partition id of the writing task), then `offset` (the number of preceding tokens in
that origin and part). Documents never span shards. Each shard contains:

    doc_ids, doc_lengths   document ids and token counts, including the end-of-document token
    n_terminals            symbols below this are token ids; symbol n_terminals + r refers to rule r
    rules                  the symbol pair of each rule
    lengths                the expanded length of each rule, which lets a reader skip it
    sequence               the symbols that expand to the shard's token ids

The last three are encoded as a one-byte width header followed by little-endian integers of that byte width.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tallymill.functions.columns import ColumnLike, as_column
from tallymill.llm.grammar import Grammar, compress
from tallymill.llm.tokenizing import create_encoder
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small

SHARD_BYTES = 768 << 10

_SHARD_SCHEMA = pa.schema(
    {
        "origin": pa.list_(pa.int64()),
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "n_terminals": pa.int32(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Rows are large and already compressed. Small row groups limit reader memory usage.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: Path,
    eos_token_id: int,
    *,
    order: Sequence[ColumnLike] | None = ("doc_id",),
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each `text` without truncation, append `eos_token_id`, and write a new store sorted by `order`.

    Nulls sort last and ties are broken by a hash of the text. If `order` is None, there is no
    shuffle, and documents read from the output of a single Spark job keep their written order.

    Duplicate rows are all written, null texts are treated as empty, and other columns are ignored.
    Empty input produces an empty store. A shard is flushed once it reaches `shard_bytes` of text, so
    task memory depends on that threshold and the longest document rather than on partition size.
    """
    tokenizer_json = tokenizer_path.read_text(encoding="utf-8")
    n_terminals = (
        max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), eos_token_id) + 1
    )
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = create_encoder(
                broadcast_state.value["definition"]
            )
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for origin, origin_rows in groupby(rows, lambda row: row[0]):
            offset = 0
            for doc_ids, texts in _batch_into_shards(origin_rows, shard_bytes):
                token_ids, token_counts = broadcast_state.value["encoder"].encode(texts)
                token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_token_id)
                grammar = compress(token_ids, n_terminals)
                packed = map(_pack, (grammar.rules, grammar.lengths, grammar.sequence))
                shard_key = (origin, TaskContext.get().partitionId(), offset)
                shard = (
                    *shard_key,
                    token_ids.size,
                    doc_ids,
                    token_counts + 1,
                    n_terminals,
                    *packed,
                )
                yield pa.record_batch(
                    [[value] for value in shard], schema=_SHARD_SCHEMA
                )
                offset += token_ids.size

    if order is None:
        ordered_docs = docs.select("doc_id", "text", _get_row_origin().alias("origin"))
    else:
        sort_keys = {
            f"key_{i}": as_column(key)
            for i, key in enumerate([*order, F.xxhash64("text")])
        }
        keyed_docs = docs.select(
            "doc_id", "text", *(key.alias(name) for name, key in sort_keys.items())
        )
        ordered_docs = keyed_docs.orderBy(*map(F.asc_nulls_last, sort_keys)).withColumn(
            "origin", F.lit(None).cast("array<bigint>")
        )
    texts = ordered_docs.select(
        "origin", "doc_id", F.coalesce("text", F.lit("")).cast("binary")
    )
    texts.mapInArrow(encode_shards, from_arrow_schema(_SHARD_SCHEMA)).write.options(
        **_FILE_OPTIONS
    ).parquet(path)


def read_token_shards(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read a store's documents as `doc_id`, `start` (stream offset), `n_tokens` and `ids` (little-endian uint32).

    Only the token range [`start`, `stop`) is decoded. Documents that cross either boundary are
    clipped to the range.
    """
    shards = spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(path)
    part_keys = ["origin", "part"]
    part_sizes = shards.groupBy(*part_keys).agg(F.sum("n_tokens").alias("size"))
    part_offsets = part_sizes.select(
        *part_keys,
        (F.sum("size").over(Window.orderBy(*part_keys)) - F.col("size")).alias(
            "part_start"
        ),
    )
    shards_with_offsets = left_join_null_safe(
        shards, broadcast_if_small(part_offsets), part_keys
    ).withColumn("start", F.expr("part_start + offset"))
    shard_ranges = shards_with_offsets.withColumns(
        {
            "first": F.greatest(start - F.col("start"), F.lit(0)),
            "last": F.least(F.lit(stop).cast("bigint") - F.col("start"), "n_tokens"),
        }
    )
    return shard_ranges.where(F.col("first") < F.col("last")).mapInArrow(
        _to_documents, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _get_row_origin() -> Column:
    """Return a row's task and file numbers, parsed from a file name like part-7-<id>-c002, and its split offset."""
    patterns = (r"/part-(\d+)[^/]*\z", r"[-.]c(\d+)\.[^/-]*\z")
    file_name_fields = (
        F.regexp_extract(F.input_file_name(), pattern, 1).try_cast("bigint")
        for pattern in patterns
    )
    return F.array(*file_name_fields, F.input_file_block_start())


def _batch_into_shards(
    rows: Iterable[list[Any]], shard_bytes: int
) -> Iterator[tuple[list[Any], list[bytes]]]:
    doc_ids, texts, n_bytes = [], [], 0
    for _, doc_id, text in rows:
        doc_ids.append(doc_id)
        texts.append(text)
        n_bytes += len(text) + 1
        if n_bytes >= shard_bytes:
            yield doc_ids, texts
            doc_ids, texts, n_bytes = [], [], 0
    if texts:
        yield doc_ids, texts


def _to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        rules, lengths, sequence = (
            _unpack(shard[name]) for name in ("rules", "lengths", "sequence")
        )
        start, stop = shard["first"], shard["last"]
        token_ids = Grammar(
            shard["n_terminals"], rules.reshape(-1, 2), lengths, sequence
        ).expand(start, stop)
        doc_bounds = np.clip(np.cumsum([0, *shard["doc_lengths"]]), start, stop)
        doc_bytes = [
            doc_tokens.tobytes()
            for doc_tokens in np.split(token_ids, doc_bounds[1:-1] - start)
        ]
        columns = [
            shard["doc_ids"],
            shard["start"] + doc_bounds[:-1],
            np.diff(doc_bounds),
            doc_bytes,
        ]
        yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA).filter(
            np.diff(doc_bounds) > 0
        )


def _pack(numbers: np.ndarray) -> bytes:
    width = max((int(numbers.max(initial=0)).bit_length() + 7) // 8, 1)
    return (
        bytes([width])
        + numbers.astype("<u4").reshape(-1, 1).view(np.uint8)[:, :width].tobytes()
    )


def _unpack(data: bytes) -> np.ndarray:
    width = data[0]
    return np.ndarray(
        (len(data) - 1) // width, "<u4", data + bytes(3), 1, (width,)
    ) & np.uint32(256**width - 1)
