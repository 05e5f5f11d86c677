"""Near-duplicate document detection using SimHash.

Fingerprints are deduplicated, then assigned to buckets of bounded size so that every near-duplicate
pair shares a bucket. A Gray-order index searches the buckets, and the resulting edges are merged
into connected components. No match is missed, and no step enumerates all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.llm.components import connected_components
from tallymill.llm.corpus import KEY, document_key, make_row_udf, unique_column_name
from tallymill.llm.gray_index import GrayIndex
from tallymill.operators.joins import left_join_null_safe, broadcast_if_small
from tallymill.operators.selection import first_per_key
from tallymill.sources.scratch import checkpoint, store_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 2048

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the signed 64-bit SimHash of a text by bitwise strict majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Null texts and texts with no words hash to 0.
    """

    def compute_simhash(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        width = min(shingle_words, len(words))
        n_shingles = len(words) - width + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
            shingles = zip(
                *(
                    words[start + i : start + i + _SHINGLE_BATCH_SIZE]
                    for i in range(width)
                )
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
        )

    return make_row_udf(compute_simhash, "bigint")(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the group's smallest id) for each row of `docs`.

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    `max_distance`. Null and empty texts share fingerprint 0, and texts are never truncated. Duplicate
    rows are treated like any other exact match. Rows with null ids are grouped, but ignored when
    choosing `component_id`. Other columns are ignored. Empty input produces an empty result.
    """
    doc_fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids = groups.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = left_join_null_safe(groups, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return left_join_null_safe(
        doc_fingerprints, component_lookup, ["fingerprint"]
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row from each of the `near_duplicate_groups`, choosing the smallest id, nulls last.

    Rows are selected by key. Texts are shuffled only if the keys to drop are too many to broadcast.
    """
    doc_fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    first_per_fingerprint = first_per_key(
        doc_fingerprints, ["fingerprint"], ["doc_id", KEY]
    ).join(groups, "fingerprint")
    retained_keys = first_per_key(
        first_per_fingerprint, ["component"], ["doc_id", KEY]
    ).select(KEY, F.lit(True).alias("stays"))
    duplicate_keys, metrics = store_with_metrics(
        doc_fingerprints.groupBy(KEY)
        .count()
        .join(retained_keys, KEY, "left")
        .filter("stays IS NULL OR count > 1"),
        repeated="count(stays)",
    )
    join_key = unique_column_name(docs, "_key")

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        return docs.withColumn(join_key, document_key()).join(
            broadcast_if_small(keys.select(KEY).toDF(join_key)), join_key, how
        )

    deduplicated = join_docs(duplicate_keys, "left_anti")
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            join_docs(duplicate_keys.filter("stays"), "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return deduplicated.drop(join_key)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (`one`, `other`) that transitively connect all distinct `fingerprints` within `max_distance` bits."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    buckets = _assign_buckets(
        fingerprints, max_distance, max(bucket_size, 2**max_distance)
    )
    sorted_buckets = buckets.repartition("bits", "mask").sortWithinPartitions(
        "bits", "mask"
    )
    return sorted_buckets.mapInArrow(
        partial(_search, max_distance=max_distance), "one bigint, other bigint"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each document's fingerprint, and each fingerprint's `first_id` and `component`."""
    fingerprint_col = fingerprint(F.col("text"), shingle_words)
    doc_fingerprints = checkpoint(
        docs.select(
            "doc_id", document_key().alias(KEY), fingerprint_col.alias("fingerprint")
        )
    )
    distinct_fingerprints = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    groups = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return doc_fingerprints, groups.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Replicate fingerprints into buckets keyed by a `mask` and the `bits` it selects.

    When the bits are split into `max_distance` + 1 bands, every near-duplicate pair matches on at
    least one band. Oversized buckets are split again in the same way on their remaining bits.
    """
    final_buckets = []
    pending, masks = fingerprints.withColumn("mask", F.lit(0).cast("bigint")), [0]
    while masks:
        expanded_masks = F.create_map(
            *(
                expr
                for mask in masks
                for expr in (F.lit(mask), _expand_mask(mask, max_distance + 1))
            )
        )
        bucketed = pending.select(
            "fingerprint", F.explode(expanded_masks[F.col("mask")]).alias("mask")
        )
        bucketed = bucketed.withColumn("bits", F.expr("fingerprint & mask"))
        oversized_buckets = broadcast_if_small(
            bucketed.groupBy("mask", "bits")
            .count()
            .filter(F.col("count") > bucket_size)
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            flagged = checkpoint(
                left_join_null_safe(bucketed, oversized_buckets, ["mask", "bits"])
            )
            pending = flagged.filter("count IS NOT NULL")
            bucketed = flagged.filter("count IS NULL").drop("count")
        final_buckets.append(bucketed)
    return reduce(DataFrame.unionByName, final_buckets)


def _expand_mask(mask: int, n_bands: int) -> Column:
    """Return an array of signed masks, each extending `mask` with one of `n_bands` bands of its unset bits."""
    unset_bits = [
        -(1 << bit) if bit == 63 else 1 << bit
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return F.lit(
        [mask + sum(unset_bits[band::n_bands]) for band in range(n_bands)]
    ).cast("array<bigint>")


def _search(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for bucket_ids, fingerprints in _iter_complete_buckets(batches):
        endpoints = GrayIndex(bucket_ids, fingerprints.view(np.uint64)).spanning_links(
            max_distance
        )
        yield pa.record_batch(
            [endpoint.view(np.int64) for endpoint in endpoints], names=["one", "other"]
        )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and fingerprints from sorted batches, buffering each batch's last bucket until it is complete."""
    buffered_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered_rows,
                [batch[name].to_numpy() for name in ("mask", "bits", "fingerprint")],
            ]
        )
        bucket_ids = np.cumsum(np.diff(rows[:2], prepend=0).any(axis=0))
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        if last_bucket_start:
            yield bucket_ids[:last_bucket_start], rows[2, :last_bucket_start]
        buffered_rows = rows[:, last_bucket_start:]
    if buffered_rows.size:
        yield np.zeros_like(buffered_rows[2]), buffered_rows[2]
