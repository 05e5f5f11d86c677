"""Ranked lexical search: retrieve the top documents for each query item using integer BM25.

Terms are sequences of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
Let N be the number of documents with at least one term, L their total term count, and df a term's
document frequency. For a document of length n with term frequency tf:

    weight = floor(1000 ln((2 N + 2) / (2 df + 1)))
    norm   = 100 - b + b n N div L                      b in percent, default 75
    impact = 1,000,000,000 tf div (1000 tf + k1 norm)   k1 in tenths, default 8

The score is the sum of weight * impact over the query terms, including repeats. Integer arithmetic
keeps scores and ties independent of partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import derive
from tallymill.llm.corpus import split_batches
from tallymill.llm.score_tiles import (
    Entries,
    Hits,
    merge_top_k_hits,
    select_top_k_candidates,
    build_item_tiles,
)
from tallymill.operators.profile import union_all
from tallymill.operators.scan import with_running_values
from tallymill.sources.scratch import checkpoint, checkpoint_with_metrics, stored

TOP_K = 10

_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_BYTES_PER_HIT = 32


@dataclass(frozen=True)
class ScoringConfig:
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must be from 0 to 100"
            )


@dataclass(frozen=True)
class TilingConfig:
    """Tile dimensions, and byte budgets for each item block and for the vocabulary of each corpus scan.

    These settings do not affect the result.
    """

    block_bytes: int = 8 << 20
    vocabulary_bytes: int = 8 << 20
    items: int = 64
    terms: int = 2048
    documents: int = 512


def search(
    docs: DataFrame,
    items: DataFrame,
    *,
    top_k: int = TOP_K,
    scoring: ScoringConfig = ScoringConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each item's `top_k` documents with a positive score as `item_id`, 1-based `rank`, `doc_id` and `score`.

    `items` must have `item_id` and `text`. Ties are broken by ascending `doc_id`, nulls last. Texts
    are never truncated. Null or empty texts have no terms and never match. Duplicate documents are
    all counted and can all be returned. Items are deduplicated on id and text; the remaining items
    are ranked independently even if their ids are equal or null. Other columns are ignored. The
    result is empty if either input is empty.

    Items are collected and broadcast one block at a time (at most `block_bytes` plus one item).
    Documents are scored within their partitions using tiled dense matrix products, and each task
    emits at most `top_k` hits per item. Document text is never shuffled, and no term can become a
    hot key. Blocks share a corpus scan until their combined vocabulary reaches `vocabulary_bytes`.
    """
    if top_k < 1:
        raise ValueError("top_k must be at least 1")
    size_expr = f"ifnull(bigint(octet_length(text)), 0) + {top_k * _BYTES_PER_HIT}"
    distinct_items = checkpoint(items.select("item_id", "text").distinct())
    items_with_offsets = with_running_values(
        distinct_items,
        [],
        ["item_id"],
        sums={"offset": size_expr},
        size=size_expr,
        slice_size=tiling.block_bytes,
    )
    blocks, metrics = checkpoint_with_metrics(
        derive(items_with_offsets, block=f"offset DIV {tiling.block_bytes}"),
        numbers="sort_array(collect_set(block))",
    )
    item_blocks = [
        blocks.filter(F.col("block") == block_id)
        for block_id in metrics["numbers"] or [0]
    ]
    hits = []
    for vocabulary, block_group in _group_blocks_by_vocabulary(
        item_blocks, tiling.vocabulary_bytes
    ):
        index = _index(docs, vocabulary, scoring)
        hits += [_search_block(index, block, top_k, tiling) for block in block_group]
    return union_all(hits)


@dataclass(frozen=True)
class _Index:
    """A `vocabulary`, its IDF `weights`, and the `terms`, `counts` and `damping` of each matching document."""

    vocabulary: pa.Array
    weights: np.ndarray
    postings: DataFrame


def _group_blocks_by_vocabulary(
    blocks: Sequence[DataFrame], vocabulary_bytes: int
) -> Iterator[tuple[pa.Array, list[DataFrame]]]:
    """Group consecutive blocks and yield (vocabulary, blocks), exceeding `vocabulary_bytes` by at most one block's terms."""
    seen_terms, block_group = [], []
    for block in blocks:
        _, terms = _collect_block(block)
        vocabulary = pc.unique(pa.concat_arrays([*seen_terms, terms.flatten()]))
        seen_terms = [vocabulary]
        block_group = [*block_group, block]
        if vocabulary.nbytes >= vocabulary_bytes or block is blocks[-1]:
            yield vocabulary, block_group
            seen_terms, block_group = [], []


def _collect_block(block: DataFrame) -> tuple[pa.ChunkedArray, pa.ListArray]:
    """Collect a block to the driver and return its item ids and tokenized texts."""
    items = block.select("item_id", F.col("text").cast("binary")).toArrow()
    return items["item_id"], _tokenize(items["text"].to_pylist())


def _index(docs: DataFrame, vocabulary: pa.Array, scoring: ScoringConfig) -> _Index:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    postings = stored(
        docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
        ).mapInArrow(
            partial(_build_postings, vocabulary=broadcast_vocabulary),
            "doc_id bigint, n int, terms array<int>, counts array<int>",
        )
    )
    broadcast_vocabulary.unpersist()

    n_documents, n_terms = postings.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()
    doc_frequencies = (
        postings.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    idf_table = doc_frequencies.selectExpr(
        "term", f"floor(1000 * ln({2 * n_documents + 2}d / (2 * count + 1))) AS weight"
    ).toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    b = scoring.b_percent
    damping_expr = f"{scoring.k1_tenths} * ({100 - b} + (CAST(n AS decimal(10, 0)) * {b * n_documents}) DIV {n_terms})"
    return _Index(
        vocabulary,
        weights,
        derive(postings.filter("size(terms) > 0"), damping=damping_expr),
    )


def _search_block(
    index: _Index, block: DataFrame, top_k: int, tiling: TilingConfig
) -> DataFrame:
    spark, (item_ids, item_terms) = block.sparkSession, _collect_block(block)
    query_entries = _count_terms(item_terms, index.vocabulary)
    query_entries = query_entries._replace(
        values=query_entries.values * index.weights[query_entries.terms]
    )
    broadcast_tiles = spark.sparkContext.broadcast(
        list(build_item_tiles(query_entries, len(item_ids), tiling.items, tiling.terms))
    )
    hits = index.postings.mapInArrow(
        partial(
            _find_top_hits,
            tiles=broadcast_tiles,
            top_k=top_k,
            tile_documents=tiling.documents,
        ),
        "item bigint, doc_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    )
    item_id_lookup = spark.createDataFrame(
        pa.table({"item": np.arange(len(item_ids)), "item_id": item_ids})
    )
    ranked_hits = (
        hits.withColumn("rank", rank)
        .filter(F.col("rank") <= top_k)
        .join(F.broadcast(item_id_lookup), "item")
    )
    result = checkpoint(ranked_hits.select("item_id", "rank", "doc_id", "score"))
    broadcast_tiles.unpersist()
    return result


def _tokenize(texts: list[bytes | None]) -> pa.ListArray:
    """Split each text into terms, returning null for texts with no terms."""
    normalised = pa.array(
        [(text or b"").translate(_TERM_BYTES).strip() or None for text in texts],
        pa.large_binary(),
    )
    return pc.ascii_split_whitespace(normalised.view(pa.large_string()))


def _count_terms(terms: pa.ListArray, vocabulary: pa.Array) -> Entries:
    """Return the frequency of each `vocabulary` term in each text, sorted by text and then by term."""
    term_ids = pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy()
    flat_indices, counts = np.unique(
        (_get_parent_indices(terms) * len(vocabulary) + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    return Entries(*np.divmod(flat_indices, len(vocabulary)), counts)


def _get_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each document's total term count and its term frequencies for the query vocabulary."""
    for batch in split_batches(batches):
        terms = _tokenize(batch["text"].to_pylist())
        rows, *terms_and_counts = _count_terms(terms, vocabulary.value)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in terms_and_counts
        )
        columns = [batch["doc_id"], terms.value_lengths().fill_null(0), *list_arrays]
        yield pa.record_batch(columns, names=["doc_id", "n", "terms", "counts"])


def _find_top_hits(
    batches: Iterator[pa.RecordBatch], tiles: Broadcast, top_k: int, tile_documents: int
) -> Iterator[pa.RecordBatch]:
    top_hits: list[Hits] = []
    for doc_tile in (
        batch[start : start + tile_documents]
        for batch in batches
        for start in range(0, len(batch), tile_documents)
    ):
        impacts = _compute_impacts(doc_tile)
        doc_ids = doc_tile["doc_id"].fill_null(0).to_numpy()
        null_mask = doc_tile["doc_id"].is_null().to_numpy(zero_copy_only=False)
        for item_tile in tiles.value:
            scores = item_tile.scores(impacts, len(doc_tile))
            items, rows = select_top_k_candidates(scores, top_k)
            top_hits.append(
                Hits(
                    item_tile.first_item + items,
                    scores[items, rows],
                    null_mask[rows],
                    doc_ids[rows],
                )
            )
        top_hits = [merge_top_k_hits(top_hits, top_k)]
    for hits in top_hits:
        columns = [hits.items, pa.array(hits.doc_ids, mask=hits.missing), hits.scores]
        yield pa.record_batch(columns, names=["item", "doc_id", "score"])


def _compute_impacts(postings: pa.RecordBatch) -> Entries:
    rows = _get_parent_indices(postings["terms"])
    terms = postings["terms"].flatten().to_numpy()
    counts = postings["counts"].flatten().to_numpy().astype(np.int64)
    impacts = (
        1_000_000_000 * counts // (1000 * counts + postings["damping"].to_numpy()[rows])
    )
    return Entries(rows, terms.astype(np.int64), impacts).take(np.argsort(terms))
