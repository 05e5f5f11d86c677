"""Compute exact integer scores with tiled float64 matrix multiplication and select the top-k documents per item."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Impacts are below 2 ** IMPACT_BITS, and float64 represents every integer below 2 ** 53 exactly.
IMPACT_BITS = 20
_EXACT_BITS = 53


class Entries(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with one row per item or document and one column per term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Entries":
        return Entries(*(array[indexer] for array in self))


class WeightDigitPanel(NamedTuple):
    """One digit, starting at bit `shift`, of a tile's item-term weights over a compact `vocabulary`."""

    vocabulary: np.ndarray
    digits: Entries
    shift: int


class ItemTile(NamedTuple):
    first_item: int
    n_items: int
    panels: list[WeightDigitPanel]

    def scores(self, impacts: Entries, n_documents: int) -> np.ndarray:
        """Compute the item-by-document score matrix. The documents' `impacts` must be sorted by term."""
        total = np.zeros((self.n_items, n_documents), np.int64)
        for vocabulary, digits, shift in self.panels:
            weights = np.zeros((self.n_items, vocabulary.size))
            weights[digits.rows, digits.terms] = digits.values
            starts, stops = (
                np.searchsorted(impacts.terms, vocabulary, side)
                for side in ("left", "right")
            )
            term_indices, entry_indices = ranges(starts, stops - starts)
            dense_impacts = np.zeros((vocabulary.size, n_documents))
            dense_impacts[term_indices, impacts.rows[entry_indices]] = impacts.values[
                entry_indices
            ]
            total += (weights @ dense_impacts).astype(np.int64) << shift
        return total


class Hits(NamedTuple):
    """Scored item-document pairs. `missing` is the null mask for `doc_ids`."""

    items: np.ndarray
    scores: np.ndarray
    missing: np.ndarray
    doc_ids: np.ndarray


def ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays holding each element's range index and position."""
    range_indices = np.repeat(np.arange(sizes.size), sizes)
    return (
        range_indices,
        np.arange(range_indices.size)
        + (starts - np.cumsum(sizes) + sizes)[range_indices],
    )


def build_item_tiles(
    weights: Entries, n_items: int, tile_items: int, tile_terms: int
) -> Iterator[ItemTile]:
    """Split item `weights`, which must be sorted by row, into tiles that store only the terms they use.

    Weights are split into digits small enough that every partial sum of a panel's product stays below
    2 ** 53, regardless of summation order. Only a term repeated hundreds of times needs a second digit.
    """
    digit_bits = _EXACT_BITS - IMPACT_BITS - (tile_terms - 1).bit_length()
    for first_item in range(0, n_items, tile_items):
        tile_weights = weights.take(
            slice(*np.searchsorted(weights.rows, [first_item, first_item + tile_items]))
        )
        panels = []
        for shift in range(
            0, int(tile_weights.values.max(initial=0)).bit_length(), digit_bits
        ):
            digits = tile_weights._replace(
                rows=tile_weights.rows - first_item,
                values=tile_weights.values >> shift & (1 << digit_bits) - 1,
            )
            digits = digits.take(digits.values > 0)
            vocabulary, term_indices = np.unique(digits.terms, return_inverse=True)
            for start in range(0, vocabulary.size, tile_terms):
                panel_digits = digits._replace(terms=term_indices - start).take(
                    term_indices - term_indices % tile_terms == start
                )
                panels.append(
                    WeightDigitPanel(
                        vocabulary[start : start + tile_terms], panel_digits, shift
                    )
                )
        yield ItemTile(first_item, min(tile_items, n_items - first_item), panels)


def select_top_k_candidates(
    scores: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `top_k` positive scores in each row. Ties are kept, to be broken later by id."""
    kth = max(scores.shape[1] - top_k, 0)
    return np.nonzero(
        scores >= np.maximum(np.partition(scores, kth, axis=1)[:, [kth]], 1)
    )


def merge_top_k_hits(hit_batches: list[Hits], top_k: int) -> Hits:
    """Return the `top_k` hits per item, ordered by descending score, then ascending id with nulls last."""
    hits = Hits(*map(np.concatenate, zip(*hit_batches)))
    order = np.lexsort((hits.doc_ids, hits.missing, -hits.scores, hits.items))
    items = hits.items[order]
    top_indices = order[np.arange(items.size) - np.searchsorted(items, items) < top_k]
    return Hits(*(array[top_indices] for array in hits))
