"""Pairwise overlaps and similarity links from the product of two blocks of a set-by-element incidence matrix."""

import numpy as np
import pyarrow as pa

from tallymill.llm.score_tiles import ranges

# Counting one pair on the sparse path costs about as much as this many cells of a dense product.
_CELLS_PER_PAIR = 256
_PANEL_COLUMNS = 1024


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each set in `left` with each set in `right`.

    Uses row-wise sparse multiplication (Gustavson, 1978): each element increments the count of every
    set in its posting list. The few columns present in most sets are multiplied as dense panels instead.
    """
    elements, columns = np.unique(
        np.concatenate([left.flatten(), right.flatten()]), return_inverse=True
    )
    left_rows, right_rows = (
        np.repeat(np.arange(len(sets)), sets.value_lengths()) for sets in (left, right)
    )
    left_columns, right_columns = np.split(columns, [left_rows.size])
    left_freq, right_freq = (
        np.bincount(indices, minlength=elements.size)
        for indices in (left_columns, right_columns)
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    is_dense = left_freq * right_freq * _CELLS_PER_PAIR > counts.size

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, np.count_nonzero(is_dense), _PANEL_COLUMNS):
        left_panel = _build_indicator_matrix(
            len(left), left_rows, dense_indices[left_columns] - start
        )
        counts += (
            left_panel
            @ _build_indicator_matrix(
                len(right), right_rows, dense_indices[right_columns] - start
            ).T
        ).astype(np.int64)

    is_sparse = (~is_dense & (right_freq > 0))[left_columns]
    if is_sparse.any():
        postings = right_rows[np.argsort(right_columns)]
        offsets = np.cumsum(right_freq) - right_freq
        rows, row_starts = np.unique(left_rows[is_sparse], return_index=True)
        for row, row_columns in zip(
            rows, np.split(left_columns[is_sparse], row_starts[1:])
        ):
            counts[row] += np.bincount(
                postings[ranges(offsets[row_columns], right_freq[row_columns])[1]],
                minlength=len(right),
            )
    return counts


def spanning_links(
    left: pa.ListArray, right: pa.ListArray, min_percent: int
) -> np.ndarray:
    """Return (`left`, `right`) index pairs that span all matches with Jaccard similarity of at least `min_percent`.

    Pairs whose overlap is below the threshold for their sizes are discarded. Of the rest, only pairs
    that merge two components are returned, giving a spanning forest with fewer links than sets.
    """
    size_sums = np.add.outer(
        left.value_lengths(), right.value_lengths(), dtype=np.int64
    )
    is_similar = (100 + min_percent) * count_overlaps(
        left, right
    ) >= min_percent * size_sums
    roots, links = np.arange(len(right)), []
    for row in np.flatnonzero(is_similar.any(axis=1)):
        is_matched = np.bincount(roots[is_similar[row]], minlength=len(right)) > 0
        links += [(row, root) for root in np.flatnonzero(is_matched)]
        roots[is_matched[roots]] = is_matched.argmax()
    return np.array(links, np.int64).reshape(-1, 2)


def compute_hamming_distances(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the size of the symmetric difference between each set in `left` and each set in `right`."""
    return np.add.outer(
        left.value_lengths(), right.value_lengths(), dtype=np.int64
    ) - 2 * count_overlaps(left, right)


def _build_indicator_matrix(
    n_rows: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    in_panel = (columns >= 0) & (columns < _PANEL_COLUMNS)
    matrix = np.zeros((n_rows, _PANEL_COLUMNS), np.float32)
    matrix[rows[in_panel], columns[in_panel]] = 1
    return matrix
