"""Sample a sparse set of word windows such that texts sharing a long run of words also share a sampled window.

Uses the mod-minimizer scheme of Groot Koerkamp and Pibiri (2024). Each run is anchored on its
minimum-hash trigram and selects the window that starts a multiple of the stride before that anchor.
The selection depends only on the words in the run, and adjacent runs usually select the same window.
"""

import numpy as np

_ANCHOR_WORDS = 3
_RUNS_AT_ONCE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def get_window_size(run_words: int) -> int:
    """Return the window size in words, which is more than three quarters of `run_words`."""
    return run_words - max(run_words // 4, 1) + 1


def select_windows(
    words: bytes, word_bounds: np.ndarray, text_starts: np.ndarray, run_words: int
) -> np.ndarray:
    """Return the [start, end) word indices of each selected window. Runs never cross a boundary in `text_starts`.

    Consecutive identical windows, as in "la la la ...", are merged into a single span.
    """
    window_size = get_window_size(run_words)
    is_selected = np.zeros(word_bounds.size, bool)
    for offset in range(0, word_bounds.size - run_words, _RUNS_AT_ONCE):
        bounds = word_bounds[offset : offset + _RUNS_AT_ONCE + run_words]
        ranks = _hash_trigrams(words[bounds[0] : bounds[-1]], bounds - bounds[0])
        runs = np.arange(bounds.size - run_words)
        local_starts = np.clip(text_starts - offset, 0, bounds.size - 1)
        runs = runs[
            runs + run_words <= np.repeat(local_starts[1:], np.diff(local_starts))[runs]
        ]
        anchors = _sliding_argmin(ranks, run_words - _ANCHOR_WORDS + 1)[runs]
        is_selected[
            offset + runs + (anchors - runs) % (run_words - window_size + 1)
        ] = True
    starts = np.flatnonzero(is_selected)
    if not starts.size:
        return np.empty((0, 2), np.int64)

    byte_starts = word_bounds[starts]
    byte_ends = word_bounds[starts + window_size]
    is_duplicate = (np.diff(byte_ends - byte_starts) == 0) & (
        np.diff(starts) < window_size
    )
    for i in np.flatnonzero(is_duplicate):
        is_duplicate[i] = (
            words[byte_starts[i] : byte_ends[i]]
            == words[byte_starts[i + 1] : byte_ends[i + 1]]
        )
    return np.column_stack(
        [
            starts[np.append(True, ~is_duplicate)],
            starts[np.append(~is_duplicate, True)] + window_size,
        ]
    )


def _hash_trigrams(words: bytes, word_bounds: np.ndarray) -> np.ndarray:
    """Hash every word trigram using the last eight bytes of each word."""
    suffixes = np.ndarray(len(words) + 1, "<u8", bytes(8) + words, strides=(1,))[
        word_bounds[1:]
    ]
    codes = suffixes >> (8 * np.maximum(8 - np.diff(word_bounds), 0)).astype(np.uint64)
    return (
        (codes[:-2] * _HASH_MULTIPLIER ^ codes[1:-1]) * _HASH_MULTIPLIER ^ codes[2:]
    ) * _HASH_MULTIPLIER


def _sliding_argmin(ranks: np.ndarray, length: int) -> np.ndarray:
    """Return the index of the minimum rank in each sliding window of size `length`, using repeated doubling."""
    minima = ranks & ~_POSITION_MASK | np.arange(ranks.size, dtype=np.uint64)
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return (minima & _POSITION_MASK).astype(np.int64)
