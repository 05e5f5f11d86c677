"""Re-Pair compression: encode a sequence of ids as a shorter sequence plus rules that expand to symbol pairs."""

from dataclasses import dataclass
from itertools import count

import numpy as np

# Storing a rule costs about three symbols, so replacing a less frequent pair saves no space.
MIN_COUNT = 4

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """Symbols below `n_terminals` are ids. Symbol `n_terminals + r` expands to `rules[r]`, covering `lengths[r]` ids."""

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in `[start, stop)`, expanding only the symbols that overlap that range."""
        lengths = np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])
        lefts, rights = self.rules.T.astype(np.int64, order="C")
        symbols = self.sequence.astype(np.int64)
        sizes = lengths.take(symbols)
        offsets = np.cumsum(sizes) - sizes - start
        is_partial = stop - start < sizes.sum()
        ids = np.empty(stop - start, "<u4")
        while symbols.size:
            if is_partial:
                overlaps = (offsets < ids.size) & (offsets + lengths.take(symbols) > 0)
                symbols = symbols[overlaps]
                offsets = offsets[overlaps]
                ids[offsets[offsets >= 0]] = symbols[offsets >= 0]
            else:
                ids[offsets] = symbols
            # A nonterminal in the output is a placeholder that its first id later overwrites.
            nonterminal_indices = np.flatnonzero(symbols >= self.n_terminals)
            rule_ids = symbols.take(nonterminal_indices) - self.n_terminals
            offsets = offsets.take(nonterminal_indices)
            left_symbols = lefts.take(rule_ids)
            symbols = np.concatenate([left_symbols, rights.take(rule_ids)])
            offsets = np.concatenate([offsets, offsets + lengths.take(left_symbols)])
        return ids


def compress(ids: np.ndarray, n_terminals: int, min_count: int = MIN_COUNT) -> Grammar:
    """Replace frequent pairs with new symbols until no pair occurs `min_count` times.

    Each pass replaces every occurrence that is more frequent than both overlapping pairs, since
    greedy most-frequent-first replacement would reach it before them. A rare pair never becomes
    frequent again, so a symbol between two rare pairs is final and is dropped from the working set.
    """
    symbols = ids.astype(np.uint32)
    positions = np.arange(ids.size, dtype=np.int32)
    is_active = positions < ids.size - 1
    output = symbols.copy()
    is_merged = np.zeros(ids.size, bool)
    rules = np.empty((0, 2), np.uint32)
    lengths = np.ones(n_terminals, np.uint32)
    for iteration in count():
        if not is_active.any():
            return Grammar(
                n_terminals, rules, lengths[n_terminals:], output[~is_merged]
            )
        pair_ids, counts, is_counted = _count_pairs(symbols, is_active, iteration)
        is_active &= ~is_counted | (counts >= min_count)
        selected = _find_local_maxima(pair_ids, counts, is_active & is_counted)
        selected_pair_ids = pair_ids.take(selected)
        new_pair_ids = np.flatnonzero(np.bincount(selected_pair_ids) >= min_count)
        pair_to_symbol = np.zeros(symbols.size, np.uint32)
        pair_to_symbol[new_pair_ids] = lengths.size + np.arange(new_pair_ids.size)
        pairs = np.stack([symbols[new_pair_ids], symbols[new_pair_ids + 1]], axis=1)
        rules = np.concatenate([rules, pairs])
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1, dtype=np.uint32)])

        replacements = pair_to_symbol.take(selected_pair_ids)
        selected = selected[replacements > 0]
        replacements = replacements[replacements > 0]
        symbols[selected] = output[positions.take(selected)] = replacements
        merged_indices = selected + 1
        is_merged[positions.take(merged_indices)] = True
        is_active[selected] = is_active.take(merged_indices)
        keep_mask = is_active.copy()
        keep_mask[1:] |= is_active[:-1]
        keep_mask[merged_indices] = False
        keep_indices = np.flatnonzero(keep_mask)
        symbols = symbols.take(keep_indices)
        positions = positions.take(keep_indices)
        is_active = is_active.take(keep_indices)


def _count_pairs(
    symbols: np.ndarray, is_active: np.ndarray, iteration: int
) -> tuple[np.ndarray, ...]:
    """Return each position's pair id (the index of a representative occurrence), count, and whether it was counted.

    Pairs are counted in a hash table. A pair evicted by a collision is deferred to the next iteration,
    which uses a different hash. In a run of identical symbols, only every other pair is counted.
    """
    keys = symbols.astype(np.uint64) << 32
    keys[:-1] |= symbols[1:]
    is_counted = is_active.copy()
    overlapping = np.flatnonzero((keys[1:] == keys[:-1]) & is_active[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(overlapping, prepend=-1) > 1, overlapping, 0)
    )
    is_counted[overlapping[(overlapping - run_starts) % 2 == 0]] = False

    bits = symbols.size.bit_length()
    slots = (
        (keys * np.uint64(pow(_GOLDEN_RATIO, iteration + 1, 1 << 64))) >> (64 - bits)
    ).view(np.int64)
    slots += 1
    slots *= is_counted
    hash_table = np.empty((1 << bits) + 1, np.int32)
    hash_table[slots] = np.arange(symbols.size, dtype=np.int32)
    pair_ids = hash_table.take(slots).astype(np.int64)
    is_counted &= keys.take(pair_ids) == keys
    # No pair starts at the last position, so use it as the sentinel id for uncounted pairs.
    np.putmask(pair_ids, ~is_counted, symbols.size - 1)
    return pair_ids, np.bincount(pair_ids).take(pair_ids), is_counted


def _find_local_maxima(
    pair_ids: np.ndarray, counts: np.ndarray, is_frequent: np.ndarray
) -> np.ndarray:
    """Return the positions of frequent pairs that outrank both neighbours.

    Ties are broken by hash so that a repeated passage halves in length within a few passes.
    """
    ranks = np.zeros(pair_ids.size + 2, np.int64)
    ranks[1:-1] = (
        (counts << 32) | (pair_ids * (_GOLDEN_RATIO >> 32) & 0xFFFFFFFF)
    ) * is_frequent
    return np.flatnonzero((ranks[1:-1] > ranks[:-2]) & (ranks[1:-1] > ranks[2:]))
