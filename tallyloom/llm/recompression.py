"""Select an anchor symbol for each window of words using recompression (Jeż, 2016).

Each level first replaces every run of identical symbols with a new symbol. It then partitions the
alphabet into left and right symbols and replaces every left-right pair with a new symbol. A
symbol's id (`name`) is the hash of what it replaces, and one bit of that id determines its side,
so all tasks build the same global grammar without sharing a dictionary.

Identical passages are parsed identically except near their boundaries. To bound this effect, each
symbol tracks its context: the span of words that determined it. Every occurrence of those words
produces the same symbol.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from tallyloom.llm.arrays import flag_run_starts, hash64, run_lengths

# Symbols covering this many words rarely match by chance, so longer ones add no benefit.
MIN_DISTINCTIVE_WORDS = 6

_LENGTH_BITS = np.uint64(3)


class Symbols(NamedTuple):
    """A parsed sequence. Symbol i covers words `start[i]:stop[i]` with context `low[i]:high[i]`."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor: the highest-ranked symbol whose context fits in the window.

    The anchor depends only on the window's words, so identical windows have identical anchors.
    """
    if len(word_hashes) < window:
        return np.zeros(len(word_hashes), np.uint64)
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    anchor_table = _ReverseSparseTable(len(word_hashes), window)
    anchor_table.offer(symbols, positions)
    for level in count():
        # Each level merges a quarter of adjacent pairs, so symbols grow by a third on average.
        if (4 / 3) ** level > min(MIN_DISTINCTIVE_WORDS, window):
            return anchor_table.by_window()
        symbols, new_indices = _compress_runs(symbols, word_hashes)
        anchor_table.offer(symbols, new_indices)
        symbols, new_indices = _compress_pairs(symbols, level)
        anchor_table.offer(symbols, new_indices)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    symbol_ids, start, stop, low, high = symbols
    prev_low, next_high = _get_neighbour_context_bounds(symbols)
    # One word is usually enough to show that a neighbour differs; otherwise use its full context.
    may_match_prev = word_hashes[start - 1] == word_hashes[stop - 1]
    may_match_next = word_hashes.take(stop, mode="clip") == word_hashes[start]
    low = np.where(may_match_prev, prev_low, np.minimum(low, start - 1))
    high = np.where(may_match_next, next_high, np.maximum(high, stop + 1))
    is_run_start = flag_run_starts(symbol_ids)
    merged, new_indices = _merge_symbols(
        symbols._replace(low=low, high=high), is_run_start
    )
    merged.name[new_indices] = hash64(
        merged.name[new_indices], run_lengths(is_run_start)[new_indices]
    )
    return merged, new_indices


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    is_left = symbols.name & np.uint64(1 << level) == 0
    is_group_start = np.concatenate([[True], ~is_left[:-1] | is_left[1:]])
    is_unpaired = is_group_start & np.append(is_group_start[1:], True)
    # An unpaired symbol depends on the neighbour it could not pair with, so include that context.
    prev_low, next_high = _get_neighbour_context_bounds(symbols)
    low = np.where(is_unpaired & ~is_left, prev_low, symbols.low)
    high = np.where(is_unpaired & is_left, next_high, symbols.high)
    merged, new_indices = _merge_symbols(
        symbols._replace(low=low, high=high), is_group_start
    )
    merged.name[new_indices] = hash64(
        merged.name[new_indices], symbols.name[~is_group_start]
    )
    return merged, new_indices


def _get_neighbour_context_bounds(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous symbol's context start and the next symbol's context end.

    Context starts and ends are both in symbol order. At the edges of the text, the bounds are set
    out of range so that they fit no window.
    """
    prev_low = np.roll(symbols.low, 1)
    next_high = np.roll(symbols.high, -1)
    prev_low[0], next_high[-1] = -1, symbols.stop[-1] + 1
    return prev_low, next_high


def _merge_symbols(
    symbols: Symbols, is_group_start: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge each group into one symbol that keeps the id of its first member.

    Return the merged symbols and the indices of those formed from more than one symbol.
    """
    first = np.flatnonzero(is_group_start)
    last = np.append(first[1:], len(is_group_start)) - 1
    symbol_ids, start, stop, low, high = symbols
    merged = Symbols(
        symbol_ids[first], start[first], stop[last], low[first], high[last]
    )
    return merged, np.flatnonzero(last > first)


class _ReverseSparseTable:
    """Sparse table for range-max updates. Row k holds updates covering 2^k consecutive windows."""

    def __init__(self, n_words: int, window: int):
        self._window = window
        self._offers = np.zeros((window.bit_length(), n_words), np.uint64)

    def offer(self, symbols: Symbols, indices: np.ndarray) -> None:
        symbol_ids, start, stop, low, high = (column[indices] for column in symbols)
        length = np.minimum(stop - start, MIN_DISTINCTIVE_WORDS).astype(np.uint64)
        rank = length << (np.uint64(64) - _LENGTH_BITS) | symbol_ids >> _LENGTH_BITS
        range_start = np.maximum(high - self._window, 0)
        fits_window = range_start <= low
        rank = rank[fits_window]
        range_start = range_start[fits_window]
        range_end = low[fits_window] + 1
        row = np.frexp(range_end - range_start)[1].astype(np.int64) - 1
        for position in (range_start, range_end - (1 << row)):
            np.maximum.at(
                self._offers.reshape(-1), row * self._offers.shape[1] + position, rank
            )

    def by_window(self) -> np.ndarray:
        for row in range(len(self._offers) - 1, 0, -1):
            parent = self._offers[row]
            child = self._offers[row - 1]
            half = 1 << (row - 1)
            np.maximum(child, parent, out=child)
            np.maximum(child[half:], parent[:-half], out=child[half:])
        return self._offers[0]
