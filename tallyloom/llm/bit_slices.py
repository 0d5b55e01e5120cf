"""Exact top-k inner products on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Slice b of an attribute is the bitmap of the rows whose value has bit b set. A query shifts the
slices by the set bits of its weights and sums them with bitmap full adders. This produces
bit-sliced scores for all rows, which are scanned from the most significant slice to select the
top k.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.llm.vector_search import (
    TILE_SIDE,
    Vectors,
    filter_finite_vectors,
    search_in_blocks,
)


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    *,
    k: int = 20,
    scale: int = 64,
    shard_rows: int = TILE_SIDE,
    block_queries: int = TILE_SIDE,
) -> DataFrame:
    """Return the exact top-k matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantised to floor(scale * x),
    and the score is the integer inner product. Self-matches are excluded and ties are broken by
    the smaller id. If there are fewer than k candidates, all are returned.

    Rows with a null id or a null or non-finite vector are dropped. Shorter vectors are
    zero-padded, and duplicate ids count once. Components may have any magnitude; returned scores
    are clamped to the int64 range.
    """
    return search_in_blocks(
        filter_finite_vectors(queries),
        filter_finite_vectors(rows),
        partial(_search_slices, k, scale),
        k=k,
        score_type="long",
        shard_rows=shard_rows,
        block_queries=block_queries,
    )


class BitSlicedIndex:
    """Bit-sliced index over integer rows, with each attribute offset to a minimum of 0.

    The offset changes all of a query's scores by the same constant, so ranking is unaffected.
    """

    def __init__(self, values: np.ndarray):
        shifted = (values - values.min(axis=0)).T
        self._depth = max(1, int(shifted.max()).bit_length())
        slices = np.stack(
            [pack_bitmap((shifted >> bit) & 1 == 1) for bit in range(self._depth)],
            axis=1,
        )
        # Negative weights use the complemented slices, which also offsets scores by a constant.
        self._slices = np.concatenate([slices, ~slices]).reshape(-1, slices.shape[-1])

    def weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return each row's inner product with `weights` as bit slices, least significant first."""
        magnitudes = np.abs(weights)
        shifts = np.arange(int(magnitudes.max()).bit_length())
        attribute, shift = np.nonzero((magnitudes[:, None] >> shifts) & 1)
        first_slice = (
            attribute + len(weights) * (weights[attribute] < 0)
        ) * self._depth
        bits = np.arange(self._depth)
        slice_idx = (first_slice[:, None] + bits).ravel()
        bit_pos = (shift[:, None] + bits).ravel()

        sum_slices, carries = [], self._slices[:0]
        while len(carries) or len(sum_slices) <= bit_pos.max(initial=-1):
            terms = np.concatenate(
                [self._slices[slice_idx[bit_pos == len(sum_slices)]], carries]
            )
            sum_slice, carries = _add_bitmaps(terms)
            sum_slices.append(sum_slice)
        return sum_slices


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags into 64-bit words along the last axis."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1).view(np.uint64)


def select_top_k_rows(
    slices: list[np.ndarray], eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top k eligible rows by value, breaking ties by lowest index."""
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in reversed(slices):
        candidates = selected | (tied & bit_slice)
        if np.bitwise_count(candidates).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = candidates, tied & ~bit_slice
    masks = (
        np.unpackbits(bitmap.view(np.uint8)).view(bool) for bitmap in (selected, tied)
    )
    return np.concatenate([np.flatnonzero(mask) for mask in masks])[:k]


def _add_bitmaps(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the bitmaps for one bit position and return the sum and carries. Overwrites `terms`."""
    if not len(terms):
        return np.zeros(terms.shape[1], np.uint64), terms
    carries = np.empty((len(terms) // 2, terms.shape[1]), np.uint64)
    n_carries = 0
    while third := len(terms) // 3:
        a = terms[:third]
        b = terms[third : 2 * third]
        c = terms[2 * third : 3 * third]
        carry = np.bitwise_and(a, b, out=carries[n_carries : n_carries + third])
        b ^= a
        carry |= np.bitwise_and(b, c, out=a)
        c ^= b
        terms = terms[2 * third :]
        n_carries = n_carries + third
    if len(terms) == 2:
        carries[n_carries] = terms[0] & terms[1]
    return np.bitwise_xor.reduce(terms), carries


def _search_slices(
    k: int, scale: int, queries: Vectors, shard: Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    weights, values = _quantise(queries.matrix, shard.matrix, scale)
    index = BitSlicedIndex(values)
    limits = np.iinfo(np.int64)
    for query_id, query in zip(queries.ids, weights):
        top_rows = select_top_k_rows(
            index.weighted_sum(query), pack_bitmap(shard.ids != query_id), k
        )
        yield top_rows, np.clip(
            values[top_rows] @ query, limits.min, limits.max
        ).astype(np.int64)


def _quantise(queries: np.ndarray, rows: np.ndarray, scale: int) -> list[np.ndarray]:
    """Quantise both matrices to int64, or to Python ints if an inner product could overflow."""
    quantised = [np.floor(scale * matrix) for matrix in (queries, rows)]
    if (
        max(np.abs(matrix).max() for matrix in quantised)
        < (2**62 / rows.shape[1]) ** 0.5
    ):
        return [matrix.astype(np.int64) for matrix in quantised]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in quantised]
