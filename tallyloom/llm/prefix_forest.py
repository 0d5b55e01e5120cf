"""Approximate nearest neighbour search by cosine similarity in an LSH Forest (Bawa et al., 2005).

Each tree is a sorted array of row hashes with one bit per random hyperplane, so the rows that share
a hash prefix with a query form a contiguous range. A query descends to its longest prefix match in
every tree. All trees then ascend in lockstep, one bit at a time, and new candidates are scored.

The ascent uses the stopping criterion of Aumüller et al. (2019): stop once a row as similar as the
current k-th best would have been retrieved with the target probability. Clustered data therefore
needs few candidates, unstructured data needs many, and neither needs tuning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import concat_ranges
from tallyloom.llm.vector_search import (
    TILE_SIDE,
    ShardSearch,
    Vectors,
    filter_finite_vectors,
    search_in_blocks,
)

HASH_BITS = 32

# Candidates are ranked in float32; any within this margin of the top k are rescored in float64.
_ROUNDING_MARGIN = 1e-4


def nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    *,
    k: int = 5,
    trees: int = 128,
    recall: float = 0.95,
    seed: int = 0,
    shard_rows: int = TILE_SIDE,
    block_queries: int = TILE_SIDE,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query.

    Both inputs have `vec_id` and `embedding` columns. Returns `query_id`, `rank`, `vec_id` and the
    exact cosine similarity `score`. Every row is indexed, and each true neighbour is found with
    probability at least `recall`. Matches on the query's own ID are excluded, all rows are returned
    if there are fewer than k, and ties go to the smaller ID. Rows with a null ID or a null, zero or
    non-finite vector are ignored. Shorter vectors are zero-padded, and IDs are deduplicated.
    """
    search_fn = partial(_search_forest, k, trees, recall, seed)
    return _search_by_cosine(queries, rows, search_fn, k, shard_rows, block_queries)


def measure_recall(
    results: DataFrame, queries: DataFrame, rows: DataFrame, *, k: int = 5
) -> float:
    """Return recall@k of `results` against the brute-force ground truth, or 1 if that is empty."""
    ground_truth = _search_by_cosine(
        queries, rows, partial(_search_brute_force, k), k, TILE_SIDE, TILE_SIDE
    )
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        results.select(*join_keys, F.lit(1.0).alias("hit")), join_keys, "left"
    )
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


class LSHForest:
    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        shape = trees, vectors.shape[1], HASH_BITS
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._hashes = self._hash(vectors)
        self.rows = np.empty(self._hashes.shape, np.int32)
        for hashes, rows in zip(self._hashes, self.rows):
            rows[:] = np.argsort(hashes)
            hashes[:] = hashes[rows]

    def descend(self, queries: np.ndarray) -> np.ndarray:
        """Return the matching (start, stop) in `rows.flat` per query, prefix length and tree."""
        suffix_masks = np.uint32((1 << np.arange(HASH_BITS, -1, -1)) - 1)
        ranges = np.empty(
            (len(queries), len(suffix_masks), 2, len(self.rows)), np.int32
        )
        for tree, (hashes, query_hashes) in enumerate(
            zip(self._hashes, self._hash(queries))
        ):
            offset = tree * len(hashes)
            ranges[:, :, 0, tree] = offset + hashes.searchsorted(
                query_hashes[:, None] & ~suffix_masks, "left"
            )
            ranges[:, :, 1, tree] = offset + hashes.searchsorted(
                query_hashes[:, None] | suffix_masks, "right"
            )
        return ranges

    def ascend(self, ranges: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (prefix length, newly matched rows) from one query's longest match down to 0."""
        max_prefix_len = np.flatnonzero((ranges[:, 1] > ranges[:, 0]).any(axis=1))[-1]
        prev_start = prev_stop = ranges[max_prefix_len, 0]
        for prefix_len in range(max_prefix_len, -1, -1):
            start, stop = ranges[prefix_len]
            sizes = np.concatenate([prev_start - start, stop - prev_stop])
            yield prefix_len, self.rows.take(
                concat_ranges(np.concatenate([start, prev_stop]), sizes)
            )
            prev_start, prev_stop = start, stop

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        hashes = [
            np.packbits(vectors @ planes > 0).view(">u4") for planes in self._planes
        ]
        return np.array(hashes, np.uint32)


def _search_by_cosine(
    queries: DataFrame,
    rows: DataFrame,
    search_fn: ShardSearch,
    k: int,
    shard: int,
    block_queries: int,
) -> DataFrame:
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    queries, rows = (
        filter_finite_vectors(df).filter(is_nonzero) for df in (queries, rows)
    )
    return search_in_blocks(
        queries,
        rows,
        search_fn,
        k=k,
        score_type="double",
        shard_rows=shard,
        block_queries=block_queries,
    )


def _search_forest(
    k: int, trees: int, recall: float, seed: int, queries: Vectors, shard: Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    unit_vectors = _l2_normalize(shard.matrix)
    unit_queries = _l2_normalize(queries.matrix)
    forest = LSHForest(unit_vectors, trees, seed)
    query_ranges = (
        ranges
        for start in range(0, len(unit_queries), 256)
        for ranges in forest.descend(unit_queries[start : start + 256])
    )
    for query_id, query, unit_query, ranges in zip(
        *queries, unit_queries, query_ranges
    ):
        seen = np.zeros(len(unit_vectors), bool)
        seen[shard.rows_of(query_id)] = True
        candidates = np.empty(0, np.int64)
        scores = np.empty(0, np.float32)
        for prefix_len, matched_rows in forest.ascend(ranges):
            prev_seen = seen.copy()
            seen[matched_rows] = True
            new_rows = np.flatnonzero(seen ^ prev_seen)
            candidates = np.append(candidates, new_rows)
            scores = np.append(scores, unit_vectors.take(new_rows, 0) @ unit_query)
            if len(candidates) < k:
                continue
            kth_score = float(np.partition(scores, -k)[-k])
            keep_mask = scores >= kth_score - _ROUNDING_MARGIN
            candidates = candidates[keep_mask]
            scores = scores[keep_mask]
            collision_prob = (
                1 - np.arccos(np.clip(kth_score - _ROUNDING_MARGIN, -1, 1)) / np.pi
            )
            if (1 - collision_prob**prefix_len) ** trees < 1 - recall:
                break
        yield _select_top_k(candidates, shard, query, k)


def _search_brute_force(
    k: int, queries: Vectors, shard: Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for query_id, query in zip(*queries):
        yield _select_top_k(np.flatnonzero(shard.ids != query_id), shard, query, k)


def _select_top_k(
    rows: np.ndarray, shard: Vectors, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    # Unlike a matrix product, a row-wise sum rounds equal vectors identically, preserving ties.
    vectors = shard.matrix[rows]
    scores = (vectors * query).sum(axis=1) / (_l2_norms(vectors) * _l2_norms(query))
    top_indices = np.lexsort((rows, -scores))[:k]
    return rows[top_indices], scores[top_indices]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return np.float32(vectors / _l2_norms(vectors)[:, None])
