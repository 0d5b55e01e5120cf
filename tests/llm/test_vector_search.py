import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tallyloom.llm import jobs
from tallyloom.llm.bit_slices import (
    BitSlicedIndex,
    pack_bitmap,
    top_inner_products,
    select_top_k_rows,
)
from tallyloom.llm.prefix_forest import (
    HASH_BITS,
    LSHForest,
    measure_recall,
    nearest_neighbours,
)
from tests.builders import collect_by_key, get_executed_plan
from tests.comparison import assert_matches_reference
from tests.llm.samples import add_conflicting_columns

INVALID_VECTORS = [None, [1, None], [1, math.nan], [-math.inf, 1]]
SHAPES = array_shapes(min_dims=2, max_dims=2, max_side=70)
CONFLICTING_COLUMNS = "query_id rank score tile shard block"


def collect_ranked_results(results_df) -> list[tuple]:
    return [
        (row.vec_id, row.score)
        for row in results_df.orderBy("query_id", "rank").collect()
    ]


@settings(max_examples=200, deadline=None)
@given(arrays(np.int64, SHAPES, elements=st.integers(-70, 70)), st.integers(1, 9))
def test_bit_sliced_index_selects_top_k_rows(matrix, k):
    slices = BitSlicedIndex(matrix).weighted_sum(matrix[-1])
    top_indices = select_top_k_rows(slices, pack_bitmap(np.ones(len(matrix), bool)), k)
    assert sorted(top_indices) == sorted(
        np.argsort(-matrix @ matrix[-1], kind="stable")[:k]
    )


def test_top_inner_products_match_reference(spark, corpus):
    results_df = jobs.embedding_top_products(spark, corpus)
    assert_matches_reference(results_df, "embedding_top_products", corpus)


def test_inner_products_are_independent_of_shard_and_block_size(vectors):
    vectors_df = vectors(
        (np.random.default_rng(0).integers(-2, 3, (300, 3)) / 64).tolist()
    )
    queries_df = vectors_df.filter("vec_id < 30")
    sharded_df = top_inner_products(
        queries_df, vectors_df, shard_rows=40, block_queries=8
    )
    assert "hashpartitioning(tile" not in get_executed_plan(sharded_df)
    assert collect_ranked_results(sharded_df) == collect_ranked_results(
        top_inner_products(queries_df, vectors_df)
    )


def test_top_inner_products_handles_edge_case_vectors(vectors):
    valid_vectors = [
        [1, -0.01],
        [0, 0],
        [],
        [2.0**40],
        [1, 1],
        [1, 1],
        [2, 2],
        [-1e30, 0],
    ]
    vectors_df = vectors(
        valid_vectors + INVALID_VECTORS, [0, 1, 2, 3, 4, 4, None, 5, 6, 7, 8, 9]
    )
    vectors_df = add_conflicting_columns(vectors_df, CONFLICTING_COLUMNS)
    results_df = top_inner_products(vectors_df.filter("vec_id IN (0, 7)"), vectors_df)
    assert collect_ranked_results(results_df) == [
        (3, 2**52),
        (4, 64 * 63),
        (1, 0),
        (2, 0),
        (5, -(2**63)),
    ]


def test_ascend_starts_at_longest_prefix_match_and_visits_each_row_once_per_tree():
    points = np.random.default_rng(0).standard_normal((200, 8), np.float32)
    forest = LSHForest(points, trees=3, seed=0)
    prefix_lengths, candidates = zip(*forest.ascend(forest.descend(points[7:8])[0]))
    assert prefix_lengths == tuple(range(HASH_BITS, -1, -1)) and candidates[
        0
    ].tolist() == [7, 7, 7]
    assert np.bincount(np.concatenate(candidates)).tolist() == [3] * 200


def test_neighbours_have_exact_scores_and_high_recall(spark, large_extract):
    embeddings_df = spark.read.parquet(f"{large_extract}/embeddings.parquet")
    ids, matrix = map(
        np.array,
        zip(*sorted(collect_by_key(embeddings_df, "vec_id", "embedding").items())),
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = {
        q: dict(zip(ids, unit_vectors @ query))
        for q, query in zip(ids, unit_vectors)
        if q % 50 == 0
    }
    ground_truth = {
        (q, v)
        for q, scores in similarities.items()
        for v in sorted(scores, key=scores.get)[-6:-1]
    }

    neighbours_df = jobs.embedding_neighbours(spark, large_extract)
    pair_scores = {
        (row.query_id, row.vec_id): row.score for row in neighbours_df.collect()
    }
    assert pair_scores == pytest.approx(
        {(q, v): similarities[q][v] for q, v in pair_scores}, abs=1e-12
    )
    recall = len(ground_truth & pair_scores.keys()) / len(ground_truth)
    assert len(pair_scores) == len(ground_truth) and recall >= 0.9
    assert measure_recall(
        neighbours_df, embeddings_df.filter("vec_id % 50 = 0"), embeddings_df
    ) == pytest.approx(recall)


def test_nearest_neighbours_handles_edge_case_vectors(vectors):
    valid_vectors = [
        [1, 0],
        [0, 0],
        [],
        [3e38],
        [0, 1e-40],
        [0, 1e-40],
        [1, 1],
        [-1, 0],
    ]
    vectors_df = vectors(
        valid_vectors + INVALID_VECTORS, [0, 1, 2, 3, 4, 4, None, 5, 6, 7, 8, 9]
    )
    vectors_df = add_conflicting_columns(vectors_df, CONFLICTING_COLUMNS)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id IN (0, 1, 7)"), vectors_df
    )
    assert collect_ranked_results(neighbours_df) == [(3, 1), (4, 0), (5, -1)]


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(vectors):
    vectors_df = vectors([[0.1, 0.7, -0.3]] * 500)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id = 2"), vectors_df, shard_rows=100
    )
    assert [vec_id for vec_id, _ in collect_ranked_results(neighbours_df)] == [
        0,
        1,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_returns_no_rows_without_candidates(vectors, search):
    single_df, empty_df = vectors([[1]]), vectors([])
    assert all(
        search(*inputs).isEmpty()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    )
