"""Blockwise top-k vector search using any index that fits in a task's memory.

Corpus vectors are hash-partitioned into shards and queries into blocks, both of bounded size. A
task indexes one shard and searches it for one block. The per-task top-k results are then merged.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.arrays import lengths_to_parent_indices, concat_ranges

# The corpus is replicated per block and queries per shard, so square tiles minimize shuffle size.
TILE_SIDE = 32_768


class Vectors(NamedTuple):
    """Vectors as the rows of a matrix, in ascending order of their ids."""

    ids: np.ndarray
    matrix: np.ndarray

    def rows_of(self, vec_id: int) -> slice:
        return slice(
            *(np.searchsorted(self.ids, vec_id, side) for side in ("left", "right"))
        )


# Takes queries and a shard; yields the top row indices and their scores for each query, in order.
ShardSearch = Callable[[Vectors, Vectors], Iterable[tuple[np.ndarray, np.ndarray]]]


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows that have a `vec_id` and an `embedding` without null or non-finite components."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    projected = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return projected.filter(F.col("vec_id").isNotNull() & is_finite)


def search_in_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    search: ShardSearch,
    *,
    k: int,
    score_type: str,
    shard_rows: int,
    block_queries: int,
) -> DataFrame:
    """Return the top k matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Ties are broken by the smaller id. Vectors are deduplicated by id, keeping the minimum.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_shards = max(1, ceil(corpus.count() / shard_rows))
    num_cores = corpus.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        ceil(queries.count() / block_queries), ceil(num_cores / num_shards)
    )

    def assign_tiles(
        df: DataFrame, hashed: tuple[str, int], fanout: tuple[str, int]
    ) -> DataFrame:
        deduped = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        assigned = deduped.withColumns(
            {
                hashed[0]: _assign_hash_partition(hashed[1]),
                fanout[0]: _replicate_to_partitions(fanout[1]),
            }
        )
        tile = (F.col("shard") * num_blocks + F.col("block")).cast("int").alias("tile")
        num_partitions = min(num_shards * num_blocks, 64 * num_cores)
        return assigned.select("vec_id", "embedding", tile).repartitionById(
            num_partitions, "tile"
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(search, np.dtype(score_type), block, shard)

    query_tiles = assign_tiles(
        queries, ("block", num_blocks), ("shard", num_shards)
    ).groupBy("tile")
    corpus_tiles = assign_tiles(
        corpus, ("shard", num_shards), ("block", num_blocks)
    ).groupBy("tile")
    candidates = query_tiles.cogroup(corpus_tiles).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_hash_partition(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _replicate_to_partitions(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _search_tile(
    search: ShardSearch, score_dtype: np.dtype, block: pa.Table, shard: pa.Table
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_dtype))]
    if len(block) and len(shard):
        queries, corpus = _as_vectors(block, shard)
        for query_id, (indices, scores) in zip(
            queries.ids, search(queries, corpus), strict=True
        ):
            results.append(
                (np.full(len(indices), query_id), corpus.ids[indices], scores)
            )
    return pa.table(
        [np.concatenate(col) for col in zip(*results)], ["query_id", "vec_id", "score"]
    )


def _as_vectors(*tables: pa.Table) -> Iterator[Vectors]:
    """Convert each table to `Vectors`, zero-padding all vectors to the same dimension."""
    tables = [table.sort_by("vec_id") for table in tables]
    embeddings = [table["embedding"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in embeddings]
    dim = max(1, *(sizes.max() for sizes in lengths))
    for table, vectors, sizes in zip(tables, embeddings, lengths):
        matrix = np.zeros((len(table), dim))
        matrix[lengths_to_parent_indices(sizes), concat_ranges(0, sizes)] = (
            vectors.flatten().to_numpy()
        )
        yield Vectors(table["vec_id"].to_numpy(), matrix)
