"""Near-duplicate detection using SimHash and a grid join on per-segment bit counts.

Each fingerprint is split into 32 two-bit segments, whose popcounts form the coordinates of a point.
The Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance.
Points within distance d differ on at most d axes. The axes are therefore split into groups, with
one grid for each combination of all but d groups, so that nearby points share at least one cell.
Candidate pairs in a cell are filtered by Manhattan distance, then verified by Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.components import connected_components
from tallyloom.llm.texts import as_bytes, map_texts, build_row_key
from tallyloom.sources.scratch import materialize

SHINGLE_SEED = 42

# Oversized cells are split into blocks of about this many points, which are compared pairwise.
BLOCK_POINTS = 1024

_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555

# Probability that two random segments have the same popcount.
_EQUAL_COUNT_PROBABILITY = 3 / 8


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits as a long) and `component_id` for each input row.

    Documents are linked when their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint 0 and are linked as usual. Rows with a null id are also linked; a component with
    only null ids has a null `component_id`. Texts are never truncated. Other columns are ignored.
    """
    grouped = _assign_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per group from `find_near_duplicate_groups`.

    All columns are preserved, regardless of their names. Identical rows are also deduplicated.
    """
    grouped = _assign_group_representatives(docs, shingle_words, max_distance)
    representatives = grouped.filter(F.col("member") == F.col("leader")).select(
        "leader.*"
    )
    keys = ["key_id", "key_text"]
    keyed_docs = docs.select(
        *build_row_key(F.col("doc_id"), F.col("text")), F.struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(keys)
        .join(representatives.select(keys).distinct(), keys)
        .select("row.*")
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute SimHash as the bitwise majority of XXH64 word shingle hashes, lowercasing ASCII."""
    return map_texts(partial(_compute_fingerprints, shingle_words), "long", text)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints.

    The edges produce the same connected components as linking all pairs within `max_distance`.
    """
    if not 0 <= max_distance < _SEGMENTS - 1:
        raise ValueError(f"max_distance must lie between 0 and {_SEGMENTS - 2}")
    masks = ", ".join(
        f"{mask}L" for mask in _build_grid_masks(fingerprints.count(), max_distance)
    )
    cells = fingerprints.select(
        "fingerprint", F.explode(F.expr(f"array({masks})")).alias("grid")
    ).select(
        "fingerprint",
        F.xxhash64("grid", _encode_segment_counts().bitwiseAND(F.col("grid"))).alias(
            "cell"
        ),
    )
    return (
        _assign_tiles(cells)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .withColumn("point", _encode_segment_counts())
        .mapInArrow(partial(_link_tiles, max_distance), "a long, b long")
    )


def _assign_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    doc_id = F.col("doc_id")
    member = F.struct(
        doc_id.isNull().alias("unnamed"), doc_id, *build_row_key(doc_id, F.col("text"))
    )
    hashed_docs = materialize(
        docs.select(
            doc_id,
            member.alias("member"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    components = connected_components(link_fingerprints(fingerprints, max_distance))
    linked = materialize(
        fingerprints.join(components.toDF("fingerprint", "root"), "fingerprint")
    )
    component_representatives = materialize(
        linked.groupBy("root").agg(F.min("first").alias("leader"))
    )
    assignments = linked.join(component_representatives, "root").select(
        "fingerprint", "leader"
    )
    # Materialize so that adaptive query execution can split skewed fingerprints in the final join.
    representatives = materialize(
        fingerprints.join(assignments, "fingerprint", "left").select(
            "fingerprint", F.coalesce("leader", "first").alias("leader")
        )
    )
    return hashed_docs.join(representatives, "fingerprint")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(as_bytes(texts)):
        words = text.lower().split()
        shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _encode_segment_counts() -> Column:
    """Encode segment popcounts in unary (00, 01, 11), so Hamming equals Manhattan distance."""
    low = F.col("fingerprint")
    high = F.shiftrightunsigned("fingerprint", 1)
    any_set = low.bitwiseOR(high)
    both_set = low.bitwiseAND(high)
    return any_set.bitwiseAND(_LOW_BITS).bitwiseOR(
        F.shiftleft(both_set.bitwiseAND(_LOW_BITS), 1)
    )


def _build_grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return a bit mask selecting the axes of each grid.

    Larger inputs use more, finer grids. This does not change which fingerprints are connected.
    """
    for n_groups in range(max_distance + 2, min(max_distance + 8, _SEGMENTS) + 1):
        groups_per_grid = n_groups - max_distance
        if (
            n_points
            * _EQUAL_COUNT_PROBABILITY ** (_SEGMENTS * groups_per_grid / n_groups)
            <= BLOCK_POINTS / 4
        ):
            break
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(g, _SEGMENTS, n_groups))
        for g in range(n_groups)
    ]
    grid_masks = [sum(subset) for subset in combinations(group_masks, groups_per_grid)]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(cells: DataFrame) -> DataFrame:
    """Assign points to bounded-size tiles so that every pair in a cell shares at least one tile."""
    block_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_POINTS).alias("blocks")
    )
    skewed_cells = materialize(block_counts.filter(F.col("blocks") > 2))
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_pairs = cells.join(skewed_cells, "cell", "left").withColumns(
        {
            "own": F.pmod(F.xxhash64("fingerprint"), n_blocks),
            "other": F.explode(F.sequence(F.lit(0), n_blocks - 1)),
        }
    )
    tile = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    needs_comparison = F.col("blocks").isNull() | (F.col("own") != F.col("other"))
    return block_pairs.filter(needs_comparison).select(
        tile.alias("tile"), "fingerprint"
    )


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_tile = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_tile, [column.to_numpy() for column in batch.columns]]
        )
        complete_tiles, pending_tile = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield _build_spanning_forest(*complete_tiles, max_distance)
    yield _build_spanning_forest(*pending_tile, max_distance)


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, points: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of near-duplicate pairs within tiles, with fewer edges than nodes."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    rows = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, "right") - rows - 1
    for offset in count(1):
        rows = rows[remaining_in_tile[rows] >= offset]
        if not len(rows):
            break
        candidates = rows[
            _hamming_distance(points[rows], points[rows + offset]) <= max_distance
        ]
        matches = candidates[
            _hamming_distance(
                fingerprints[candidates], fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while not np.array_equal(a := roots[left], b := roots[right]):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
