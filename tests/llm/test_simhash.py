import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyloom.llm import jobs, simhash
from tallyloom.llm.components import connected_components
from tests.builders import collect_by_key, create_df
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_cluster_labels(
    fingerprints: list[int], max_distance: int = 4
) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component, comparing all pairs."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(bits)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def group_by_label(labels: dict) -> set[frozenset]:
    return {
        frozenset(k for k in labels if labels[k] == label)
        for label in set(labels.values())
    }


def test_job_matches_all_pairs_reference(spark, corpus):
    rows = jobs.near_duplicates(spark, corpus).orderBy("doc_id").collect()
    labels = reference_cluster_labels([int(row.fingerprint, 16) for row in rows])
    assert [row.component_id for row in rows] == [
        rows[label].doc_id for label in labels
    ]
    texts = collect_by_key(
        spark.read.parquet(f"{corpus}/documents.parquet"), "doc_id", "text"
    )
    assert all(
        r.fingerprint == f"{plain_fingerprint(texts[r.doc_id]):016x}"
        for r in rows[:100]
    )


def test_edge_case_and_long_texts_are_fingerprinted_without_truncation(documents):
    long_text = generate_text(30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e",
        "x y " * 9,
        long_text,
        f"{long_text} {generate_text(40_000, 1)}",
    ]
    docs_df = add_conflicting_columns(
        documents(texts), "fingerprint component_id member leader root"
    )
    actual = collect_by_key(
        simhash.find_near_duplicate_groups(docs_df),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    fingerprints = list(map(plain_fingerprint, texts))
    assert {
        doc_id: (bits % 2**64, component_id)
        for doc_id, (bits, component_id) in actual.items()
    } == dict(enumerate(zip(fingerprints, reference_cluster_labels(fingerprints))))


@pytest.mark.parametrize(("distance", "block_points"), [(4, 1024), (4, 16), (1, 1024)])
def test_grid_blocking_preserves_connectivity_in_dense_cluster(
    spark, monkeypatch, distance, block_points
):
    monkeypatch.setattr(simhash, "BLOCK_POINTS", block_points)
    rng = random.Random(distance)
    flipped_bits = (rng.sample(range(64), rng.randint(1, 7)) for _ in range(600))
    masks = (sum(1 << bit for bit in bits) for bits in flipped_bits)
    fingerprints = sorted({(mask ^ 0x9F3779B97F4A7C15) - 2**63 for mask in masks})
    edges_df = simhash.link_fingerprints(
        create_df(spark, "fingerprint long", *zip(fingerprints)), distance
    )
    roots = dict(zip(fingerprints, fingerprints)) | collect_by_key(
        connected_components(edges_df), "node", "root"
    )
    assert group_by_label(roots) == group_by_label(
        dict(zip(fingerprints, reference_cluster_labels(fingerprints, distance)))
    )


def test_equal_segment_popcounts_alone_do_not_create_edge(spark):
    fingerprints_df = create_df(spark, "fingerprint long", (0b01_01_01,), (0b10_10_10,))
    assert simhash.link_fingerprints(fingerprints_df, 4).isEmpty()


def test_long_chain_and_star_graphs_form_two_components(spark):
    chain_df = spark.range(100).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    star_df = spark.range(1000, 1200).select(
        F.col("id").alias("a"), F.lit(1100).alias("b")
    )
    roots = collect_by_key(
        connected_components(chain_df.union(star_df)), "node", "root"
    )
    assert group_by_label(roots) == {
        frozenset(range(101)),
        frozenset(range(1000, 1200)),
    }


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(documents):
    a, b, c = (generate_text(50, seed) for seed in range(3))
    doc_ids = [4, 4, None, 9, None, None, 4, 8, 7]
    docs_df = documents([a, a, a, a.upper(), b, b, c, None, ""], doc_id=doc_ids)
    docs_df = add_conflicting_columns(docs_df, "key_id row fingerprint")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_key(deduplicated_df, "text", "doc_id") == {
        a: 4,
        b: None,
        c: 4,
        "": 7,
    }
    assert simhash.drop_near_duplicates(documents([])).isEmpty()
