import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import jobs, quality
from tallyloom.llm.sampling import sample_balanced_by_label
from tests.builders import collect_by_key, create_df, values
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

# Synthetic test data: deliberately corrupted text.
LOW_QUALITY_TEXT = "buy### now$$$ win&&& "


@pytest.fixture(scope="module")
def model(spark, documents) -> quality.QualityModel:
    texts = [
        f"{generate_text(20, n)} {LOW_QUALITY_TEXT * (n % 2)}{generate_text(20, -n)}"
        for n in range(60)
    ]
    label_rows = [
        *((n, 1 - n % 2) for n in range(60)),
        (0, 1),
        (None, 0),
        (2, None),
        (4, 7),
        (99, 0),
    ]
    labels_df = add_conflicting_columns(
        create_df(spark, "doc_id long, quality int", *label_rows), "text label"
    )
    return quality.train_quality_model(
        add_conflicting_columns(documents(texts), "label draw quality"), labels_df
    )


def test_held_out_predictions_meet_per_class_recall_thresholds(spark, corpus):
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet")
    scored_rows = (
        jobs.document_quality(spark, corpus).join(labels_df, "doc_id", "left").collect()
    )
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % 3 == 1) for r in scored_rows
    )
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored_rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        is_correct = [
            r.predicted == label
            for r in scored_rows
            if r.held_out and r.quality == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_detects_low_quality_span_anywhere_in_long_text(documents, model):
    long_text = generate_text(100_000, 99)
    docs_df = documents(
        [
            long_text,
            f"{long_text} {LOW_QUALITY_TEXT}",
            f"{long_text} {LOW_QUALITY_TEXT}{long_text}",
        ]
    )
    clean_score, *corrupted_scores = values(
        quality.score_quality(docs_df, model), "score", "doc_id"
    )
    assert max(corrupted_scores) < 0.5 < clean_score


def test_scores_are_independent_of_chunk_boundaries_and_batching(model):
    texts = [" " * offset + "q#q" for offset in range(80, 80 + 2 * quality.CHUNK_BYTES)]
    batch_scores = model.probabilities(pa.array(texts)).to_pylist()
    (single_score,) = model.probabilities(pa.array(texts[:1])).to_pylist()
    assert batch_scores == pytest.approx([single_score] * len(texts), abs=2e-6)


def test_scores_edge_case_texts(documents, model):
    docs_df = add_conflicting_columns(documents(EDGE_CASE_TEXTS), "score")
    scores = values(quality.score_quality(docs_df, model), "score", "doc_id")
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    assert quality.score_quality(documents([]), model).isEmpty()


@pytest.mark.parametrize(("marks", "share"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_are_constant_when_training_data_lacks_a_class(
    spark, documents, marks, share
):
    docs_df = documents(["a", None])
    constant_model = quality.train_quality_model(
        docs_df, create_df(spark, "doc_id long, quality int", *marks)
    )
    assert values(quality.score_quality(docs_df, constant_model), "score") == [
        share,
        share,
    ]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    examples_df = spark.range(2000).select(
        F.col("id").alias("doc_id"),
        (F.col("id") < 100).alias("label"),
        F.lit("12345").alias("text"),
    )
    sample_df, label_counts = sample_balanced_by_label(examples_df, 100, 10_000)
    sample_counts = collect_by_key(sample_df.groupBy("label").count(), "label", "count")
    assert label_counts == {True: 100, False: 1900}
    assert sum(sample_counts.values()) == 100 and min(sample_counts.values()) > 35
    small_sample_ids = values(
        sample_balanced_by_label(examples_df.repartition(3), 100, 52)[0], "doc_id"
    )
    assert len(small_sample_ids) == 10 and set(small_sample_ids) < set(
        values(sample_df, "doc_id")
    )
