import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import jobs
from tallyloom.llm.arrays import flag_run_starts, hash64
from tallyloom.llm.recompression import compute_window_anchors
from tallyloom.llm.repeats import remove_duplicate_spans
from tallyloom.session import session_settings
from tallyloom.sources.scratch import materialize
from tests.builders import collect_by_key
from tests.comparison import assert_matches_reference
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns


def reference_deduplicated_words(
    texts: list[str | None], window: int
) -> list[list[bytes]]:
    words_by_doc = [(text or "").encode().split() for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        duplicate_starts = (
            i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


def assert_deduplicated(docs_df, texts: list[str | None], window: int) -> None:
    rows = remove_duplicate_spans(docs_df, window=window).orderBy("doc_id").collect()
    for row, expected_words in zip(
        rows, reference_deduplicated_words(texts, window), strict=True
    ):
        assert (row.text or "").encode().split() == expected_words
        assert row.n_words - row.n_removed == len(expected_words)
        assert row.n_removed == sum(span.stop - span.start for span in row.removed)


SMALL_VOCAB_SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


@settings(max_examples=500, deadline=None)
@given(SMALL_VOCAB_SEQUENCES.filter(bool), SMALL_VOCAB_SEQUENCES, SMALL_VOCAB_SEQUENCES)
def test_anchor_depends_only_on_its_window(window, prefix, suffix):
    isolated_anchors = compute_window_anchors(hash64(np.array(window)), len(window))
    anchors_in_context = compute_window_anchors(
        hash64(np.array(prefix + window + suffix)), len(window)
    )
    assert anchors_in_context[len(prefix)] == isolated_anchors[0]


def test_anchors_are_sparse():
    assert (
        flag_run_starts(compute_window_anchors(hash64(np.arange(50_000)), 35)).mean()
        < 0.1
    )


def test_job_matches_reference(spark, corpus):
    assert_matches_reference(
        jobs.repeated_passages(spark, corpus), "repeated_passages", corpus
    )


@pytest.mark.parametrize(("window", "alphabet"), [(1, 3000), (6, 4), (12, 2), (35, 2)])
def test_deduplication_is_exact_across_arrow_batches(
    spark, documents, window, alphabet
):
    rng = random.Random(window)
    vocabulary = list(map(str, range(alphabet)))
    words_by_doc = [rng.choices(vocabulary, k=rng.randrange(120)) for _ in range(40)]
    for words in words_by_doc[:25]:
        source_words = rng.choice(words_by_doc)
        position = rng.randrange(60)
        words[position:position] = source_words[position // 2 :][
            : window + rng.randint(-2, 9)
        ]
    texts = list(map(" ".join, words_by_doc + words_by_doc[:3]))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_deduplicated(documents(texts, partitions=3), texts, window)


def test_task_output_is_independent_of_input_row_order(documents, monkeypatch):
    texts = [
        f"{generate_text(10, n)} {generate_text(60)} {generate_text(10, -n)}"
        for n in range(1, 7)
    ]
    docs_df = documents(texts, partitions=1)
    output_dfs = []
    original_map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        output_dfs.append(original_map_in_arrow(df, *args))
        return output_dfs[-1]

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    for ascending in (True, False):
        remove_duplicate_spans(
            materialize(docs_df.sortWithinPartitions("doc_id", ascending=ascending))
        )
    spans, windows, *descending_outputs = (sorted(df.collect()) for df in output_dfs)
    assert windows and descending_outputs == [spans, windows]


def test_handles_edge_case_periodic_and_long_texts(documents):
    periods_and_lengths = [(1, 35), (1, 36), (2, 37), (3, 37), (5, 44), (1, 900)]
    periodic_texts = [
        f"{generate_text(20, n)} {' '.join(f'w{n}-{i % period}' for i in range(length))} {generate_text(20, -n)}"
        for n, (period, length) in enumerate(periods_and_lengths, 1)
    ]
    long_text = (
        f"{generate_text(40, 77)} {generate_text(200_000, 78)} {generate_text(40, 77)}"
    )
    texts = [*EDGE_CASE_TEXTS, *periodic_texts, long_text]
    docs_df = add_conflicting_columns(
        documents(texts), "N_words removed key_id start stretches found doc row"
    )
    assert_deduplicated(docs_df, texts, 35)


def test_preserves_whitespace_in_remaining_text(documents):
    texts = ["p  q\na b c\tr\n", "a\nb c s", " t a b c\n", " as  it\nwas ", None]
    cleaned = collect_by_key(
        remove_duplicate_spans(documents(texts), window=3), "doc_id", "text"
    )
    assert cleaned == {0: "p  q\nr\n", 1: "s", 2: " t", 3: " as  it\nwas ", 4: None}


def test_handles_null_ids_duplicate_ids_and_empty_input(documents):
    docs_df = documents(
        ["a b", "a b", "c d", "x c d", "e f"], doc_id=[1, 1, None, None, 1]
    )
    cleaned = (
        remove_duplicate_spans(docs_df, window=2).select("doc_id", "text").collect()
    )
    expected = {(1, ""): 2, (None, ""): 1, (None, "x"): 1, (1, "e f"): 1}
    assert Counter(map(tuple, cleaned)) == expected
    assert remove_duplicate_spans(documents([])).isEmpty()
