import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm import jobs, language
from tallyloom.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tallyloom.llm.sampling import held_out
from tests.builders import collect_by_key
from tests.llm.samples import add_conflicting_columns

TRAINING_TEXTS = {
    "de": "Der Schüler schreibt, und die Schülerin rechnet.",
    "en": "The pupil is writing, and the teacher is counting.",
}


@pytest.fixture(scope="module")
def model(documents) -> LanguageModel:
    docs_df = documents(
        [*TRAINING_TEXTS.values(), None, "unlabelled"],
        lang=[*TRAINING_TEXTS, "en", None],
    )
    return train_language_model(
        add_conflicting_columns(docs_df, "label level feature n")
    )


def reference_scores(word: str) -> list[float]:
    def extract_features(word: str, level: int) -> list[str]:
        padded = word if level == 1 else f" {word} "
        ngrams = [padded[i : i + level] for i in range(len(padded) - level + 1)]
        return ngrams if level else [word]

    for level in (0, 5, 4, 3, 2, 1):
        language_counts = [
            Counter(
                f
                for token in re.findall(r"\w+", text.lower())
                for f in extract_features(token, level)
            )
            for text in TRAINING_TEXTS.values()
        ]
        pooled_counts = sum(language_counts, Counter())
        if known_features := [
            f for f in extract_features(word, level) if f in pooled_counts
        ]:
            return [
                np.log(
                    [
                        c[f] / c.total()
                        + 0.01 * pooled_counts[f] / pooled_counts.total()
                        for f in known_features
                    ]
                ).mean()
                for c in language_counts
            ]
    return [0.0, 0.0]


@settings(deadline=None)
@given(
    st.lists(
        st.text("schüertingx", min_size=1, max_size=9) | st.just("the"), min_size=1
    )
)
def test_scores_match_per_word_backoff_reference(model, words):
    totals = np.sum([reference_scores(word) for word in words], axis=0)
    expected = 1 / (1 + math.exp(-abs(totals[0] - totals[1]) / math.sqrt(len(words))))
    (prediction,) = model.predict(pa.array([", 7".join(words).upper()])).to_pylist()
    assert prediction["score"] == pytest.approx(expected, abs=1e-5)


def test_predictions_are_independent_of_feature_batch_size(model, monkeypatch):
    texts = pa.array(["schreibtthepupil" * 40, "the x schülerinnen", "", "qqq"])
    expected = model.predict(texts)
    monkeypatch.setattr(language, "FEATURES_AT_ONCE", 3)
    assert model.predict(texts) == expected


def test_handles_edge_case_unseen_and_long_texts(documents, model):
    expected = {
        None: "und",
        "": "und",
        " 12 + 3 🙂\n": "und",
        "thinking": "en",
        "Schreiberin": "de",
        "確認": "de",
        "the " * 200_000 + "und " * 900_000: "de",
    }
    docs_df = add_conflicting_columns(documents(list(expected)), "lang_pred score")
    predictions = collect_by_key(
        identify_language(docs_df, model), "text", "lang_pred", "score"
    )
    assert {text: lang for text, (lang, _) in predictions.items()} == expected
    assert (predictions[None][1], predictions["確認"][1]) == (0, 0.5)


def test_empty_model_predicts_undetermined(documents):
    empty_model = train_language_model(documents([], lang=[]))
    assert identify_language(documents(["the"]), empty_model).first().lang_pred == "und"
    assert identify_language(documents([]), empty_model).isEmpty()


def test_held_out_documents_are_predicted_but_excluded_from_training(
    spark, corpus, tmp_path
):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    masked_df = docs_df.withColumn(
        "lang", F.when(held_out(), "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = (
        jobs.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .filter("held_out")
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions_df.collect()]) >= 0.98
    )
