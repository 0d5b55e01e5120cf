"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its known n-grams, using the largest n with a match. The predicted
language is the one with the highest total word score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    RollingHash,
    hash64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tallyloom.llm.sampling import sample_balanced_by_label
from tallyloom.llm.texts import (
    SLICE_BYTES,
    iter_bounded_slices,
    byte_lengths,
    flatten_to_bytes,
    map_texts,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5

# Feature level for whole words; an n-gram's level is its length.
_WORD_LEVEL = 0

# Smoothing: a feature unseen in a language gets this fraction of its corpus frequency.
_UNSEEN_SHARE = 0.01

# Batch size that bounds memory, since each feature expands to every language it occurs in.
FEATURES_AT_ONCE = 1 << 16


class FeatureTable(NamedTuple):
    """Sparse table of sorted feature hashes, with `offsets` indexing into `languages` and `gains`.

    A gain is the feature's log frequency in a language minus the baseline for unseen features.
    Unseen (feature, language) pairs need no entry, so model size scales with the sample rather
    than the number of languages.
    """

    features: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    levels: list[FeatureTable]

    def predict(self, texts: pa.Array) -> pa.Array:
        tokens, token_idx, text_idx = _tokenize(texts)
        words = _Words(tokens)

        def sum_by_text(per_word: np.ndarray) -> np.ndarray:
            per_token = np.bincount(words.token, per_word, len(tokens))
            return np.bincount(text_idx, per_token[token_idx], len(texts))

        n_words = sum_by_text(np.ones(len(words.token)))
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_words = n_words > 0
            totals = np.stack(
                [sum_by_text(column) for column in self._scores(words)], 1
            )[has_words]
            # Words are not independent, so divide the evidence by the square root of their count.
            logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
                n_words[has_words, None]
            )
            best_idx[has_words], score[has_words] = totals.argmax(axis=1), 1 / np.exp(
                logits
            ).sum(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [names, pa.array(score)], ["lang_pred", "score"]
        )

    def _scores(self, words: "_Words") -> np.ndarray:
        sums = np.zeros((len(self.languages), len(words.token)))
        hits = np.zeros(len(words.token), np.int64)
        for level in (_WORD_LEVEL, *range(MAX_NGRAM_LENGTH, 0, -1)):
            features, offsets, languages, gains = self.levels[level]
            if not len(features):
                continue
            for hashes, word_idx in words.features(level, np.flatnonzero(hits == 0)):
                feature_idx = np.searchsorted(features, hashes)
                is_known = features.take(feature_idx, mode="clip") == hashes
                feature_idx = feature_idx[is_known]
                word_idx = word_idx[is_known]
                n_langs = offsets[feature_idx + 1] - offsets[feature_idx]
                entries = concat_ranges(offsets[feature_idx], n_langs)
                flat_idx = np.ravel_multi_index(
                    (languages[entries], word_idx.repeat(n_langs)), sums.shape
                )
                np.add.at(sums.reshape(-1), flat_idx, gains[entries].astype(float))
                np.add.at(hits, word_idx, 1)
        return np.divide(sums, np.maximum(hits, 1), out=sums)


def train_language_model(
    docs: DataFrame, *, sample_rows: int = 8192, sample_bytes: int = 32 << 20
) -> LanguageModel:
    """Train a model from word and n-gram counts per `lang` in a sample of whole labelled documents.

    The sample is capped at `sample_rows` documents and `sample_bytes` bytes, split evenly across
    languages. This bounds the model size; the vocabulary is not pruned.
    """
    examples = docs.select("doc_id", F.col("lang").alias("label"), "text")
    sample, sizes = sample_balanced_by_label(examples, sample_rows, sample_bytes)
    partial_counts = sample.mapInArrow(
        _count_features, "label string, level int, feature long, n double"
    )
    table = (
        partial_counts.groupBy("label", "level", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    languages = sorted(sizes)
    by_level = (
        table.filter(pc.field("level") == level)
        for level in range(MAX_NGRAM_LENGTH + 1)
    )
    return LanguageModel(
        languages, [_build_feature_table(counts, languages) for counts in by_level]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its `score` from 0 to 1.

    Requires no shuffle. The result is `und` with score 0 if the text is null or has no letters, or
    if the model has no languages. Ties are broken alphabetically. All rows are returned, including
    duplicates, and existing `lang_pred` and `score` columns are overwritten.
    """
    prediction = map_texts(model.predict, "lang_pred string, score double", "text")
    fields = {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    return docs.withColumn("lang_pred", prediction).withColumns(fields)


def _build_feature_table(counts: pa.Table, names: list[str]) -> FeatureTable:
    hashes = counts["feature"].to_numpy().view(np.uint64)
    features, feature_idx = np.unique(hashes, return_inverse=True)
    languages = pc.index_in(counts["label"], pa.array(names, pa.string())).to_numpy()
    occurrences = counts["n"].to_numpy()
    language_freq = occurrences / np.bincount(languages, occurrences)[languages]
    corpus_freq = np.bincount(feature_idx, occurrences)[feature_idx] / occurrences.sum()
    gains = np.float32(np.log1p(language_freq / (_UNSEEN_SHARE * corpus_freq)))
    order = np.lexsort((languages, feature_idx))
    return FeatureTable(
        features,
        lengths_to_offsets(np.bincount(feature_idx)),
        languages[order],
        gains[order],
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on whitespace; return distinct tokens and each occurrence's token and text indices."""
    split = pc.ascii_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_parent_indices(split.value_lengths().to_numpy()),
    )


class _Words:
    """Runs of letters extracted from tokens, lowercased and padded with a space on each side."""

    def __init__(self, tokens: pa.Array):
        space, empty = (pa.scalar(text, tokens.type) for text in (" ", ""))
        padded = pc.binary_join_element_wise(pc.utf8_lower(tokens), space, empty)
        text = " " + flatten_to_bytes(padded)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1])
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2] + 2
        self._hashes = RollingHash(hash64(np.where(is_letter, code_points, ord(" "))))
        self.token = np.cumsum(code_points == ord(" "))[self._starts] - 1

    def features(
        self, level: int, word_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (hashes, word indices) for the given words or their n-grams."""
        starts = self._starts[word_idx]
        lengths = self._lengths[word_idx]
        if level == 1:
            starts, lengths = starts + 1, lengths - 2
        widths = lengths if level == _WORD_LEVEL else np.full(len(word_idx), level)
        offsets = lengths_to_offsets(np.maximum(lengths - widths + 1, 0))
        for batch_start in range(0, offsets[-1], FEATURES_AT_ONCE):
            positions = np.arange(
                batch_start, min(batch_start + FEATURES_AT_ONCE, offsets[-1])
            )
            idx = offsets.searchsorted(positions, "right") - 1
            yield self._hashes(
                starts[idx] + positions - offsets[idx], widths[idx]
            ), word_idx[idx]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in iter_bounded_slices(byte_lengths(texts), SLICE_BYTES):
                yield from _count_label_features(label, texts[chunk])


def _count_label_features(
    label: pa.Scalar, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    tokens, token_idx, _ = _tokenize(texts)
    words = _Words(tokens)
    word_counts = np.bincount(token_idx, minlength=len(tokens))[words.token]
    for level in range(MAX_NGRAM_LENGTH + 1):
        for hashes, word_idx in words.features(level, np.arange(len(word_counts))):
            features, feature_idx = np.unique(hashes, return_inverse=True)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(features)),
                    "level": np.full(len(features), level, np.int32),
                    "feature": features.view(np.int64),
                    "n": np.bincount(feature_idx, word_counts[word_idx]),
                }
            )
