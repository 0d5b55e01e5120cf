"""A text quality classifier based on a small byte-level convolutional network.

Bytes are embedded and convolved in overlapping chunks that cover the whole text, followed by
global max pooling and a single logistic output. The filters are too narrow to detect repeated
words, so bytes in repeated sequences get an additional repetition embedding (`echo`).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from tallyloom.llm.sampling import sample_balanced_by_label
from tallyloom.llm.texts import (
    iter_bounded_slices,
    byte_lengths,
    flatten_to_bytes,
    map_texts,
)

FILTERS, FILTER_BYTES, EMBEDDING_SIZE = 32, 6, 8

# Filter positions per chunk. Chunks overlap by FILTER_BYTES - 1, so each position is covered once.
CHUNK_BYTES = 128

# A byte is flagged as repeated if the ECHO_BYTES bytes ending at it also occur at most
# ECHO_DISTANCE bytes earlier.
ECHO_BYTES, ECHO_DISTANCE = 16, 24

_PADDING, _ECHO = 256, 257
_CHUNKS_AT_ONCE, _LONG_TEXT_CHUNKS = 32, 256
_BATCH_ROWS = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.1


class QualityModel(NamedTuple):
    """Network weights: a few thousand parameters, regardless of the training set size."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        logits = []
        for row_slice in iter_bounded_slices(
            byte_lengths(texts) + CHUNK_BYTES, 1 << 18
        ):
            chunks, chunk_counts = _split_into_chunks(texts[row_slice])
            maxima = np.hstack(
                [activation.max(axis=2) for activation in self.responses(chunks)]
            )
            pooled = np.maximum.reduceat(
                maxima, lengths_to_offsets(chunk_counts)[:-1], axis=1
            ).T
            logits.append(
                np.maximum(pooled - self.thresholds, 0) @ self.output + self.bias
            )
        return pa.array(_sigmoid(np.concatenate(logits)).round(6))

    def responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations of shape (filter, chunk, position) in batches that fit in CPU cache."""
        table = np.float32(self.table())
        filters = np.float32(self.filters)
        for start in range(0, len(chunks), _CHUNKS_AT_ONCE):
            batch = chunks[start : start + _CHUNKS_AT_ONCE]
            embedded = table.take(batch, axis=0).reshape(len(batch), -1)
            patches = sliding_window_view(embedded, filters.shape[1], axis=1)[
                :, ::EMBEDDING_SIZE
            ]
            yield (filters @ np.ascontiguousarray(patches).mT).swapaxes(0, 1)

    def table(self) -> np.ndarray:
        return np.vstack([self.embedding, self.embedding + self.echo])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4096,
    sample_bytes: int = 32 << 20,
    steps: int = 300,
    seed: int = 0,
) -> QualityModel:
    """Fit the network to `labels` (`doc_id`, `quality` 0 or 1) on a bounded sample of `docs`.

    The sample is limited to `sample_rows` untruncated documents and `sample_bytes` bytes. Other
    label values and null ids are ignored. If either class is missing, the model predicts the
    smoothed positive rate for every text, which is 0.5 when there are no labels.
    """
    targets = labels.select(
        "doc_id", F.col("quality").alias("label"), F.lit("").alias("text")
    )
    label_sample, counts = sample_balanced_by_label(
        targets.filter(F.col("label").isin(0, 1)), sample_rows, 0
    )
    examples = docs.select("doc_id", "text").join(
        F.broadcast(label_sample.drop("text")), "doc_id"
    )
    sample = sample_balanced_by_label(examples, sample_rows, sample_bytes)[0].toArrow()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    is_positive = sample["label"].to_numpy() == 1

    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    if is_positive.any() and not is_positive.all():
        model = _fit_model(
            model, sample["text"].combine_chunks(), is_positive, steps, rng
        )
    # Training batches are class-balanced, so adjust the bias to restore the true class prior.
    return model._replace(
        bias=model.bias + np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability from 0 to 1 that the whole `text` is of good quality.

    Requires no shuffle. The score depends only on the text, so duplicate rows get the same score.
    Null text is treated as empty, empty input returns no rows, and an existing `score` is replaced.
    """
    return docs.withColumn("score", map_texts(model.probabilities, "double", "text"))


def _split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping chunks as rows of token ids, and the number of chunks per text."""
    data, offsets = flatten_to_bytes(texts)
    # Pad both sides so that filters and repetition features never cross text boundaries.
    overlap = FILTER_BYTES - 1
    chunk_counts = (np.diff(offsets) + overlap + ECHO_DISTANCE) // CHUNK_BYTES + 1
    padded_offsets = lengths_to_offsets(chunk_counts) * CHUNK_BYTES + overlap
    tokens = np.full(padded_offsets[-1], _PADDING, np.int16)
    for dest, start, stop in zip(
        padded_offsets.tolist(), offsets.tolist(), offsets[1:].tolist()
    ):
        tokens[dest : dest + stop - start] = data[start:stop]
    tokens[_compute_repetition_features(tokens)] += _ECHO
    return (
        sliding_window_view(tokens, CHUNK_BYTES + overlap)[::CHUNK_BYTES],
        chunk_counts,
    )


def _compute_repetition_features(tokens: np.ndarray) -> np.ndarray:
    is_repeated = np.zeros(len(tokens), bool)
    is_byte = tokens != _PADDING
    # Shorter periods need no separate check because each has a multiple in this range.
    for distance in range(ECHO_DISTANCE // 2 + 1, ECHO_DISTANCE + 1):
        matches = (tokens[distance:] == tokens[:-distance]) & is_byte[distance:]
        width = 1
        while width < ECHO_BYTES:
            matches = matches[width:] & matches[:-width]
            width = 2 * width
        is_repeated[len(tokens) - len(matches) :] |= matches
    return is_repeated


def _init_model(rng: np.random.Generator) -> QualityModel:
    fan_in = FILTER_BYTES * EMBEDDING_SIZE
    return QualityModel(
        embedding=rng.normal(0, 0.05, (_PADDING + 1, EMBEDDING_SIZE)),
        echo=rng.normal(0, 0.5, EMBEDDING_SIZE),
        filters=rng.normal(0, fan_in**-0.5, (FILTERS, fan_in)),
        thresholds=np.zeros(FILTERS),
        output=np.zeros(FILTERS),
        bias=np.zeros(1),
    )


def _fit_model(
    model: QualityModel,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> QualityModel:
    """Train on class-balanced batches using Adam with weight decay and learning rate decay."""
    chunks, chunk_counts = _split_into_chunks(texts)
    chunks_by_text = np.split(chunks, lengths_to_offsets(chunk_counts)[1:-1])
    # Texts are never truncated, so sample very long ones less often to keep steps fast.
    sample_weights = [
        mask / np.maximum(chunk_counts, _LONG_TEXT_CHUNKS) for mask in (labels, ~labels)
    ]
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        rows_by_class = [
            rng.choice(len(labels), _BATCH_ROWS // 2, p=w / w.sum())
            for w in sample_weights
        ]
        rows = np.concatenate(rows_by_class)
        batch = np.vstack([chunks_by_text[row] for row in rows])
        grads = _compute_gradients(
            model,
            _find_max_activation_inputs(model, batch, chunk_counts[rows]),
            labels[rows],
        )
        lr = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for param, grad, exp_avg, exp_avg_sq in zip(
            model, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            denom = np.sqrt(exp_avg_sq.mean() / (1 - 0.99**step)) + 1e-8
            param -= lr * (exp_avg / (1 - 0.9**step) / denom + _WEIGHT_DECAY * param)
    return model


def _find_max_activation_inputs(
    model: QualityModel, chunks: np.ndarray, chunk_counts: np.ndarray
) -> np.ndarray:
    """Return the input tokens at the position of maximum activation for each text and filter."""
    batch_maxima = [
        (batch.max(axis=2), batch.argmax(axis=2)) for batch in model.responses(chunks)
    ]
    maxima, positions = (np.hstack(arrays) for arrays in zip(*batch_maxima))
    offsets = lengths_to_offsets(chunk_counts)[:-1]
    is_max = (
        maxima
        == np.maximum.reduceat(maxima, offsets, axis=1)[
            :, lengths_to_parent_indices(chunk_counts)
        ]
    )
    best_chunk = np.maximum.reduceat(is_max * np.arange(len(chunks)), offsets, axis=1)
    best_position = np.take_along_axis(positions, best_chunk, axis=1)
    return chunks[
        best_chunk.T[..., None], best_position.T[..., None] + np.arange(FILTER_BYTES)
    ]


def _compute_gradients(
    model: QualityModel, tokens: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Compute mean log loss gradients. Max pooling backpropagates only to the argmax inputs."""
    patches = model.table()[tokens].reshape(len(labels), FILTERS, -1)
    activations = np.maximum(
        (patches * model.filters).sum(axis=2) - model.thresholds, 0
    )
    grad_logits = (_sigmoid(activations @ model.output + model.bias) - labels) / len(
        labels
    )
    grad_pooled = grad_logits[:, None] * model.output * (activations > 0)
    grad_table = np.zeros((2 * _ECHO, EMBEDDING_SIZE))
    grad_inputs = (grad_pooled[..., None] * model.filters).reshape(-1, EMBEDDING_SIZE)
    np.add.at(grad_table, tokens.ravel(), grad_inputs)
    return QualityModel(
        embedding=grad_table[:_ECHO] + grad_table[_ECHO:],
        echo=grad_table[_ECHO:].sum(axis=0),
        filters=(grad_pooled[..., None] * patches).sum(axis=0),
        thresholds=-grad_pooled.sum(axis=0),
        output=grad_logits @ activations,
        bias=grad_logits.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
