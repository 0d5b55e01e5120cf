"""Utilities for processing a text column on executors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.llm.arrays import lengths_to_offsets

SLICE_BYTES = 4 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def map_texts(func: ArrayFunction, result_type: str, texts: Column | str) -> Column:
    """Apply `func` to size-bounded batches of whole texts, treating nulls as empty strings."""

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            filled = batch.fill_null("")
            for batch_slice in iter_bounded_slices(byte_lengths(filled), SLICE_BYTES):
                yield func(filled[batch_slice])

    # Prevent pushdown of filters on the result, which would evaluate the UDF twice.
    return map_batches.asNondeterministic()(texts)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_bytes(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes. The offsets must lie on character boundaries."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(content)
    )


def split_at(
    content: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each flagged byte; return the parts and each text's offset into them."""
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    split_points = np.flatnonzero(split_mask)
    return texts_from_bytes(content, split_points), np.searchsorted(
        split_points, offsets
    )


def build_row_key(doc_id: Column, text: Column) -> list[Column]:
    """Build a non-null composite key that distinguishes documents with null or duplicate ids."""
    return [
        F.coalesce(doc_id.cast("long"), F.xxhash64(text)).alias("key_id"),
        F.hash(text).alias("key_text"),
    ]


class WordCache:
    """Memoizes an expensive function per distinct word, caching up to `max_bytes` bytes."""

    def __init__(self, compute: ArrayFunction, max_bytes: int = 48 << 20):
        self._compute, self._limit = compute, max_bytes
        self._words = pa.array([], pa.large_string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached_words = encoded.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        results = pa.concat_arrays([self._results, self._compute(uncached_words)])
        if self._words.nbytes + uncached_words.nbytes + results.nbytes <= self._limit:
            self._words, self._results = (
                pa.concat_arrays([self._words, uncached_words]),
                results,
            )
        return results.take(result_indices).take(encoded.indices)
