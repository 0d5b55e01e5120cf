"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

1. Recompression assigns an anchor symbol to each window of words. Consecutive windows with the
   same anchor form a span. Only spans are shuffled, about one for every ten words.
2. Spans are bucketed by anchor (the `meeting` column). A span with a unique anchor has no match
   elsewhere, and spans with identical words are full duplicates. Only spans that share an anchor
   but differ in content, or that repeat internally, need verification (`contested`).
3. One copy (`witness`) of each such span is verified window by window.

To limit skew, each task first detects duplicates locally and sends one representative per anchor
or window to the shared bucket. Even a passage found in a third of all documents therefore reaches
its bucket once per batch rather than once per copy. Passages are considered equal when their
anchors and 64-bit hashes match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.arrays import (
    RollingHash,
    flag_run_starts,
    hash64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_lengths,
)
from tallyloom.llm.recompression import compute_window_anchors
from tallyloom.llm.texts import (
    as_bytes,
    iter_bounded_slices,
    byte_lengths,
    build_row_key,
)
from tallyloom.sources.scratch import materialize

_SLICE_BYTES = 1 << 20
_KEY_COLUMNS = ("key_id", "key_text")
_POSITION_SCHEMA = "key_id long, key_text int, start int"
_SPANS_SCHEMA = (
    f"{_POSITION_SCHEMA}, windows int, meeting long, content long, "
    "repeated boolean, witness boolean, contested boolean"
)
_WINDOWS_SCHEMA = f"{_POSITION_SCHEMA}, meeting long, content long, repeated boolean"
_CLEANED_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"

ColumnArrays = dict[str, np.ndarray]


def remove_duplicate_spans(docs: DataFrame, *, window: int = 35) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those within one document or across duplicate rows. The remaining text keeps
    its spacing. Adds `n_words` (before removal), `n_removed` and `removed` (the removed word index
    ranges). Every row is returned, even with a null id. Null and empty texts, and those shorter
    than `window`, are unchanged. Other columns are preserved unless an output column replaces them.
    """
    if window < 1:
        raise ValueError("window must be positive")
    keyed_docs = _sort_deterministically(
        docs.select(*build_row_key(F.col("doc_id"), F.col("text")), "text")
    )
    spans = materialize(
        _find_candidate_spans(
            keyed_docs.mapInArrow(
                partial(_generate_span_batches, window), _SPANS_SCHEMA
            )
        )
    )

    docs_to_verify = _join_spans_to_docs(docs, spans.filter("contested"), "inner")
    docs_to_verify = _sort_deterministically(
        docs_to_verify.select("found.*", "doc.text")
    )
    windows = docs_to_verify.mapInArrow(
        partial(_generate_window_batches, window), _WINDOWS_SCHEMA
    )
    is_duplicate = F.count("*").over(Window.partitionBy("meeting", "content")) > 1
    verified = windows.withColumns(
        {"repeated": F.col("repeated") | is_duplicate, "windows": F.lit(1)}
    )

    columns = [*_KEY_COLUMNS, "start", "windows", "repeated"]
    duplicate_spans = (
        spans.select(columns).union(verified.select(columns)).filter("repeated")
    )

    @F.arrow_udf(_CLEANED_SCHEMA)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans_batch(window, texts, span_lists)

    cleaned = _join_spans_to_docs(docs, duplicate_spans, "left").select(
        F.struct("doc.*").alias("row"),
        remove_spans_udf.asNondeterministic()("doc.text", "found.stretches").alias(
            "cleaned"
        ),
    )
    input_columns = {
        name.lower(): F.col("row")[name].alias(name) for name in docs.columns
    }
    result_columns = {
        name: F.col("cleaned")[name].alias(name) for name in _CLEANED_ARROW_TYPE.names
    }
    return cleaned.select(*(input_columns | result_columns).values())


def _sort_deterministically(docs: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task selects the same representatives.

    Otherwise a retry could move a span to a bucket that was already processed, losing the span.
    """
    return docs.sortWithinPartitions(*_KEY_COLUMNS)


def _find_candidate_spans(spans: DataFrame) -> DataFrame:
    """Return the spans that are full duplicates or need window-by-window verification."""
    ordered_bucket = Window.partitionBy("meeting").orderBy("content")
    full_bucket = ordered_bucket.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    content_hash = F.col("content")
    matches_prev = content_hash.eqNullSafe(F.lag(content_hash).over(ordered_bucket))
    matches_next = content_hash.eqNullSafe(F.lead(content_hash).over(ordered_bucket))
    hashes_differ = F.min(content_hash).over(full_bucket) != F.max(content_hash).over(
        full_bucket
    )
    needs_verification = hashes_differ | F.max("contested").over(full_bucket)
    return spans.select(
        *_KEY_COLUMNS,
        "start",
        "windows",
        (F.col("repeated") | matches_prev | matches_next).alias("repeated"),
        (needs_verification & F.col("witness") & ~matches_prev).alias("contested"),
    ).filter(F.col("repeated") | F.col("contested"))


def _join_spans_to_docs(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join documents (alias `doc`) to their collected span lists (alias `found`).

    The size of each list is bounded by the length of its document.
    """
    spans_by_doc = spans.groupBy(*_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("start", "windows"))).alias("stretches")
    )
    doc_key = build_row_key(F.col("doc.doc_id"), F.col("doc.text"))
    join_condition = [
        key == F.col(f"found.{name}") for key, name in zip(doc_key, _KEY_COLUMNS)
    ]
    return docs.alias("doc").join(spans_by_doc.alias("found"), join_condition, how)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    words = [text.split() for text in as_bytes(texts)]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
    )
    return hashes, np.fromiter(map(len, words), np.int64)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = byte_lengths(batch["text"].fill_null(""))
    return (batch[row_slice] for row_slice in iter_bounded_slices(sizes, _SLICE_BYTES))


def _build_position_columns(
    docs: pa.RecordBatch, doc_indices: np.ndarray, starts: np.ndarray
) -> ColumnArrays:
    return {name: docs[name].to_numpy()[doc_indices] for name in _KEY_COLUMNS} | {
        "start": np.int32(starts)
    }


def _concat_and_sort_by_bucket(parts: list[ColumnArrays]) -> ColumnArrays:
    rows = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    order = np.lexsort((rows["content"], rows["meeting"]))
    return {name: column[order] for name, column in rows.items()}


def _build_shuffle_batch(
    rows: ColumnArrays, is_representative: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch, salting the bucket key of non-representative rows to avoid skew."""
    salted_keys = hash64(
        hash64(rows["key_id"], rows["meeting"]), np.arange(len(is_representative))
    )
    buckets = np.where(is_representative, rows["meeting"], salted_keys).view(np.int64)
    return pa.record_batch(
        rows | {"meeting": buckets, "content": rows["content"].view(np.int64)}
    )


def _flag_duplicates(is_run_start: np.ndarray) -> np.ndarray:
    sizes = run_lengths(is_run_start)
    return np.repeat(sizes > 1, sizes)


def _generate_span_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _concat_and_sort_by_bucket(
            [_extract_spans(window, docs) for docs in _slices(batch)]
        )
        is_representative = flag_run_starts(rows["meeting"])
        is_first_copy = flag_run_starts(rows["meeting"], rows["content"])
        needs_verification = rows.pop("contested") & is_first_copy
        needs_verification[is_first_copy] |= _flag_duplicates(
            is_representative[is_first_copy]
        )
        rows |= {
            "repeated": _flag_duplicates(is_first_copy),
            "witness": is_first_copy,
            "contested": needs_verification,
        }
        yield _build_shuffle_batch(rows, is_representative)


def _extract_spans(window: int, docs: pa.RecordBatch) -> ColumnArrays:
    word_hashes, word_counts = _hash_words(docs["text"].fill_null(""))
    windows_per_doc = np.maximum(word_counts - window + 1, 0)
    doc_indices = lengths_to_parent_indices(windows_per_doc)
    starts = concat_ranges(0, windows_per_doc)
    positions = lengths_to_offsets(word_counts)[doc_indices] + starts
    anchors = compute_window_anchors(word_hashes, window)[positions]
    is_span_start = (
        concat_ranges(0, run_lengths(flag_run_starts(anchors, doc_indices))) % window
        == 0
    )
    window_counts = run_lengths(is_span_start)
    rolling_hash = RollingHash(word_hashes)
    return _build_position_columns(
        docs, doc_indices[is_span_start], starts[is_span_start]
    ) | {
        "windows": np.int32(window_counts),
        "meeting": anchors[is_span_start],
        "content": rolling_hash(positions[is_span_start], window_counts + window - 1),
        "contested": _may_have_duplicate_windows(
            window_counts, rolling_hash(positions, window)
        ),
    }


def _may_have_duplicate_windows(
    window_counts: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Flag spans in which two windows share a hash prefix, as happens when a phrase repeats."""
    keys = np.sort(
        lengths_to_parent_indices(window_counts) << 32
        | (hashes >> np.uint64(32)).view(np.int64)
    )
    return (
        np.bincount(keys[~flag_run_starts(keys)] >> 32, minlength=len(window_counts))
        > 0
    )


def _generate_window_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Duplicates from the previous slice already have a representative, so a hot key sends only
    # one per task.
    prev_buckets = prev_hashes = np.zeros(0, np.uint64)
    for docs in chain.from_iterable(map(_slices, batches)):
        rows = _concat_and_sort_by_bucket([_extract_windows(window, docs)])
        buckets, hashes = rows["meeting"], rows["content"]
        is_first = flag_run_starts(buckets, hashes)
        seen = np.zeros(len(buckets), bool)
        if len(prev_buckets):
            indices = np.minimum(
                prev_buckets.searchsorted(buckets), len(prev_buckets) - 1
            )
            seen = (prev_buckets[indices] == buckets) & (prev_hashes[indices] == hashes)
        is_duplicate = _flag_duplicates(is_first) | seen
        prev_buckets = buckets[is_first & is_duplicate]
        prev_hashes = hashes[is_first & is_duplicate]
        yield _build_shuffle_batch(rows | {"repeated": is_duplicate}, is_first & ~seen)


def _extract_windows(window: int, docs: pa.RecordBatch) -> ColumnArrays:
    word_hashes, word_counts = _hash_words(docs["text"])
    span_starts, window_counts = (
        field.to_numpy() for field in docs["stretches"].flatten().flatten()
    )
    doc_indices = np.repeat(
        lengths_to_parent_indices(docs["stretches"].value_lengths().to_numpy()),
        window_counts,
    )
    starts = concat_ranges(span_starts, window_counts)
    positions = lengths_to_offsets(word_counts)[doc_indices] + starts
    return _build_position_columns(docs, doc_indices, starts) | {
        "meeting": RollingHash(word_hashes)(positions, window),
        "content": RollingHash(hash64(word_hashes))(positions, window),
    }


def _remove_spans_batch(window: int, texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    starts, window_counts = (
        field.to_numpy() for field in span_lists.flatten().flatten()
    )
    stops = starts + window_counts + window - 1
    offsets = lengths_to_offsets(span_lists.value_lengths().fill_null(0).to_numpy())
    cleaned = (
        _remove_spans(text.as_py(), starts[first:end], stops[first:end])
        for text, first, end in zip(texts.cast(pa.large_binary()), offsets, offsets[1:])
    )
    return pa.array(cleaned, _CLEANED_ARROW_TYPE, size=len(texts))


def _remove_spans(text: bytes | None, starts: np.ndarray, stops: np.ndarray) -> tuple:
    """Remove possibly overlapping word spans and return the fields of `_CLEANED_ARROW_TYPE`."""
    if not len(starts):
        return text, len((text or b"").split()), 0, []
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = starts[1:] > stops[:-1]
    starts, stops = starts[np.append(True, gaps)], stops[np.append(gaps, True)]

    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    n_words = len(word_offsets) - 1
    cleaned = b"".join(
        text[a:b]
        for a, b in zip([0, *word_offsets[stops]], [*word_offsets[starts], len(text)])
    )
    spans = list(zip(starts.tolist(), stops.tolist()))
    return (
        cleaned.rstrip() if stops[-1] == n_words else cleaned,
        n_words,
        (stops - starts).sum(),
        spans,
    )
