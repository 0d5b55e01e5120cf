"""SentencePiece n-best encoding and decoding of whole texts.

Texts are split into words at byte boundaries that no piece can span. The best segmentation of a
text concatenates the best segmentation of each word. The next n - 1 differ from it only in the
n - 1 words whose alternatives have the lowest score penalty, so the search can be restricted to
the lattice of those words and remain exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.llm.arrays import lengths_to_offsets
from tallyloom.llm.piece_lattice import Lattice, PieceModel, PieceTrie
from tallyloom.llm.texts import (
    WordCache,
    iter_bounded_slices,
    byte_lengths,
    flatten_to_bytes,
    split_at,
)

_SLICE_BYTES = 2 << 20
_RESULTS_SCHEMA = "rank int, score double, ids array<int>"


def encode_n_best(
    docs: DataFrame, model: PieceModel, *, n: int = 3, verify: bool = False
) -> DataFrame:
    """Replace `text` with its n best segmentations, one per row: `rank` (from 1), `score`, `ids`.

    The score is the sum of the model's piece scores. Ties are ordered deterministically, and a text
    with fewer than n segmentations yields fewer rows. Null or empty text yields one row with no
    ids. Texts get the usual leading space but are not normalised, and out-of-vocabulary characters
    use byte fallback, so `decode` restores the exact input. With `verify`, each row is decoded in
    the same task and `round_trip` reports whether it matches. The search is exact even for very
    long texts and words, with no truncation. Other columns are preserved. Requires no shuffle.
    """
    if n < 1:
        raise ValueError("n must be positive")
    result_schema = StructType.fromDDL(
        f"{_RESULTS_SCHEMA}, round_trip boolean" if verify else _RESULTS_SCHEMA
    )
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    source = docs.drop(*result_schema.names).select("text", passthrough)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = None
        decode_table = _build_decode_table(model)
        for batch in batches:
            segmenter = segmenter or _Segmenter(model, n)
            texts = batch["text"].fill_null("")
            for row_slice in iter_bounded_slices(byte_lengths(texts), _SLICE_BYTES):
                rows, ranks, scores, ids = zip(*segmenter.n_best(texts[row_slice]))
                offsets = np.int32(
                    lengths_to_offsets([len(row_ids) for row_ids in ids])
                )
                id_lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                rows = np.array(rows) + row_slice.start
                columns = [
                    batch["row"].take(rows),
                    np.int32(ranks),
                    np.array(scores),
                    id_lists,
                ]
                if verify:
                    columns.append(
                        pc.equal(_decode_ids(id_lists, decode_table), texts.take(rows))
                    )
                yield pa.record_batch(columns, ["row", *result_schema.names])

    encoded = source.mapInArrow(
        encode_batches, StructType([source.schema["row"], *result_schema])
    )
    return encoded.select("row.*", *result_schema.names).drop("text")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text, returning null for a null list.

    Control pieces are skipped. Null, unknown and unused ids and invalid UTF-8 become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = _build_decode_table(model)
        for batch in batches:
            for row_slice in iter_bounded_slices(
                batch.value_lengths().fill_null(0).to_numpy(), _SLICE_BYTES
            ):
                yield _decode_ids(batch[row_slice], decode_table)

    return decode_udf(ids)


def _build_decode_table(model: PieceModel) -> pa.Array:
    """Build an id-to-bytes lookup table whose last entry is the fallback for invalid ids."""
    return pa.array(
        [*model.spellings, model.spellings[model.unknown_id]], pa.large_binary()
    )


def _decode_ids(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    fallback_id = len(decode_table) - 1
    data, offsets = flatten_to_bytes(
        decode_table.take(np.where((ids >= 0) & (ids < fallback_id), ids, fallback_id))
    )
    row_offsets = offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    decoded = (
        part.tobytes().decode(errors="replace")
        for part in np.split(data, row_offsets[1:-1])
    )
    is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
    return pa.array(
        [text.removeprefix(" ") for text in decoded], pa.string(), mask=is_null
    )


class _Segmenter:
    def __init__(self, model: PieceModel, n: int):
        self._trie, self._n = PieceTrie(model), n
        self._best_paths = WordCache(self._viterbi)

    def n_best(self, texts: pa.Array) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield (text index, rank, score, piece ids) for each segmentation."""
        words, word_offsets = self._words(texts)
        paths, scores, penalties = self._best_paths(words).flatten()
        ids = paths.values.to_numpy()
        id_offsets = paths.offsets.to_numpy()
        scores, penalties = scores.to_numpy(), penalties.to_numpy()

        spans = list(zip(word_offsets[:-1].tolist(), word_offsets[1:].tolist()))
        candidates = [
            first + _select_lowest_cost_indices(penalties[first:end], self._n - 1)
            for first, end in spans
        ]
        lattice = Lattice(self._trie, words.take(np.concatenate(candidates)))
        lattice_offsets = lengths_to_offsets(
            [len(indices) for indices in candidates]
        ).tolist()
        for row, ((first, end), word_indices) in enumerate(zip(spans, candidates)):
            starts, stops = (
                id_offsets[[first, *(word_indices + 1)]],
                id_offsets[[*word_indices, end]],
            )
            fixed_ids = [ids[start:stop] for start, stop in zip(starts, stops)]
            best_score = scores[first:end].sum()
            top_paths = lattice.search(
                lattice_offsets[row], lattice_offsets[row + 1], self._n
            )
            for rank, (penalty, ids_by_word) in enumerate(top_paths, 1):
                parts = [part for pair in zip(fixed_ids, ids_by_word) for part in pair]
                yield row, rank, best_score - penalty, np.concatenate(
                    [*parts, fixed_ids[-1]], dtype=np.int32
                )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_to_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        return split_at(
            data, offsets + lengths_to_offsets(is_nonempty), self._trie.breaks(data)
        )

    def _viterbi(self, words: pa.Array) -> pa.Array:
        return Lattice(self._trie, words).best_paths()


def _select_lowest_cost_indices(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the `k` lowest finite costs, breaking ties by lowest index."""
    threshold = np.partition(costs, k)[k] if len(costs) > k else np.inf
    indices = np.flatnonzero((costs <= threshold) & (costs < np.inf))
    return np.sort(indices[np.argsort(costs[indices], kind="stable")[:k]])
