"""Sequence packing for training data, splitting only documents that exceed the sequence length."""

from collections.abc import Iterator
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from tallyloom.llm.bin_completion import pack_sizes
from tallyloom.llm.texts import (
    SLICE_BYTES,
    iter_bounded_slices,
    byte_lengths,
    texts_from_bytes,
)
from tallyloom.llm.tokens import TextEncoder
from tallyloom.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split documents longer than `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).
    Only a document's first piece can be shorter than `capacity`. Null or empty text yields just
    `end_id`. Rows with null or duplicate IDs are processed normally. The tokenizer file is only
    read on the driver.
    """
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_config)
            texts = batch["text"].fill_null("")
            for row_slice in iter_bounded_slices(byte_lengths(texts), SLICE_BYTES):
                ids, offsets = encoder(texts[row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _pieces(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    shard_pieces: int = 16_384,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Bin-pack pieces contiguously into sequences, adding `sequence_id` and `offset` columns.

    Pieces are distributed evenly into shards of about `shard_pieces` rows, and each shard is packed
    by bin completion. The search stops once a shard's packing is proven optimal or after
    `steps_per_piece` steps per piece; either way, every piece is assigned and the result is no
    worse than best fit. Pieces of equal length are assigned in `doc_id`, `piece` order. Other
    columns are passed through.
    """
    nested = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    # Row IDs spread duplicates across shards; materialize them so retries assign the same shards.
    with_ids = materialize(nested.withColumn("number", F.monotonically_increasing_id()))
    num_shards = max(1, ceil(with_ids.count() / shard_pieces))
    shard_id = F.pmod(F.xxhash64("number"), F.lit(num_shards)).cast("int")
    sharded = with_ids.select("row", shard_id.alias("shard"))
    schema = StructType(
        [sharded.schema["row"], *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, steps_per_piece)

    packed = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `ids`, `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = lengths_to_parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    stops = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(stops, capacity)
    token_bytes = texts_from_bytes(
        ids.view(np.uint8), ids.itemsize * lengths_to_offsets(lengths)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": np.int32(piece_indices),
            "start": stops - lengths,
            "length": lengths,
            "ids": token_bytes.cast(pa.binary()),
        }
    )


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    flattened = shard.flatten()
    sort_keys = [(f"row.{name}", "ascending") for name in ("length", "doc_id", "piece")]
    order = pc.sort_indices(flattened, sort_keys)
    lengths = flattened["row.length"].take(order).to_numpy()
    if not 1 <= lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    bins = pack_sizes(lengths, capacity, steps_per_piece)

    counts = np.fromiter(map(len, bins), np.int64)
    slot_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_ids = lengths_to_parent_indices(counts)
    slot_starts = lengths_to_offsets(slot_sizes)[:-1]
    offsets = slot_starts - slot_starts[lengths_to_offsets(counts)[bin_ids]]
    length_order = np.argsort(slot_sizes, kind="stable")
    return pa.table(
        {
            "row": shard["row"].take(order),
            "sequence_id": (shard["shard"][0].as_py() << 32) + bin_ids[length_order],
            "offset": offsets[length_order],
        }
    )
