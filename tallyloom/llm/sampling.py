"""Holdout splitting and sampling of labelled documents for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """Flag the third of documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_balanced_by_label(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> tuple[DataFrame, dict[str | int, int]]:
    """Return a deterministic (`doc_id`, `label`, `text`) sample and the input row count per label.

    Classes are roughly balanced, provided each has enough rows. The sample is limited to
    `max_rows` rows and `max_bytes` bytes of text, and texts are never truncated. Rows with a null
    label are dropped, null text is treated as empty, and sampled rows are deduplicated.
    """
    labelled = examples.filter(F.col("label").isNotNull()).select(
        "doc_id",
        "label",
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id", "label", "text").alias("draw"),
    )
    counts = dict(labelled.groupBy("label").count().limit(max_rows + 1).collect())
    if len(counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    if not counts:
        return labelled.drop("draw"), counts

    count_by_label = F.create_map(
        *(F.lit(value) for entry in counts.items() for value in entry)
    )
    rank_in_label = (F.col("draw") / 2.0**64 + 0.5) * count_by_label[F.col("label")]
    ranked = labelled.select(
        rank_in_label.alias("rank"), "draw", F.octet_length("text")
    )
    sampled_hashes, remaining_bytes = [], max_bytes
    for _, row_hash, size in (
        ranked.distinct().orderBy("rank", "draw").limit(max_rows).collect()
    ):
        if size <= remaining_bytes:
            sampled_hashes.append(row_hash)
            remaining_bytes -= size
    sample_keys = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    return (
        labelled.join(F.broadcast(sample_keys), "draw", "semi").distinct().drop("draw"),
        counts,
    )
