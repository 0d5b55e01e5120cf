"""Exact row numbers, running totals and medians in groups of any size.

A window function processes each group in one task. To avoid this, large groups are range-partitioned
into slices. Each slice is a separate window partition, offset by the total of the preceding slices.
Slice boundaries come from a sample, which affects only partitioning, never the result.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.operators.joins import lookup
from tallyloom.sources.scratch import materialize

# Target rows per slice. Groups up to about this size are not split.
SLICE_ROWS = 20_000

# An input that would fill fewer slices than this is not worth splitting.
MIN_SLICES = 5

# Slices grow beyond SLICE_ROWS once there would be more of them than this.
MAX_SLICES = 4096

SAMPLES_PER_SLICE = 16


def add_row_numbers(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    order: Sequence[str],
    *,
    row_bound: int | None = None,
) -> DataFrame:
    """Add a 1-based row number column per entry of `groups`, partitioned by its key columns.

    Rows are sorted ascending by `order` with nulls first, and null keys group together.
    """
    return add_running_totals(df, groups, order, F.lit(1), row_bound=row_bound)


def add_running_totals(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]],
    order: Sequence[str],
    weight: Column,
    *,
    row_bound: int | None = None,
) -> DataFrame:
    """Like `add_row_numbers`, but sum a non-null `weight` up to and including the current row.

    `row_bound` is an optional upper bound on the row count that lets small inputs skip the search
    for slice boundaries.
    """
    df = df.withColumn("_weight", weight)
    if row_bound is not None and row_bound < MIN_SLICES * SLICE_ROWS:
        totals = {
            name: _cumulative_weight(group_by, order)
            for name, group_by in groups.items()
        }
        return df.withColumns(totals).drop("_weight")

    # Materialize just the columns needed for boundaries and offsets, so `df` is computed only twice.
    keys_df = materialize(
        df.select(*dict.fromkeys(chain(*groups.values(), order)), "_weight")
    )
    row_count = keys_df.count()
    for name, group_by in groups.items():
        bounds = _choose_slice_boundaries(keys_df, group_by, order, row_count)
        if bounds:
            df = _add_sliced_running_total(df, keys_df, group_by, order, bounds, name)
        else:
            df = df.withColumn(name, _cumulative_weight(group_by, order))
    return df.drop("_weight")


def exact_median(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    name: str,
    *,
    row_bound: int | None = None,
) -> DataFrame:
    """Compute the median of each group with values, averaging the middle two for an even count.

    Uses a cumulative histogram, so no task holds all of a group's values in memory.
    """
    histogram = df.filter(F.col(value).isNotNull()).groupBy(*group_by, value).count()
    group_sizes = histogram.groupBy(*group_by).agg(F.sum("count").alias("_values"))
    cumulative = add_running_totals(
        histogram, {"_through": group_by}, [value], F.col("count"), row_bound=row_bound
    )
    is_median_bin = F.col("_values").between(
        2 * (F.col("_through") - F.col("count")), 2 * F.col("_through")
    )
    return (
        lookup(cumulative, group_sizes, group_by, "inner", nulls_match=True)
        .filter(is_median_bin)
        .groupBy(*group_by)
        .agg(F.avg(value).alias(name))
    )


def _cumulative_weight(group_by: Sequence[str], order: Sequence[str]) -> Column:
    window = Window.partitionBy(*group_by).orderBy(*order)
    return F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, 0))


def _add_sliced_running_total(
    df: DataFrame,
    keys_df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    bounds: Sequence[Row],
    name: str,
) -> DataFrame:
    key_type = keys_df.select(*group_by, *order).schema
    bound_keys = F.from_json(
        F.lit(f"[{','.join(row.key for row in bounds)}]"), ArrayType(key_type)
    )
    slice_index = _bisect_left(bound_keys, len(bounds), F.struct(*group_by, *order))
    is_sliced = F.xxhash64(*group_by).isin(sorted({row.group_hash for row in bounds}))

    # Each boundary adds at most two slices, so this DataFrame has at most 2 * MAX_SLICES rows.
    offsets = (
        keys_df.filter(is_sliced)
        .groupBy(*group_by, slice_index.alias("_slice"))
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn(
            "_offset", _cumulative_weight(group_by, ["_slice"]) - F.col("_weight")
        )
        .drop("_weight")
    )
    return (
        df.withColumn("_slice", F.when(is_sliced, slice_index))
        .withColumn(name, _cumulative_weight([*group_by, "_slice"], order))
        .transform(
            lookup, F.broadcast(offsets), [*group_by, "_slice"], nulls_match=True
        )
        .withColumn(name, F.col(name) + F.zeroifnull("_offset"))
        .drop("_slice", "_offset")
    )


def _choose_slice_boundaries(
    df: DataFrame, group_by: Sequence[str], order: Sequence[str], row_count: int
) -> list[Row]:
    """Return the sorted slice upper bounds as JSON keys; empty if no group needs splitting."""
    if row_count < MIN_SLICES * SLICE_ROWS:
        return []
    slice_rows = max(SLICE_ROWS, row_count / MAX_SLICES)
    sample = df.select(*group_by, *order).sample(
        min(1.0, SAMPLES_PER_SLICE / slice_rows), seed=0
    )
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return (
        sample.withColumn("_place", row_number)
        .filter(F.col("_place") % SAMPLES_PER_SLICE == 0)
        .orderBy(*group_by, *order)
        .limit(MAX_SLICES)
        .select(
            F.to_json(F.struct(*group_by, *order)).alias("key"),
            F.xxhash64(*group_by).alias("group_hash"),
        )
        .collect()
    )


def _bisect_left(ascending: Column, length: int, key: Column) -> Column:
    """Count the elements of a sorted array that are less than `key`, using binary search."""
    strides = [2**power for power in reversed(range(length.bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(ascending, index + stride - 1) < key, index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
