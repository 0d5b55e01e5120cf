"""Deduplicate rows by key, using map-side partial aggregation before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the full row with the greatest `order` values for each key; nulls rank lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    top_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*keys).agg(top_row.alias("_kept")).select(*keys, "_kept.*")


def aggregate_per_key(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    agg_func: Callable[[str], Column] = F.min,
) -> DataFrame:
    """Aggregate each column independently to one row per `key`, so that a join cannot fan out."""
    return df.groupBy(key).agg(*(agg_func(name).alias(name) for name in columns))
