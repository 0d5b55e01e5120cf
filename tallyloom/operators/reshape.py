"""Helpers to union, reshape and unpivot DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.text import quoted


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by acts as a null-safe full outer join with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def move_columns_to_end(df: DataFrame, *columns: str) -> DataFrame:
    """Move the given columns to the end of the schema.

    Use this on high-cardinality string columns before a shuffle. Their varying lengths then no
    longer shift the strings shared by adjacent rows, which improves shuffle compression.
    """
    other_cols = (name for name in df.columns if name not in columns)
    return df.select(*map(quoted, [*other_cols, *columns]))


def add_sentinel_row(df: DataFrame, weight_col: str) -> DataFrame:
    """Set `weight_col` to 1 on every row and append an all-null sentinel row with weight 0.

    This ensures that a grouped report still produces its rows when the input is empty.
    """
    sentinel = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias(weight_col)
    )
    return union_by_name([df.withColumn(weight_col, F.lit(1)), sentinel])


def unpivot_metrics(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    metrics: Mapping[str, Column],
    label_col: str,
    value_col: str,
    only_if: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and metric, in a single pass.

    Null metric values are kept. A metric listed in `only_if` is emitted only where its
    condition holds.
    """
    conditions = only_if or {}
    entries = [
        F.struct(
            F.lit(name).alias(label_col),
            metric.alias(value_col),
            conditions.get(name, F.lit(True)).alias("_present"),
        )
        for name, metric in metrics.items()
    ]
    long_df = wide_df.select(*id_cols, F.inline(F.array(*entries)))
    return (long_df.filter("_present") if conditions else long_df).drop("_present")
