"""Compute null and distinct counts per column in a single scan of each table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallyloom.functions.measures import build_distinct_sketch, unique_value_or_null
from tallyloom.functions.text import quoted
from tallyloom.operators.reshape import union_by_name, add_sentinel_row


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per table and column, skipping complex types.

    All columns share one narrow aggregation over 64-bit hashes of their values. The hash is
    collision-free for values of up to 64 bits; wider values are also compared directly. Only
    `distinct_estimate` is approximate (HyperLogLog); all other statistics are exact.
    """
    row_count = F.sum("weight")
    null_count = row_count - F.count("hash")
    is_constant = unique_value_or_null("hash").isNotNull() & F.min(
        "long_value"
    ).eqNullSafe(F.max("long_value"))
    return (
        union_by_name(
            _unpivot_table(table_name, df) for table_name, df in tables.items()
        )
        .groupBy("table_name", "column_name")
        .agg(
            row_count.alias("row_count"),
            null_count.alias("null_count"),
            (2 * null_count > row_count).alias("mostly_null"),
            is_constant.alias("is_constant"),
            F.hll_sketch_estimate(build_distinct_sketch("hash")).alias(
                "distinct_estimate"
            ),
        )
    )


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    fields = [field for field in df.schema if isinstance(field.dataType, AtomicType)]
    columns = [field.name for field in fields]
    cells_sql = ", ".join(map(_build_cell_expr, fields))
    exploded_cells = F.posexplode(F.expr(f"array({cells_sql})")).alias(
        "position", "cell"
    )
    return (
        add_sentinel_row(df, "_weight")
        .select("_weight", exploded_cells)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(columns)[F.col("position")].alias("column_name"),
            F.col("_weight").alias("weight"),
            "cell.*",
        )
    )


def _build_cell_expr(field: StructField) -> str:
    column, dtype = quoted(field.name), field.dataType
    is_wide = (
        isinstance(dtype, StringType | BinaryType)
        or getattr(dtype, "precision", 0) > 18
    )
    hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return f"struct({hash_sql} AS hash, string({column if is_wide else 'NULL'}) AS long_value)"
