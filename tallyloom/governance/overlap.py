"""Columns that repeat each other: row by row in one table, or as value sets across tables.

Only columns are ever paired, so the number of pairs follows from the schemas, not from the rows.
"""

from collections.abc import Iterator, Mapping
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallyloom.functions.measures import safe_divide
from tallyloom.functions.text import quoted
from tallyloom.operators.reshape import union_by_name

MIRROR_THRESHOLD = 0.8

# Floating-point values count as equal up to this difference.
FLOAT_TOLERANCE = 1e-6

# Two columns overlap if they share this many values, and this part of the smaller set.
MIN_SHARED_VALUES = 2
MIN_OVERLAP_RATIO = 0.5

_WORD_BITS = 64


def mirrored_pairs(rows: DataFrame, threshold: float = MIRROR_THRESHOLD) -> DataFrame:
    """The pairs of same-typed columns that agree in at least `threshold` of their rows.

    Rows in which both are null are not compared. A wide table has too many pairs for generated
    code, so each task compares whole Arrow columns and emits only its counts per pair.
    """
    types = {
        f.name: f.dataType for f in rows.schema if isinstance(f.dataType, AtomicType)
    }
    names = sorted(types)
    pairs = [(a, b) for a, b in combinations(names, 2) if types[a] == types[b]]

    def count_agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compared = [0] * len(pairs)
        equal = [0] * len(pairs)
        for batch in batches:
            columns = dict(zip(names, batch.columns, strict=True))
            filled = {name: column.is_valid() for name, column in columns.items()}
            for place, (a, b) in enumerate(pairs):
                same = pc.equal(columns[a], columns[b])
                if pa.types.is_floating(columns[a].type):
                    distance = pc.abs(pc.subtract(columns[a], columns[b]))
                    same = pc.or_(same, pc.less_equal(distance, FLOAT_TOLERANCE))
                compared[place] += pc.or_(filled[a], filled[b]).true_count
                equal[place] += same.true_count
        if pairs:
            yield pa.record_batch(
                [*map(list, zip(*pairs, strict=True)), compared, equal],
                names=["column_a", "column_b", "compared", "equal"],
            )

    return (
        rows.select(
            *(F.col(quoted(name)).alias(str(place)) for place, name in enumerate(names))
        )
        .mapInArrow(
            count_agreement,
            "column_a string, column_b string, compared long, equal long",
        )
        .groupBy("column_a", "column_b")
        .agg(
            F.sum("compared").alias("compared_rows"), F.sum("equal").alias("equal_rows")
        )
        .withColumn("match_share", safe_divide("equal_rows", "compared_rows"))
        .filter(F.col("match_share") >= threshold)
    )


def find_overlapping_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The pairs of text columns of different tables whose sets of values overlap.

    Values are not joined with each other. Each is reduced to the set of columns that hold it,
    values with the same set are counted together, and only those few sets are turned into pairs.
    """
    columns = sorted(
        (
            (table, name)
            for table, rows in tables.items()
            for name in _get_string_columns(rows)
        ),
        key=".".join,
    )
    label = F.lit([".".join(c) for c in columns])
    owner = F.lit([table for table, _ in columns])
    a = F.col("a")
    b = F.col("b")
    both = F.col("shared_values")
    # A column paired with itself shares all its values, which gives the size of its set.
    sizes = {
        f"values_{side}": F.max(both).over(Window.partitionBy(side)) for side in "ab"
    }
    return (
        _count_shared_values(tables, columns)
        .withColumns(sizes)
        .filter((a < b) & (owner[a] != owner[b]))
        .filter(
            (both >= MIN_SHARED_VALUES) & (both >= MIN_OVERLAP_RATIO * F.least(*sizes))
        )
        .select(
            label[a].alias("column_a"),
            label[b].alias("column_b"),
            *sizes,
            both,
            safe_divide(both, F.col("values_a") + F.col("values_b") - both).alias(
                "jaccard"
            ),
        )
    )


def _get_string_columns(rows: DataFrame) -> list[str]:
    return [name for name, kind in rows.dtypes if kind == "string"]


def _count_shared_values(
    tables: Mapping[str, DataFrame], columns: list[tuple[str, str]]
) -> DataFrame:
    """The `shared_values` of columns `a` and `b`, given as positions in `columns`.

    A set of columns is a few 64-bit words, so that merging values is a plain hash aggregate.
    """

    def cells(table: str) -> DataFrame:
        names = _get_string_columns(tables[table])
        positions = F.lit([columns.index((table, name)) for name in names]).cast(
            "array<int>"
        )
        values = F.array(*map(quoted, names)).cast("array<string>")
        exploded = tables[table].select(F.posexplode(values).alias("place", "value"))
        return exploded.select(positions[F.col("place")].alias("position"), "value")

    def word_of(position: Column) -> Column:
        return F.floor(position / _WORD_BITS)

    def is_set(position: Column) -> Column:
        return F.bit_get(F.col("words")[word_of(position)], position % _WORD_BITS) == 1

    position = F.col("position")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position % _WORD_BITS)
    words = [
        F.bit_or(F.when(word_of(position) == word, bit))
        for word in range(len(columns) // _WORD_BITS + 1)
    ]
    holders = F.filter(F.sequence(F.lit(0), F.lit(len(columns))), is_set)
    return (
        union_by_name(map(cells, tables))
        .filter(F.trim("value") != "")
        .groupBy(F.lower(F.trim("value")))
        .agg(F.array(*words).alias("words"))
        .groupBy("words")
        .count()
        .withColumn("a", F.explode(holders))
        .withColumn("b", F.explode(holders))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared_values"))
    )
