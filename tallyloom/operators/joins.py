"""Skew-aware joins between fact and dimension tables."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.reshape import union_by_name

# A key value is hot if it accounts for at least this many rows and this share of its table.
HOT_ROWS = 50_000
HOT_KEY_MIN_SHARE = 0.005

# Rows with a hot key are spread over salt buckets of this size. The hot values of a key column
# share at most about MAX_SALTS buckets, which bounds the rows that salting adds to a dimension.
ROWS_PER_SALT = 2_000
MAX_SALTS = 8192

SAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class HotKeys:
    """Hot key statistics for a table with `rows` rows, identified by the column `row_id`.

    For each key column, `salts` maps the hash of each hot value to its number of salt buckets.
    """

    rows: int
    row_id: str
    salts: Mapping[str, Mapping[int, int]]


def find_hot_keys(
    facts: DataFrame,
    row_id: str,
    keys: Sequence[str],
    derive_keys: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> HotKeys:
    """Sample `facts` to find the hot values of `keys`, at most 1 / `HOT_KEY_MIN_SHARE` per key.

    `derive_keys` adds key columns to the sample that are only added to the facts downstream. The
    statistics affect only partitioning, never query results.
    """
    row_count = facts.count()
    if row_count < 2 * HOT_ROWS:
        return HotKeys(row_count, row_id, {})
    fraction = min(1.0, SAMPLE_ROWS / row_count)
    hot_counts = (
        derive_keys(facts.sample(fraction, seed=0))
        .select(F.posexplode(F.array(*map(F.xxhash64, keys))).alias("key", "hash"))
        .groupBy("key", "hash")
        .count()
        .filter(
            F.col("count") >= fraction * max(HOT_ROWS, HOT_KEY_MIN_SHARE * row_count)
        )
        .collect()
    )
    total_buckets = min(MAX_SALTS, row_count / ROWS_PER_SALT)
    salts: dict[str, dict[int, int]] = {}
    for key_index, value_hash, sample_count in hot_counts:
        share = sample_count / (fraction * row_count)
        salts.setdefault(keys[key_index], {})[value_hash] = math.ceil(
            share * total_buckets
        )
    return HotKeys(row_count, row_id, salts)


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left or inner join on same-named keys that may be heavily skewed in `facts`.

    Spark broadcasts the dimension if its size is under the session's threshold. Otherwise both
    sides are shuffled, and adaptive query execution (AQE) splits skewed partitions across tasks.
    AQE skips the split if a side is already partitioned by the key or if the next step could
    reuse that partitioning, which is typical when rows are joined back to their own group totals.
    Adding the key's hash to the join keys gives the join a distinct partitioning that AQE can
    split. For the same reason, combine dimensions that share a key before the lookup.

    AQE detects skew from compressed input size, which underestimates joins that produce much
    wider rows. For those joins, pass the `hot` keys so that they are salted as well.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        fact_type = facts.schema[key].dataType
        dim_type = dimension.schema[key].dataType
        if fact_type != dim_type:
            raise TypeError(
                f"key {key} is {fact_type.simpleString()} and {dim_type.simpleString()}"
            )
    if hot and keys[0] in hot.salts:
        salted = _salt(facts, dimension, keys[0], hot)
        return lookup(*salted, [*keys, "_salt"], how, nulls_match=nulls_match).drop(
            "_salt"
        )

    key_aliases = {key: f"_lookup_{key}" for key in keys}
    same_hash = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    same_keys = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    joined = facts.join(
        dimension.withColumnsRenamed(key_aliases), [same_hash, *same_keys], how
    )
    return joined.drop(*key_aliases.values())


def salted_left_join(
    facts: DataFrame, dimension: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, list[str]]:
    """Left join on `key`, returning the result and its partitioning columns.

    Grouping by a superset of these columns needs no further shuffle. Hot values are salted, but
    fact rows with the same `key` and `hot.row_id` stay in the same partition.
    """
    keys = [key]
    if key in hot.salts:
        facts, dimension = _salt(facts, dimension, key, hot)
        keys.append("_salt")
    return (
        facts.repartition(*keys).join(dimension.hint("shuffle_hash"), keys, "left"),
        keys,
    )


def lookup_within_group(
    facts: DataFrame, dimension: DataFrame, group: str, key: str
) -> DataFrame:
    """Perform a null-safe left join on `group` and `key`, partitioning by `group` only.

    The dimension must have at most one row per group and key. A regular join would partition by
    both columns, forcing another shuffle for the next step on `group`. Groups must not be skewed.
    """
    attributes = [name for name in dimension.columns if name not in (group, key)]
    records = dimension.select(group, key, F.struct(*attributes).alias("_record"))
    matched_record = F.first("_record", ignorenulls=True).over(
        Window.partitionBy(group, key)
    )
    return (
        union_by_name([facts, records])
        .repartition(group)
        .withColumn("_found", matched_record)
        .filter(F.isnull("_record"))
        .select(*facts.columns, "_found.*")
    )


def salt_bucket(key: str, hot: HotKeys) -> Column:
    """Return the salt bucket of a fact row, or 0 if its `key` value is not hot."""
    return (
        F.pmod(F.hash(hot.row_id), _salt_count(key, hot))
        if key in hot.salts
        else F.lit(0)
    )


def _salt_count(key: str, hot: HotKeys) -> Column:
    salt_counts = F.create_map(
        *(F.lit(item) for entry in hot.salts[key].items() for item in entry)
    )
    return F.coalesce(F.try_element_at(salt_counts, F.xxhash64(key)), F.lit(1))


def _salt(
    facts: DataFrame, dimension: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Salt hot fact rows and replicate their dimension rows per salt; other rows get salt 0."""
    return (
        facts.withColumn("_salt", salt_bucket(key, hot)),
        dimension.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), _salt_count(key, hot) - 1))
        ),
    )
