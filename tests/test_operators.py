import random
import statistics
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.functions.periods import month_ends
from tallyloom.operators import ranking, series, trees
from tallyloom.operators.dedup import deduplicate_by_order, aggregate_per_key
from tallyloom.operators.joins import find_hot_keys, lookup
from tallyloom.session import session_settings
from tests.builders import collect_by_key, get_executed_plan, create_df, values

# Thresholds low enough for AQE to split skewed partitions of only a few thousand rows.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_lookup_uses_skew_join_when_joining_to_own_group_counts(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    df = spark.range(30_000, numPartitions=8).withColumns(
        {"key": key, "x": F.xxhash64("id")}
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        joined_df = lookup(df, df.groupBy("key").count(), "key")
        aggregated_df = joined_df.groupBy("key").agg(
            F.max("x"), F.sum(1 / F.col("count")).alias("whole")
        )
        assert "skew=true" in get_executed_plan(aggregated_df)
        assert values(aggregated_df, "whole") == pytest.approx([1] * 501)


def test_salting_distributes_hot_and_null_keys_without_aqe(spark, as_if_large):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col % 1000)
    fact_df = spark.range(30_000).withColumn("key", key)
    lookup_df = spark.range(1000).select(id_col.alias("key"), (-id_col).alias("name"))
    hot_keys = find_hot_keys(fact_df, "id", ["key"])
    assert len(hot_keys.salts["key"]) == 2

    is_correct = F.col("name").eqNullSafe(-F.col("key"))
    by_partition = lookup(fact_df, lookup_df, "key", hot=hot_keys).groupBy(
        F.spark_partition_id()
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        correct_counts = values(
            by_partition.agg(F.count_if(is_correct).alias("n")), "n"
        )
    assert sum(correct_counts) == 30_000 and max(correct_counts) < 5_000


def test_lookup_is_optionally_null_safe_and_rejects_mismatched_key_types(spark):
    fact_df = create_df(spark, "key int", (1,), (None,))
    lookup_df = create_df(spark, "key int, name string", (1, "one"), (None, "none"))
    assert collect_by_key(lookup(fact_df, lookup_df, "key"), "key", "name") == {
        1: "one",
        None: None,
    }
    assert (
        collect_by_key(
            lookup(fact_df, lookup_df, "key", nulls_match=True), "key", "name"
        )[None]
        == "none"
    )
    with pytest.raises(TypeError, match="int and bigint"):
        lookup(fact_df, spark.range(1).toDF("key"), "key")


def test_deduplicate_preserves_rows_while_aggregate_works_per_column(spark):
    df = create_df(
        spark, "k int, rank int, tag string", (1, 2, None), (1, 1, "a"), (1, None, "b")
    )
    assert tuple(deduplicate_by_order(df, ["k"], ["rank"]).first()) == (1, 2, None)
    assert tuple(aggregate_per_key(df, "k", ["rank", "tag"], F.max).first()) == (
        1,
        2,
        "b",
    )


@pytest.fixture
def skewed_rows(spark):
    """Return rows with a hot key, a hot null key, many small groups and some null sort keys."""
    id_col = F.col("id")
    small_group = (id_col % 97).cast("string")
    return spark.range(6000, numPartitions=4).select(
        "id",
        F.when(id_col % 3 == 0, "hot")
        .when(id_col % 3 == 1, small_group)
        .alias("group"),
        F.when(id_col % 50 != 0, F.md5(id_col.cast("string"))).alias("code"),
        F.when(id_col % 11 != 0, F.pmod(F.xxhash64("id"), F.lit(900)) / 4).alias(
            "value"
        ),
    )


def test_sliced_row_numbers_match_window_row_number(skewed_rows, monkeypatch):
    monkeypatch.setattr(ranking, "SLICE_ROWS", 150)
    numbered_df = ranking.add_row_numbers(skewed_rows, {"n": ["group"]}, ["code", "id"])
    expected_col = F.row_number().over(
        Window.partitionBy("group").orderBy("code", "id")
    )
    assert "_slice" in get_executed_plan(numbered_df)
    assert numbered_df.columns == [*skewed_rows.columns, "n"]
    assert collect_by_key(numbered_df, "id", "n") == collect_by_key(
        skewed_rows.withColumn("n", expected_col), "id", "n"
    )


def test_row_numbers_are_exact_at_max_slices(skewed_rows, monkeypatch):
    monkeypatch.setattr(ranking, "SLICE_ROWS", 20)
    monkeypatch.setattr(ranking, "MAX_SLICES", 8)
    numbered_df = ranking.add_row_numbers(
        skewed_rows.filter("group = 'hot'"), {"n": ["group"]}, ["id"]
    )
    assert values(numbered_df, "n", "id") == list(range(1, 2001))


def test_slicing_distributes_single_large_group_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SLICE_ROWS", 50)
    df = spark.range(300_000).withColumn("group", F.lit(None).cast("int"))
    numbered_df = ranking.add_row_numbers(df, {"n": ["group"]}, ["id"])
    by_partition = numbered_df.withColumn("task", F.spark_partition_id()).groupBy(
        "task"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        correct_counts = values(
            by_partition.agg(F.count_if(F.col("n") == F.col("id") + 1).alias("n")), "n"
        )
    assert sum(correct_counts) == 300_000 and max(correct_counts) < 50_000


@pytest.mark.parametrize("slice_rows", [100, 100_000])
def test_median_is_exact(skewed_rows, monkeypatch, slice_rows):
    monkeypatch.setattr(ranking, "SLICE_ROWS", slice_rows)
    groups = defaultdict(list)
    for row in skewed_rows.dropna(subset="value").collect():
        groups[row.group].append(row.value)
    medians_df = ranking.exact_median(skewed_rows, ["group"], "value", "median")
    expected = {
        group: statistics.median(group_values) for group, group_values in groups.items()
    }
    assert collect_by_key(medians_df, "group", "median") == expected


def test_fill_missing_months_zero_fills_every_series(spark):
    monthly_df = create_df(
        spark,
        "key string, month date, x int",
        ("a", "2025-02-28", 5),
        ("a", "2025-03-31", None),
        (None, "2020-01-31", 9),
    )
    months = month_ends(date(2025, 1, 1), date(2025, 3, 1))
    filled_df = series.fill_missing_months(monthly_df, ["key"], "month", months)
    assert values(filled_df, "x", "key", "month") == [0, 0, 0, 0, 5, 0]
    assert series.fill_missing_months(monthly_df, ["key"], "month", []).isEmpty()


def test_streaks_and_trailing_averages_match_python_reference(spark):
    rng = random.Random(3)
    months = month_ends(date(2023, 1, 1), date(2025, 12, 1))
    records = {
        (key, step): (
            rng.choice(["up", "up", "down", None]),
            rng.choice([1.0, 4.0, None]),
        )
        for key in range(20)
        for step in range(len(months))
        if rng.random() < 0.85
    }
    monthly_df = create_df(
        spark,
        "key int, step int, month date, status string, x double",
        *(
            (key, step, months[step], *record)
            for (key, step), record in records.items()
        ),
    )
    average = series.trailing_average("x", series.calendar_window(["key"], "month"))
    result_df = series.with_streaks(monthly_df, ["key"], "month", "status").withColumn(
        "mean", average
    )
    for row in result_df.collect():
        history = [
            records.get((row.key, row.step - lag), (None, None)) for lag in range(40)
        ]
        streak = next(
            i
            for i, (status, _) in enumerate(history)
            if not status or status != row.status
        )
        trailing_values = [x for _, x in history[1:4] if x is not None]
        assert (row.streak_months, row.previous_status) == (
            streak or None,
            history[1][0],
        )
        assert row.mean == (
            pytest.approx(statistics.mean(trailing_values)) if trailing_values else None
        )


def generate_random_parents(seed: int) -> dict[int, int | None]:
    """Assign each node a random parent, producing cycles of varying length with subtrees."""
    rng = random.Random(seed)
    return {node: rng.choice([*range(150), None, 999]) for node in range(150)}


PARENTS = {
    "flat": {1: None, 2: 999},
    "deep chain": {node: node - 1 for node in range(70)},
    "long loop with a long tail": {node: (node + 1) % 21 for node in range(21)}
    | {-node: -node + 1 for node in range(1, 19)}
    | {50: 50, 51: 50, 60: 61, 61: 60, 70: None, 71: 70},
    "random": generate_random_parents(5),
}


@pytest.mark.parametrize("parents", PARENTS.values(), ids=PARENTS)
def test_tree_operators_match_iterative_parent_traversal(spark, parents):
    expected_roots = {}
    expected_totals = dict.fromkeys(parents, 0)
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        has_cycle = parents[path[-1]] in path
        expected_roots[node] = (None, None) if has_cycle else (path[-1], len(path) - 1)
        for ancestor in path:
            expected_totals[ancestor] += node**2 + 1

    rows = ((node, parent, node**2 + 1) for node, parent in parents.items())
    nodes_df = create_df(spark, "id int, parent int, x bigint", *rows)
    assert (
        collect_by_key(
            trees.find_roots(nodes_df, "id", "parent"), "id", "root", "depth"
        )
        == expected_roots
    )
    assert (
        collect_by_key(
            trees.compute_subtree_totals(nodes_df, "id", "parent", ["x"]), "id", "x"
        )
        == expected_totals
    )
