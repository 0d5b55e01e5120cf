from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyloom.governance import access, jobs, overlap, profile
from tallyloom.governance.glossary import COMPANY_GLOSSARY, Glossary, conform_tables
from tallyloom.governance.naming import NamingConvention
from tallyloom.sources.tables import Warehouse
from tests.builders import collect_by_key, create_df, values


@pytest.fixture(scope="module")
def source_columns(damaged_extract) -> dict[tuple[str, str], pa.ChunkedArray]:
    tables = {
        n: pq.read_table(f"{damaged_extract}/{n}.parquet") for n in jobs.SOURCE_TABLES
    }
    return {
        (name, field.name): table[field.name]
        for name, table in tables.items()
        for field in table.schema
        if not pa.types.is_list(field.type)
    }


def test_column_profile_matches_pyarrow_counts(spark, damaged_extract, source_columns):
    expected = {}
    for key, column in source_columns.items():
        row_count = len(column)
        null_count = column.null_count
        distinct_count = len(column.drop_null().unique())
        approx_distinct = pytest.approx(distinct_count, rel=0.05, abs=2)
        expected[key] = (
            row_count,
            null_count,
            null_count > row_count / 2,
            distinct_count == 1,
            approx_distinct,
        )
    actual = jobs.column_profile(spark, damaged_extract).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_profile_handles_empty_null_and_partition_constant_columns(spark):
    df = spark.range(4, numPartitions=2).select(
        F.spark_partition_id().alias("per.part"),
        F.lit(None).cast("date").alias("never"),
        F.when(F.col("id") < 2, "").alias("half"),
    )
    profile_df = profile.profile_columns({"full": df, "empty": spark.range(0)})
    assert collect_by_key(profile_df, "column_name", *profile_df.columns[2:]) == {
        "per.part": (4, 0, False, False, 2),
        "never": (4, 4, True, False, 0),
        "half": (4, 2, False, True, 1),
        "id": (0, 0, False, False, 0),
    }


def test_shared_value_columns_match_set_intersection(
    spark, damaged_extract, source_columns
):
    value_sets = {
        key: {value.strip(" ").lower() for value in column.drop_null().to_pylist()}
        - {""}
        for key, column in source_columns.items()
        if column.type == pa.string()
    }
    expected = {}
    for a, b in combinations(sorted(value_sets, key=".".join), 2):
        sizes = (len(value_sets[a]), len(value_sets[b]))
        shared_count = len(value_sets[a] & value_sets[b])
        if a[0] != b[0] and shared_count >= max(2, min(sizes) / 2):
            expected[".".join(a), ".".join(b)] = (
                *sizes,
                shared_count,
                shared_count / len(value_sets[a] | value_sets[b]),
            )
    actual = jobs.shared_value_columns(spark, damaged_extract).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_mirrored_pairs_tolerates_rounding_but_not_nulls_or_type_mismatches(spark):
    df = create_df(
        spark,
        "a double, b double, c int, never string, nor string",
        (1.0, 1.0000005, 1),
        (2.0, None, 2),
        (None, None, None),
    )
    assert list(map(tuple, overlap.mirrored_pairs(df, 0).collect())) == [
        ("a", "b", 2, 1, 0.5)
    ]
    assert overlap.mirrored_pairs(df.select("a", "c")).isEmpty()


def test_mirrored_pairs_handles_special_characters_in_column_names(spark):
    df = spark.range(3).select("id", "id").toDF("Account ID.Beds", "Beds")
    assert values(overlap.mirrored_pairs(df), "column_a") == ["Account ID.Beds"]


def test_naming_convention_renames_and_orders_columns(spark):
    schema = (
        "note string, `List Price` double, `Product.Name` string, zip int, day date"
    )
    df = create_df(spark, schema)
    convention = NamingConvention(
        {"product": ["list_price", "product_name"], "account": ["zip", "day"]},
        {"zip": "code"},
    )
    expected = [
        "account_day",
        "product_name",
        "account_code",
        "product_list_price",
        "other_note",
    ]
    assert convention.apply(df).columns == expected
    with pytest.raises(ValueError, match="product_name"):
        convention.apply(df.withColumn("product name", F.lit("")))


def test_row_level_access_restricts_users_to_own_entity(spark):
    statement_df = create_df(
        spark, "entity string, amount int", ("North", 1), ("north", 2), (None, 3)
    )
    groups_df = create_df(
        spark, "user_id string, user_group string", ("al", "North"), ("bo", None)
    )
    visible_amounts = [
        values(access.filter_by_user_access(statement_df, groups_df, u), "amount")
        for u in ("al", "bo", "cy")
    ]
    assert visible_amounts == [[1], [], []]


def test_user_statement_row_count_matches_access_report(spark, small_extract):
    user = (
        jobs.entity_row_access(spark, small_extract).filter("visible_rows > 0").first()
    )
    visible_df = jobs.income_statement_for_user(
        spark, small_extract, user_id=user.user_id
    )
    assert values(visible_df, "entity") == [user.user_group] * user.visible_rows


@pytest.fixture(scope="module")
def shared_output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("published"))


def test_conform_tables_applies_custom_glossary_and_rejects_name_collisions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table("units").replace(
        create_df(spark, "entity string, subsidiary string, `a.b` int")
    )
    with pytest.raises(ValueError, match="units would be named entity"):
        conform_tables(warehouse, ["units"], COMPANY_GLOSSARY)
    assert warehouse.names() == ["units"]
    report_df = conform_tables(warehouse, ["units"], Glossary({"subsidiary": "parent"}))
    assert values(report_df, "column_name") == ["a.b", "entity", "parent"]


def test_original_and_conformed_tables_are_compressed(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    digest = F.md5(F.col("id").cast("string")).alias("key")
    df = spark.range(10_000, numPartitions=1).select(
        digest, F.lit(2025).alias("fiscal_year")
    )
    warehouse.partitioned("keys", "fiscal_year").replace(df)
    conform_tables(warehouse, ["keys"], COMPANY_GLOSSARY)
    for name in ("keys", "conformed_keys"):
        assert values(warehouse[name], "key") == values(df, "key")
        size_bytes = sum(
            file.stat().st_size for file in (tmp_path / name).rglob("*.parquet")
        )
        assert size_bytes < 20 * df.count()
