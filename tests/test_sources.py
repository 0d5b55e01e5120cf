import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.sources import extracts, scratch
from tallyloom.sources.files import Folder
from tallyloom.sources.tables import Warehouse
from tests.builders import collect_by_key, get_executed_plan, create_df, values


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def test_replacing_table_from_itself_preserves_reader_snapshots(spark, warehouse):
    table = warehouse.table("numbers")
    first_version = table.replace(spark.range(3))
    table.replace(first_version.withColumn("id", F.col("id") + 10), {"step": 2})
    assert values(warehouse["numbers"], "id") == [10, 11, 12]
    assert values(first_version, "id") == [0, 1, 2]
    assert table.notes() == {"step": 2}
    assert values(spark.read.parquet(*table.superseded()), "id") == [0, 1, 2]


def test_directory_names_are_not_inferred_as_partition_columns(spark, warehouse):
    stored_df = warehouse.table("offers").replace(
        create_df(spark, "version string", ("second",))
    )
    assert [row.asDict() for row in stored_df.collect()] == [{"version": "second"}]


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    table = warehouse.table("numbers")
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert values(table.read(), "id") == [0, 1]


def test_partitions_are_replaced_emptied_and_pruned(spark, warehouse):
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)
    schema = "month date, x int"
    table = warehouse.partitioned("monthly", "month")
    table.replace(create_df(spark, schema, (january, 1), (february, 2), (None, 3)))
    table.replace_partitions(create_df(spark, schema, (january, 4)), [january, None])
    assert collect_by_key(table.read(), "month", "x") == {january: 4, february: 2}
    assert table.read().columns == ["month", "x"]
    assert "DataFilters: []" in get_executed_plan(
        table.read().filter(F.col("month") == january)
    )
    assert values(table.read_partitions([february, None]), "x") == [2]
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(create_df(spark, schema, (february, 5)), [january])


def test_tables_are_registered_as_sql_views(spark, warehouse):
    warehouse.table("three_numbers").replace(spark.range(3))
    warehouse.register_views()
    assert spark.sql("SELECT sum(id) FROM three_numbers").first()[0] == 3


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("0.json", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("0.json", "other")
    assert folder.read_text("0.json") == "é"


def test_source_validation_reports_all_errors(spark, source, tmp_path):
    drifted_df = (
        source("account_map").drop("department").withColumn("account_number", F.lit(1))
    )
    drifted_df.write.parquet(f"{tmp_path}/account_map.parquet")
    with pytest.raises(extracts.SourceError) as exc_info:
        extracts.validate_tables(spark, str(tmp_path), ["account_map", "account_cases"])
    assert str(exc_info.value).split("; ") == [
        "account_map.account_number should be string but is int",
        "account_map.department should be string but is missing",
        "account_cases cannot be read (PATH_NOT_FOUND)",
    ]
    extracts.validate_tables(spark, str(tmp_path), ["account_cases"], missing_ok=True)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def make_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_only_local_session_creates_default_scratch_dir():
    local_session = make_session_without_checkpoint_dir("local[2]")
    first, second = (
        Path(scratch.new_scratch_path(local_session, "step")) for _ in range(2)
    )
    assert first != second and first.parent == second.parent and first.parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_session_without_checkpoint_dir("yarn"), "step")


def test_warehouse_lists_superseded_versions_of_all_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    superseded_paths = []
    for table in map(warehouse.table, ("first", "second")):
        table.replace(spark.range(1))
        superseded_paths += table.folders()
        table.replace(spark.range(2))
    assert warehouse.superseded() == superseded_paths
