import csv
import logging
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyloom.finance.jobs import income_statement_dense
from tallyloom.plans.datasets import Dataset, publish, build_datasets
from tallyloom.scorecard.jobs import plan_scorecard
from tallyloom.sources.extracts import SourceError
from tallyloom.sources.tables import Table, Warehouse
from tests.builders import values


class DatasetChain:
    """Linear pipeline of three small datasets that tracks the build count of each."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.sources = f"{base_dir}/in"
        self.output = f"{base_dir}/out"
        self.builds, self.broken = Counter(), None
        first = Dataset("first", self._step("first"), ("numbers",))
        second = Dataset("second", self._step("second"), (first,), parameters=("add",))
        self.last = Dataset("last", self._step("last"), (second,), order=("-id",))
        self.deliver(0, 2)

    def deliver(self, start: int, end: int) -> None:
        self.spark.range(start, end).write.mode("append").parquet(
            f"{self.sources}/numbers.parquet"
        )

    def refresh(self, add: int = 0) -> list[int]:
        warehouse = build_datasets(
            self.spark, [self.last], self.sources, self.output, {"add": add}
        )
        return values(warehouse["last"], "id")

    def _step(self, name: str):
        def build(df, add=0):
            if name == self.broken:
                raise OSError("stopped by the test")
            self.builds[name] += 1
            return df.withColumn("id", F.col("id") + add)

        return build


@pytest.fixture
def chain(spark, tmp_path) -> DatasetChain:
    return DatasetChain(spark, tmp_path)


def test_refresh_after_failure_skips_completed_datasets(spark, chain):
    chain.broken = "second"
    with pytest.raises(OSError, match="stopped by the test"):
        chain.refresh()
    assert Warehouse(spark, chain.output).names() == ["first"]
    chain.broken = None
    assert chain.refresh() == chain.refresh() == [0, 1]
    assert chain.builds == {"first": 1, "second": 1, "last": 1}


def test_parameter_and_source_changes_rebuild_downstream_datasets(chain):
    chain.refresh()
    assert chain.refresh(add=10) == [10, 11]
    assert chain.builds == {"first": 1, "second": 2, "last": 2}
    chain.deliver(2, 3)
    assert chain.refresh(add=10) == [10, 11, 12]


def test_warehouse_table_can_be_used_as_source(spark, chain):
    source_table = Warehouse(spark, chain.sources).partitioned("numbers", "part")
    for row_count in (3, 1, 0):
        source_table.replace(spark.range(row_count).withColumn("part", F.col("id")))
        assert chain.refresh() == list(range(row_count))


def test_non_empty_report_is_logged_for_review(spark, small_extract, caplog):
    plan_scorecard(spark, small_extract)
    assert (
        "rows to review in" in caplog.text and "plan_scorecard_repeats" in caplog.text
    )


def test_publish_overwrites_dataset_and_returns_sorted_rows(spark, chain):
    for _ in range(2):
        published_df = publish(spark, chain.last, chain.sources, chain.output, add=0)
    assert [row.id for row in published_df.collect()] == [1, 0]
    assert chain.builds == {"first": 1, "second": 1, "last": 2}


def test_statement_respects_date_range_and_sorts_by_month_descending(
    spark, small_extract
):
    statement_df = income_statement_dense(
        spark, small_extract, as_of=date(2024, 3, 1), first_month=date(2024, 1, 1)
    )
    sort_keys = [
        (-row.post_month.month, row.account_number or "")
        for row in statement_df.collect()
    ]
    assert sort_keys == sorted(sort_keys) and {month for month, _ in sort_keys} == {
        -1,
        -2,
    }


def read_csv_ids(csv_dir: Path) -> list[str]:
    file_lines = (
        path.read_text().splitlines() for path in sorted(csv_dir.rglob("*.csv"))
    )
    return [record["id"] for lines in file_lines for record in csv.DictReader(lines)]


def test_varying_columns_preserve_row_and_column_order(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table("notes").replace(
        spark.range(3).selectExpr("string(id) AS `a.note`", "id")
    )
    dataset = Dataset("notes", spark.range, (), order=("-id",), varying=("a.note",))
    assert dataset.deliver(warehouse).collect() == [("2", 2), ("1", 1), ("0", 0)]
