import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyloom.operators import joins, ranking
from tallyloom.session import build_session, session_settings
from tests.builders import source_frame
from tests.damage import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_extract() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def large_extract() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def damaged_extract(tmp_path_factory) -> str:
    """The medium extract with injected nulls, duplicates, edge-case strings and hot keys."""
    folder = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(f"{os.environ['TEST_DATA_DIR']}/sf0.01", folder)
    return str(folder)


@pytest.fixture(scope="session")
def source(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a source table from dicts. Omitted columns are null."""
    return partial(source_frame, spark)


@pytest.fixture(scope="session")
def extract(source, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new source directory."""

    def write_extract(**tables: list[dict]) -> str:
        folder = tmp_path_factory.mktemp("extract")
        for table, rows in tables.items():
            source(table, *rows).write.parquet(f"{folder}/{table}.parquet")
        return str(folder)

    return write_extract


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the optimized plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force small inputs through the large-table code paths: shuffle joins, salting and slicing."""
    monkeypatch.setattr(joins, "HOT_ROWS", 20)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(ranking, "SLICE_ROWS", 20)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
