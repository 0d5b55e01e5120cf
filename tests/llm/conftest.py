import os
from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def corpus() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def documents(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds documents from texts, with IDs from 0 unless `doc_id` is given."""

    def build_documents(texts: list, partitions: int = 2, **columns: list) -> DataFrame:
        ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
        string_columns = {
            name: pa.array(values, pa.string()) for name, values in columns.items()
        }
        table = pa.table(
            {"doc_id": ids, "text": pa.array(texts, pa.string()), **string_columns}
        )
        return spark.createDataFrame(table).repartition(partitions)

    return build_documents


@pytest.fixture(scope="session")
def vectors(spark) -> Callable[..., DataFrame]:
    def build_vectors(embeddings: list, ids: list | None = None) -> DataFrame:
        columns = {
            "vec_id": pa.array(ids or range(len(embeddings)), pa.int64()),
            "embedding": pa.array(embeddings, pa.list_(pa.float32())),
        }
        return spark.createDataFrame(pa.table(columns))

    return build_vectors
