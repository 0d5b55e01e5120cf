"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyloom.sources.files import resolve_hadoop_path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under the shared folder named by `spark.checkpoint.dir`."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def create_zstd_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Zstandard writer. Spark's default codec compresses IDs and hashes poorly."""
    return rows.write.option("compression", "zstd")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage by writing to scratch storage.

    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    create_zstd_writer(rows).parquet(path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
