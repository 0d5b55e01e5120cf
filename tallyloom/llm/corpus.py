"""Helpers for reading tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

_SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the table is so small that its files would use only a few cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(cores, key) if size_bytes < cores * _SMALL_BYTES_PER_CORE else df
    )
