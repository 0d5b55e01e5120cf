"""Read source extracts, stored as one `<table>.parquet` file or directory per table.

In batch jobs, a table that this library has written to the source directory, such as the loaded
ledger, takes precedence over the extract.
"""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.reshape import union_by_name
from tallyloom.sources.files import Folder
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.tables import Table


class SourceError(ValueError):
    """Raised when a source is missing or does not match its declared schema."""


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    return _read(spark, source_dir, table, SCHEMAS.get(table))


def read_tables(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    if not Folder(spark, source_dir).names(f"{table}.parquet"):
        raise SourceError(f"there is no feed at {_path(source_dir, table)}")
    reader = spark.readStream.schema(SCHEMAS[table])
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(_path(source_dir, f"{{{table}}}"))


def validate_tables(
    spark: SparkSession,
    source_dir: str,
    tables: Iterable[str],
    *,
    missing_ok: bool = False,
) -> None:
    """Raise one `SourceError` listing any missing tables, missing columns and type mismatches.

    Without this check, a column missing from an extract would be read as all nulls.
    """
    errors = []
    for table in tables:
        try:
            errors += _find_schema_mismatches(
                table, _read(spark, source_dir, table, schema=None)
            )
        except AnalysisException as error:
            if not missing_ok:
                errors.append(f"{table} cannot be read ({error.getCondition()})")
    if errors:
        raise SourceError("; ".join(errors))


def compute_file_signatures(
    spark: SparkSession, source_dir: str, tables: Iterable[str]
) -> dict[str, int]:
    """Hash each table's file metadata to detect changes without reading file contents."""
    file_hashes = union_by_name(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(_get_current_paths(spark, source_dir, table))
        .select(
            F.lit(table).alias("table"),
            F.xxhash64("path", "length", "modificationTime").alias("file"),
        )
        for table in tables
    )
    return dict(file_hashes.groupBy("table").agg(F.bit_xor("file")).collect())


def _read(
    spark: SparkSession, source_dir: str, table: str, schema: str | None
) -> DataFrame:
    stored_table = Table(spark, f"{source_dir}/{table}")
    if stored_table.exists():
        return stored_table.read()
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(_path(source_dir, table))


def _get_current_paths(spark: SparkSession, source_dir: str, table: str) -> list[str]:
    stored_table = Table(spark, f"{source_dir}/{table}")
    return (
        stored_table.folders() if stored_table.exists() else [_path(source_dir, table)]
    )


def _path(source_dir: str, table: str) -> str:
    return f"{source_dir}/{table}.parquet"


def _find_schema_mismatches(table: str, df: DataFrame) -> list[str]:
    actual_types = dict(df.dtypes)
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[table])
    }
    return [
        f"{table}.{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
