"""Load CSV exports into warehouse tables."""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.operators.reshape import union_by_name
from tallyloom.sources.csv import read_csv
from tallyloom.sources.extracts import SourceError
from tallyloom.sources.files import Folder
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Each yearly export is a folder named with this prefix followed by the fiscal year.
EXPORT_PREFIX = "income_statement_transactions_"

LEDGER_TABLE = "ledger_lines"
QUARANTINE_TABLE = "ledger_quarantine"
STATEMENT_TABLE = "income_statement"

# Quarantine column holding the raw text of a record with an unparseable value.
RAW_RECORD = "raw_record"

STATEMENT_SCHEMA = """
    fiscal_year int, fy_start_month date, fy_end_month date, post_month date, entity string,
    account_group string, subgroup string, branch string, department string,
    sub_department string, sales_category string, account_name string, account_number string,
    amount decimal(28,2), prior_month_amount decimal(28,2), trailing_3_avg double,
    prior_year_amount decimal(28,2)
"""

PREVIEW_ROWS = 5


def load_ledger_exports(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    years: Sequence[int] | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Load yearly ledger CSV exports, quarantining lines with a missing date or amount.

    Overwrites only the partitions for `years` (default: all years found) in `ledger_lines` and
    `ledger_quarantine`. Load into the other jobs' source folder so they read all years as one
    input. Returns a summary of both tables after the load, by year and outcome. An unparseable
    date or amount counts as missing; any other unparseable value marks the line `malformed`.
    Set `single_line` if no field contains a line break, so large files can be split across tasks.
    """
    exports = _read_yearly_exports(spark, source_dir, years, single_line)
    combined_df = union_by_name(
        df.withColumn("export_year", F.lit(year)) for year, df in exports.items()
    )
    quarantine_reason = (
        F.when(F.isnull("post_date"), "no_date")
        .when(F.isnull("amount"), "no_amount")
        .when(F.isnotnull(RAW_RECORD), "malformed")
    )
    # Parsing is expensive and can fail, so materialize the result once, before any commit.
    lines_df = materialize(
        combined_df.withColumns(
            {"fiscal_year": F.col("export_year"), "outcome": quarantine_reason}
        )
    )
    is_valid = F.isnull("outcome")

    warehouse = Warehouse(spark, output_dir)
    ledger = warehouse.partitioned(LEDGER_TABLE, "fiscal_year")
    quarantine = warehouse.partitioned(QUARANTINE_TABLE, "fiscal_year")
    ledger.replace_partitions(
        lines_df.filter(is_valid).drop("outcome", RAW_RECORD), exports
    )
    quarantine.replace_partitions(lines_df.filter(~is_valid), exports)

    stored_df = union_by_name(
        [ledger.read().withColumn("outcome", F.lit("loaded")), quarantine.read()]
    )
    return stored_df.groupBy("fiscal_year", "outcome").agg(
        F.count("*").alias("lines"),
        F.sum("amount").alias("amount"),
        F.min("post_date").alias("first_date"),
        F.max("post_date").alias("last_date"),
    )


def load_statement_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the `income_statement` table with an exported dense statement and return it."""
    return load_csv(
        spark, source_dir, output_dir, table=STATEMENT_TABLE, schema=STATEMENT_SCHEMA
    )


def load_csv(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite a table from CSV files with headers, inferring the schema unless one is given.

    Logs the first rows of both the source files and the table for manual inspection.
    """
    export_df = _read_export(spark, source_dir, schema)
    _log_preview("export", export_df)
    stored_df = Warehouse(spark, output_dir).table(table).replace(export_df)
    _log_preview("table", stored_df)
    return stored_df


def _read_yearly_exports(
    spark: SparkSession, source_dir: str, years: Sequence[int] | None, single_line: bool
) -> dict[int, DataFrame]:
    if years is None:
        folder_names = Folder(spark, source_dir).names(f"{EXPORT_PREFIX}*")
        suffixes = (name.removeprefix(EXPORT_PREFIX) for name in folder_names)
        years = [int(suffix) for suffix in suffixes if suffix.isdecimal()]
    ledger_schema = StructType.fromDDL(SCHEMAS[LEDGER_TABLE])
    schema = StructType(
        [field for field in ledger_schema if field.name != "export_year"]
    )
    schema.add(RAW_RECORD, "string")
    options = {"raw_column": RAW_RECORD, "single_line": single_line}
    exports = {
        year: _read_export(
            spark, f"{source_dir}/{EXPORT_PREFIX}{year}", schema, **options
        )
        for year in years
    }
    if not exports:
        raise SourceError(
            f"no folder named {EXPORT_PREFIX}<year> to load in {source_dir}"
        )
    return exports


def _read_export(
    spark: SparkSession, path: str, schema: StructType | str | None, **options: Any
) -> DataFrame:
    df = read_csv(spark, path, schema, **options)
    if not df.inputFiles():
        # Loading zero files would truncate the table; even an empty export has a header.
        raise SourceError(f"no CSV files in {path}")
    return df


def _log_preview(title: str, df: DataFrame) -> None:
    lines = [df.columns, *df.take(PREVIEW_ROWS)]
    text = "\n".join(" | ".join(map(str, line)) for line in lines)
    log.info("first rows of the %s:\n%s", title, text)
