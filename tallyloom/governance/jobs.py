"""Jobs for dataset metadata and access control."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.defaults import AS_OF, BOOKINGS_START, FIRST_MONTH
from tallyloom.finance.jobs import DENSE_STATEMENT
from tallyloom.finance.statements import build_dense_statement
from tallyloom.governance import access, dictionary, overlap, profile
from tallyloom.governance.conventions import get_naming_convention
from tallyloom.governance.glossary import COMPANY_GLOSSARY, conform_tables
from tallyloom.plans.datasets import Dataset, publish, get_source_tables, build_datasets
from tallyloom.plans.published import PUBLISHED, published
from tallyloom.sales.jobs import DEALS_WITH_PRODUCTS
from tallyloom.sources.extracts import read_table, read_tables
from tallyloom.sources.schemas import LEDGER_TABLES
from tallyloom.sources.tables import Warehouse

# Source tables of the published datasets.
SOURCE_TABLES = tuple(get_source_tables(PUBLISHED.values()))

USER_GROUPS = Dataset("user_groups", access.user_groups, ("service_directory",))


def column_profile(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    """Publish null and distinct counts per column to identify candidates for removal."""
    profile_df = profile.profile_columns(
        {t: read_table(spark, source_dir, t) for t in tables}
    )
    return Warehouse(spark, output_dir).table("column_profile").replace(profile_df)


def mirrored_columns(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    table: str = DEALS_WITH_PRODUCTS.name,
    threshold: float = overlap.MIRROR_THRESHOLD,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
    bookings_start: date = BOOKINGS_START,
) -> DataFrame:
    """Publish the near-duplicate column pairs of a dataset or source table."""
    pairs_dataset = Dataset(
        f"mirrored_columns_{table}",
        overlap.mirrored_pairs,
        (PUBLISHED.get(table, table),),
        parameters=("threshold",),
    )
    date_params = {
        "as_of": as_of,
        "first_month": first_month,
        "bookings_start": bookings_start,
    }
    return publish(
        spark, pairs_dataset, source_dir, output_dir, threshold=threshold, **date_params
    )


def shared_value_columns(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    """Publish pairs of string columns from different tables with overlapping categories or IDs."""
    pairs_df = overlap.find_overlapping_columns(
        {t: read_table(spark, source_dir, t) for t in tables}
    )
    return Warehouse(spark, output_dir).table("shared_value_columns").replace(pairs_df)


def column_standardization(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    dataset: str = DEALS_WITH_PRODUCTS.name,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
    bookings_start: date = BOOKINGS_START,
) -> DataFrame:
    """Republish a dataset with prefixed column names in standard order, plus a data dictionary.

    Writes `standard_<dataset>` and `standard_<dataset>_dictionary`, or `standard_sales` and
    `standard_sales_dictionary` for the default dataset.
    """
    date_params = {
        "as_of": as_of,
        "first_month": first_month,
        "bookings_start": bookings_start,
    }
    warehouse = build_datasets(
        spark, published([dataset]), source_dir, output_dir, date_params
    )
    df = warehouse[dataset]
    convention = get_naming_convention(dataset, df.columns)
    table_name = (
        "standard_sales"
        if dataset == DEALS_WITH_PRODUCTS.name
        else f"standard_{dataset}"
    )
    warehouse.table(f"{table_name}_dictionary").replace(convention.dictionary(df))
    return warehouse.table(table_name).replace(convention.apply(df))


def conformed_datasets(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    datasets: Sequence[str] = tuple(PUBLISHED),
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
    bookings_start: date = BOOKINGS_START,
) -> DataFrame:
    """Republish datasets conformed to the company glossary and report the column name mapping."""
    date_params = {
        "as_of": as_of,
        "first_month": first_month,
        "bookings_start": bookings_start,
    }
    warehouse = build_datasets(
        spark, published(datasets), source_dir, output_dir, date_params
    )
    return conform_tables(warehouse, datasets, COMPANY_GLOSSARY)


def data_dictionary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    datasets: Sequence[str] = tuple(PUBLISHED),
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
    bookings_start: date = BOOKINGS_START,
) -> DataFrame:
    """Publish a data dictionary with column types, source tables and profile statistics."""
    selected_datasets = published(datasets)
    date_params = {
        "as_of": as_of,
        "first_month": first_month,
        "bookings_start": bookings_start,
    }
    warehouse = build_datasets(
        spark, selected_datasets, source_dir, output_dir, date_params
    )
    dictionary_df = dictionary.describe_datasets(warehouse, selected_datasets)
    return warehouse.table("data_dictionary").replace(dictionary_df)


def entity_row_access(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Publish the `user_groups` table and summarize each user's access to the statement."""
    statement_df = build_dense_statement(
        *read_tables(spark, source_dir, *LEDGER_TABLES), as_of, first_month
    )
    return access.summarize_user_access(
        statement_df, publish(spark, USER_GROUPS, source_dir, output_dir)
    )


def income_statement_for_user(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    user_id: str,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Return the stored dense statement, filtered to the user's entity."""
    date_params = {"as_of": as_of, "first_month": first_month}
    warehouse = build_datasets(
        spark, [DENSE_STATEMENT, USER_GROUPS], source_dir, output_dir, date_params
    )
    return access.filter_by_user_access(
        warehouse[DENSE_STATEMENT.name], warehouse[USER_GROUPS.name], user_id
    )
