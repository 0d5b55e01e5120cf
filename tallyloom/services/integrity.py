"""Checks for issues masked by staging: orphaned keys, double-counted hours and wrong FX rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import sum_or_zero
from tallyloom.operators.reshape import union_by_name, add_sentinel_row
from tallyloom.services.records import (
    filter_directory_entries,
    filter_projects,
    with_item_cost,
    with_project_figures,
)

# Maps each table's foreign key columns to the entity type they must reference.
FOREIGN_KEYS = {
    "timesheets": {
        "work_item_id": "work item",
        "project_id": "project",
        "created_by_id": "user",
        "approved_by_id": "user",
        "reported_by_id": "user",
        "billing_rate_currency": "currency",
    },
    "work_items": {
        "project_id": "project",
        "parent_project_id": "project",
        "manager_id": "user",
        "actual_cost_currency": "currency",
        "services_net_currency": "currency",
        "hourly_rate_currency": "currency",
    },
}

_CHECK_KEYS = ("table_name", "column_name")


def check_foreign_keys(
    timesheets: DataFrame, work_items: DataFrame, directory: DataFrame
) -> DataFrame:
    """Count null and orphaned values for each column in `FOREIGN_KEYS`."""
    key_counts = (
        union_by_name(
            [
                _unpivot_foreign_keys(timesheets, "timesheets"),
                _unpivot_foreign_keys(work_items, "work_items"),
            ]
        )
        .groupBy(*_CHECK_KEYS, "kind", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    is_orphaned = F.isnotnull("value") & F.isnull("exists")
    return (
        key_counts.join(
            _get_reference_keys(work_items, directory), ["kind", "value"], "left"
        )
        .groupBy(*_CHECK_KEYS)
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero("rows", F.isnull("value")).alias("null_rows"),
            sum_or_zero("rows", is_orphaned).alias("broken_rows"),
            F.count_if(is_orphaned).alias("broken_values"),
        )
    )


def find_reassigned_entries(billing: DataFrame) -> DataFrame:
    """Find time entries staged under multiple work items because they were reassigned.

    `excess_hours` sums the hours of all staged versions except the most recently loaded one.
    """
    hours = F.zeroifnull("duration_value")
    return (
        billing.groupBy("timesheet_id")
        .agg(
            F.count("*").alias("staged_rows"),
            F.sum(hours).alias("staged_hours"),
            F.max_by(hours, "loaded_at").alias("latest_hours"),
        )
        .filter(F.col("staged_rows") > 1)
        .withColumn("excess_hours", F.col("staged_hours") - F.col("latest_hours"))
    )


def find_cost_currency_mismatches(
    work_items: DataFrame, directory: DataFrame
) -> DataFrame:
    """Find projects whose reported cost differs from the cost converted from its own currency.

    Reports convert a project's cost at the exchange rate of the currency in which it was sold.
    """
    reported_cost = F.col("actual_cost")
    corrected_cost = F.col("work_item_actual_cost")
    return (
        with_item_cost(
            with_project_figures(filter_projects(work_items), directory), directory
        )
        .filter(~reported_cost.eqNullSafe(corrected_cost))
        .select(
            "project_id",
            "actual_cost_currency",
            "services_net_currency",
            reported_cost.alias("reported_cost"),
            corrected_cost.alias("corrected_cost"),
            (reported_cost - corrected_cost).alias("overstated_cost"),
        )
    )


def _unpivot_foreign_keys(df: DataFrame, table_name: str) -> DataFrame:
    foreign_keys = FOREIGN_KEYS[table_name]
    key_structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(entity_type).alias("kind"),
            F.col(column).alias("value"),
        )
        for column, entity_type in foreign_keys.items()
    ]
    with_sentinel = add_sentinel_row(df.select(*foreign_keys), "rows")
    return with_sentinel.select("rows", F.inline(F.array(*key_structs)))


def _get_reference_keys(work_items: DataFrame, directory: DataFrame) -> DataFrame:
    rates = filter_directory_entries(directory, "Rate").filter(
        F.isnotnull("conversion_rate")
    )
    keys_by_entity = {
        "work item": work_items.select("work_item_id"),
        "project": filter_projects(work_items).select("project_id"),
        "user": filter_directory_entries(directory, "User").select("entry_id"),
        "currency": rates.select("currency_symbol").distinct(),
    }
    return union_by_name(
        keys.toDF("value").withColumns(
            {"kind": F.lit(entity_type), "exists": F.lit(True)}
        )
        for entity_type, keys in keys_by_entity.items()
    )
