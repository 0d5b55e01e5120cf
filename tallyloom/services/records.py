"""Lookup tables for the users, customers, work items and projects referenced by time entries.

Each lookup has one row per ID, with names, picklists and currencies already resolved. Resolving
these on the small side of the join means time entries need only one join per entity type.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.lists import get_max_element
from tallyloom.functions.text import remove_substring
from tallyloom.operators.joins import HotKeys, lookup

# Maximum number of user rows (ID, name and region) to broadcast.
BROADCAST_PEOPLE = 1_000_000

# Prefix that the services system prepends to the values of each picklist column.
PICKLIST_PREFIXES = {
    "account_status_id": "/AccountStatus/",
    "conversion_type_id": "/C_WorkItemConversionType/",
    "phase_id": "/Phase/",
    "project_size_id": "/ProjectSize/",
    "project_type_id": "/ProjectType/",
    "region_id": "/Region/",
    "resource_utilization_category_id": "/ResourceUtilizationCategory/",
    "state_id": "/State/",
    "tier_id": "/Tier/",
    "track_status_id": "/TrackStatus/",
    "utilization_category_id": "/C_WorkItemUtilizationCategory/",
}


def strip_picklist_prefix(column: str) -> Column:
    return remove_substring(column, PICKLIST_PREFIXES[column])


def filter_directory_entries(directory: DataFrame, kind: str) -> DataFrame:
    return directory.filter(F.col("entry_kind") == kind)


def broadcast_if_small(users: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(users) if row_count <= BROADCAST_PEOPLE else users


def filter_projects(work_items: DataFrame) -> DataFrame:
    """Filter work items to projects, using each one's own ID as `project_id`."""
    projects = work_items.filter(F.col("item_kind") == "Project")
    return projects.drop("project_id").withColumnRenamed("work_item_id", "project_id")


def with_user(
    rows: DataFrame,
    directory: DataFrame,
    user_id: str,
    name: str,
    region: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Replace the `user_id` column with the user's name and, optionally, region."""
    attributes = [F.col("display_name").alias(name)]
    if region:
        attributes.append(strip_picklist_prefix("region_id").alias(region))
    users = filter_directory_entries(directory, "User")
    user_lookup = users.select(F.col("entry_id").alias(user_id), *attributes)
    return lookup(rows, user_lookup, user_id, hot=hot).drop(user_id)


def convert_to_company_currency(
    rows: DataFrame,
    directory: DataFrame,
    currency: str,
    amount_columns: Mapping[str, str],
) -> DataFrame:
    """Convert amounts from the currency in the `currency` column to company currency.

    `amount_columns` maps output columns to source columns. If a currency has multiple exchange
    rates, the highest is used; if it has none, the result is null.
    """
    rates = (
        filter_directory_entries(directory, "Rate")
        .groupBy(F.col("currency_symbol").alias(currency))
        .agg(F.max("conversion_rate").alias("_rate"))
    )
    converted = {
        target: F.col(source) * F.col("_rate")
        for target, source in amount_columns.items()
    }
    return lookup(rows, rates, currency).withColumns(converted).drop("_rate")


def resolve_project_customers(work_items: DataFrame, directory: DataFrame) -> DataFrame:
    """Left join each project to the customer referenced by its latest customer link."""
    latest_link = get_max_element("customer_links", "link_id")
    projects = filter_projects(work_items).withColumn("link", latest_link)
    is_linked = F.isnotnull("link.link_id")
    projects_with_keys = projects.withColumns(
        {
            "link_entity_id": F.when(is_linked, F.col("project_id")),
            "entry_id": F.when(is_linked, F.col("link.customer_id")),
        }
    )
    customers = filter_directory_entries(directory, "Customer").select(
        "entry_id",
        "owner_id",
        F.col("entry_id").alias("customer_id"),
        F.col("display_name").alias("customer_name"),
        strip_picklist_prefix("state_id").alias("customer_state"),
        strip_picklist_prefix("account_status_id").alias("customer_account_status"),
        strip_picklist_prefix("tier_id").alias("customer_tier"),
        strip_picklist_prefix("region_id").alias("customer_region"),
        F.col("go_live_date").alias("customer_go_live_date"),
    )
    return lookup(projects_with_keys, customers, "entry_id")


def with_project_figures(projects: DataFrame, directory: DataFrame) -> DataFrame:
    """Add `revenue`, `actual_cost` and `hourly_rate` in company currency.

    Reports convert a project's cost using the exchange rate of its sales currency.
    """
    amount_columns = {
        "revenue": "services_net_value",
        "actual_cost": "actual_cost_value",
    }
    converted = convert_to_company_currency(
        projects, directory, "services_net_currency", amount_columns
    )
    rate_columns = {"hourly_rate": "hourly_rate_value"}
    return convert_to_company_currency(
        converted, directory, "hourly_rate_currency", rate_columns
    )


def with_item_cost(work_items: DataFrame, directory: DataFrame) -> DataFrame:
    """Add `work_item_actual_cost` in company currency."""
    cost_columns = {"work_item_actual_cost": "actual_cost_value"}
    return convert_to_company_currency(
        work_items, directory, "actual_cost_currency", cost_columns
    )


def build_project_details(
    projects: DataFrame, work_items: DataFrame, directory: DataFrame
) -> DataFrame:
    """Build staged project attributes and totals from `resolve_project_customers` output."""
    parents = filter_projects(work_items).select(
        F.col("project_id").alias("parent_project_id"),
        F.col("item_name").alias("parent_project_name"),
    )
    return (
        projects.transform(with_user, directory, "owner_id", "customer_owner_name")
        .transform(lookup, parents, "parent_project_id")
        .transform(with_project_figures, directory)
        .select(
            "project_id",
            "sysid",
            F.to_date("created_on").alias("project_created_date"),
            F.to_date("start_at").alias("project_start_date"),
            F.to_date("due_at").alias("project_due_date"),
            F.col("item_name").alias("project_name"),
            strip_picklist_prefix("project_type_id").alias("project_type"),
            strip_picklist_prefix("project_size_id").alias("project_size"),
            strip_picklist_prefix("state_id").alias("project_state"),
            strip_picklist_prefix("track_status_id").alias("project_track_status"),
            strip_picklist_prefix("conversion_type_id").alias(
                "project_implementation_type"
            ),
            "parent_project_name",
            "customer_id",
            "link_entity_id",
            "customer_name",
            "customer_state",
            "customer_owner_name",
            "customer_account_status",
            "customer_tier",
            "customer_region",
            "customer_go_live_date",
            "remaining_hours",
            "revenue",
            "hourly_rate",
            "service_hours",
            "actual_cost",
            "hourly_rate_currency",
            "services_net_currency",
        )
    )


def build_work_item_details(work_items: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each work item's project, attributes, manager and cost in company currency."""
    return (
        work_items.transform(
            with_user, directory, "manager_id", "work_item_manager_name"
        )
        .transform(with_item_cost, directory)
        .select(
            "work_item_id",
            "project_id",
            F.to_date("created_on").alias("work_item_created_date"),
            F.col("item_name").alias("work_item_name"),
            strip_picklist_prefix("conversion_type_id").alias("implementation_type"),
            strip_picklist_prefix("phase_id").alias("work_item_phase"),
            strip_picklist_prefix("track_status_id").alias("work_item_track_status"),
            strip_picklist_prefix("utilization_category_id").alias(
                "utilization_category"
            ),
            strip_picklist_prefix("resource_utilization_category_id").alias(
                "resource_utilization_category"
            ),
            "billable",
            "work_item_manager_name",
            "work_item_actual_cost",
        )
    )
