"""Jobs for timesheet, work item and project datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.defaults import AS_OF
from tallyloom.plans.datasets import Dataset, publish
from tallyloom.services import integrity, records, risk, staging, star, workload
from tallyloom.sources.extracts import read_table, read_tables
from tallyloom.sources.schemas import SERVICES_TABLES

_PROJECT_SORT_ORDER = ("project_name", "work_item_name", "timesheet_id")

STAGED = Dataset(
    "stg_timesheet", staging.staged_entries, SERVICES_TABLES, order=_PROJECT_SORT_ORDER
)
FLAT_REPORT = Dataset(
    "timesheet_report", staging.flat_report, SERVICES_TABLES, order=_PROJECT_SORT_ORDER
)

CURRENCIES = Dataset("dim_currency", star.currency_dimension, (STAGED,))
CUSTOMERS = Dataset("dim_customer", star.customer_dimension, (STAGED,))
PROJECTS = Dataset("dim_project", star.project_dimension, (STAGED,))
USERS = Dataset("dim_user", star.user_dimension, (STAGED,))
WORK_ITEMS = Dataset("dim_work_item", star.work_item_dimension, (STAGED,))

ENTRY_FACTS = Dataset("fact_timesheet", star.entry_facts, (STAGED,))
PROJECT_FACTS = Dataset("fact_project_totals", star.project_facts, (STAGED,))
WORK_ITEM_FACTS = Dataset("fact_work_item", star.work_item_facts, (STAGED,))
FACTS = (ENTRY_FACTS, PROJECT_FACTS, WORK_ITEM_FACTS)
DIMENSIONS = (PROJECTS, WORK_ITEMS, CUSTOMERS, USERS, CURRENCIES)

FLAT_STAR = Dataset("timesheet_star", star.flatten, (*FACTS, *DIMENSIONS))
PROJECT_REPORT = Dataset(
    "project_totals", star.project_report, (*FACTS, PROJECTS, CUSTOMERS)
)
PROJECT_RISK = Dataset("project_risk_scores", risk.project_risk, (STAGED,))
CUSTOMER_RISK = Dataset("customer_risk_scores", risk.customer_risk, (STAGED,))


def timesheet_resolved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve work item, project and customer IDs, with one row per time entry and work item."""
    return staging.resolve_entries(*read_tables(spark, source_dir, *SERVICES_TABLES))


def timesheet_valued(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return time entry amounts in company currency, with allocated project totals."""
    return staging.compute_entry_values(
        *read_tables(spark, source_dir, *SERVICES_TABLES)
    )


def stg_timesheet(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staged time entries from which all services tables are built."""
    return publish(spark, STAGED, source_dir, output_dir)


def timesheet_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the flat timesheet report, built directly from the source tables."""
    return publish(spark, FLAT_REPORT, source_dir, output_dir)


def dim_currency(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dimension of currencies used by staged projects."""
    return publish(spark, CURRENCIES, source_dir, output_dir)


def dim_customer(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dimension of customers with staged time entries."""
    return publish(spark, CUSTOMERS, source_dir, output_dir)


def dim_project(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dimension of projects with staged time entries."""
    return publish(spark, PROJECTS, source_dir, output_dir)


def dim_user(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dimension of users referenced by staged entries, across all four roles."""
    return publish(spark, USERS, source_dir, output_dir)


def dim_work_item(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dimension of work items with staged time entries."""
    return publish(spark, WORK_ITEMS, source_dir, output_dir)


def fact_timesheet(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the timesheet fact table with its measures and eight dimension keys."""
    return publish(spark, ENTRY_FACTS, source_dir, output_dir)


def fact_work_item(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table of deduplicated work item costs."""
    return publish(spark, WORK_ITEM_FACTS, source_dir, output_dir)


def fact_project_totals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table of project totals, summed from per-entry allocations."""
    return publish(spark, PROJECT_FACTS, source_dir, output_dir)


def timesheet_star(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema flattened to one row per time entry."""
    return publish(spark, FLAT_STAR, source_dir, output_dir)


def project_totals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each project's totals with its attributes, customer and work item cost."""
    return publish(spark, PROJECT_REPORT, source_dir, output_dir)


def project_risk_scores(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish hours by category, unbilled value and remaining work per project."""
    return publish(spark, PROJECT_RISK, source_dir, output_dir)


def customer_risk_scores(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the project risk indicators summed per customer."""
    return publish(spark, CUSTOMER_RISK, source_dir, output_dir)


def services_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys per column in the services source tables."""
    return integrity.check_foreign_keys(
        *read_tables(spark, source_dir, *SERVICES_TABLES)
    )


def timesheet_reassignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find entries reassigned to another work item, whose hours are double-counted in staging."""
    billing_entries = staging.build_billing_entries(
        *read_tables(spark, source_dir, *SERVICES_TABLES)
    )
    return integrity.find_reassigned_entries(billing_entries)


def project_cost_currency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find projects whose cost is converted using another currency's exchange rate."""
    sources = read_tables(spark, source_dir, "work_items", "service_directory")
    return integrity.find_cost_currency_mismatches(*sources)


def staff_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly hours, billable utilization and margin per user."""
    timesheets, work_items, directory = read_tables(spark, source_dir, *SERVICES_TABLES)
    billing_entries = staging.build_billing_entries(timesheets, work_items, directory)
    enriched = records.with_user(
        billing_entries, directory, "reported_by_id", "reported_by_name"
    )
    return workload.compute_utilization(enriched)


def unbilled_work_aging(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the value of unbilled work per customer and age band."""
    billing_entries = staging.build_billing_entries(
        *read_tables(spark, source_dir, *SERVICES_TABLES)
    )
    return workload.build_unbilled_aging(billing_entries, as_of)


def project_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's root project and depth, flagging cycles in the hierarchy."""
    return risk.project_roots(read_table(spark, source_dir, "work_items"))


def project_tree_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up hours, revenue and unbilled value through all levels of the project hierarchy."""
    timesheets, work_items, directory = read_tables(spark, source_dir, *SERVICES_TABLES)
    effort = risk.project_effort(
        staging.build_billing_entries(timesheets, work_items, directory)
    )
    return risk.tree_risk(work_items, directory, effort)
