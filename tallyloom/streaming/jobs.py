"""Incremental jobs that process data added since their last run with the same `output_dir`.

Streaming jobs stop once they have caught up, unless `poll_seconds` is set to poll for new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.defaults import BOOKINGS_START
from tallyloom.sources.extracts import read_table, stream_table
from tallyloom.sources.tables import Warehouse
from tallyloom.streaming.bookings import live_solution_bookings
from tallyloom.streaming.hours import live_project_hours
from tallyloom.streaming.ledger import build_live_income_statement
from tallyloom.streaming.upsert import (
    CREATED_MONTH,
    split_by_load_period,
    upsert_batches,
)


def stream_income_statement(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update monthly income statement amounts, including late postings to earlier months."""
    ledger_stream = stream_table(spark, source_dir, "ledger_lines", files_per_batch)
    account_map = read_table(spark, source_dir, "account_map")
    return build_live_income_statement(
        ledger_stream, account_map, Warehouse(spark, output_dir)
    ).run(poll_seconds)


def stream_project_hours(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update logged versus sold hours per project as time entries and corrections arrive."""
    timesheet_stream = stream_table(spark, source_dir, "timesheets", files_per_batch)
    work_items = read_table(spark, source_dir, "work_items")
    hours = live_project_hours(
        timesheet_stream, work_items, Warehouse(spark, output_dir)
    ).run(poll_seconds)
    return hours.select(
        "project_id", "entries", "logged_hours", "service_hours", "over_budget"
    )


def stream_solution_bookings(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    bookings_start: date = BOOKINGS_START,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update monthly bookings per solution family from the deal and line item streams."""
    deal_stream = stream_table(spark, source_dir, "opportunities", files_per_batch)
    line_stream = stream_table(spark, source_dir, "opportunity_lines", files_per_batch)
    bookings = live_solution_bookings(
        deal_stream, line_stream, Warehouse(spark, output_dir), bookings_start
    )
    return bookings.run(poll_seconds)


def timesheet_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    period: str = "year",
) -> DataFrame:
    """Upsert the latest version of each time entry into `current_timesheets`.

    Rows are batched by the `period` in which they were loaded: "year", "month" or "day".
    """
    table = Warehouse(spark, output_dir).partitioned(
        "current_timesheets", CREATED_MONTH
    )
    upsert_batches(
        table, split_by_load_period(read_table(spark, source_dir, "timesheets"), period)
    )
    return table.read().drop(CREATED_MONTH)
