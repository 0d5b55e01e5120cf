"""Accounts receivable jobs. Entries dated after `as_of` are excluded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.defaults import AS_OF, FIRST_MONTH
from tallyloom.plans.datasets import Dataset, publish, build_datasets
from tallyloom.receivables import reports, settlement
from tallyloom.sources.extracts import read_table

ENTRIES = Dataset(
    "current_receivable_entries",
    lambda entries, as_of: settlement.get_entries_as_of(entries, as_of),
    ("receivable_entries",),
    parameters=("as_of",),
)
MATCHES = Dataset("cash_application", settlement.apply_cash, (ENTRIES,))


def cash_application(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF
) -> DataFrame:
    """Publish receipts and credits matched to bills, with days late and unapplied amounts."""
    return publish(spark, MATCHES, source_dir, output_dir, as_of=as_of)


def bookings_to_cash(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the booked, billed, unbilled, collected and open amounts for each deal."""
    opportunities = read_table(spark, source_dir, "opportunities")
    return reports.build_bookings_to_cash(
        opportunities, *_load_entries_and_matches(spark, source_dir, as_of), as_of
    )


def open_item_aging(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize open bills by aging bucket for each customer and entity."""
    return reports.build_open_item_aging(
        *_load_entries_and_matches(spark, source_dir, as_of), as_of
    )


def customer_payment_habits(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize payment delays and write-offs for each customer and entity."""
    return reports.summarize_payment_behavior(
        *_load_entries_and_matches(spark, source_dir, as_of)
    )


def receivables_roll_forward(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH
) -> DataFrame:
    """Return monthly opening and closing receivables and days sales outstanding per entity."""
    entries = read_table(spark, source_dir, "receivable_entries")
    return reports.build_roll_forward(entries, as_of, first_month)


def _load_entries_and_matches(
    spark: SparkSession, source_dir: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    warehouse = build_datasets(spark, [MATCHES], source_dir, None, {"as_of": as_of})
    return warehouse[ENTRIES.name], warehouse[MATCHES.name]
