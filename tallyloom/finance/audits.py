"""Audit checks for postings that the income statement shifts, duplicates or excludes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.finance.classification import (
    MAPPING_KEY,
    build_account_hierarchy,
    classify,
    classify_closed,
    build_ledger_mapping_key,
)
from tallyloom.finance.statements import has_required_attributes
from tallyloom.functions.measures import MONEY_TYPE, sum_money
from tallyloom.functions.periods import end_of_month, last_closed_month, month_start
from tallyloom.operators.reshape import union_by_name


class ReconciliationError(RuntimeError):
    """Raised when the dense statement totals do not match the reportable ledger lines."""


def find_mapping_gaps(ledger_lines: DataFrame, account_map: DataFrame) -> DataFrame:
    """Find ledger mapping keys with zero or multiple matches in the chart of accounts."""
    totals_by_key = ledger_lines.groupBy(*build_ledger_mapping_key()).agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    mapping_counts = build_account_hierarchy(account_map).groupBy(*MAPPING_KEY).count()
    return (
        totals_by_key.join(mapping_counts, list(MAPPING_KEY), "left")
        .select(
            F.col("key_number").alias("account_number"),
            F.col("key_department").alias("department"),
            F.col("key_type").alias("account_type"),
            F.coalesce("count", F.lit(0)).alias("matches"),
            "lines",
            "amount",
        )
        .filter(F.col("matches") != 1)
    )


def compare_fiscal_cutoffs(
    ledger_lines: DataFrame, account_map: DataFrame, as_of: date
) -> DataFrame:
    """Compare fiscal year totals with out-of-year postings excluded versus clamped to the year."""
    raw_month = F.col("raw_month")
    post_month = F.col("post_month")
    return (
        classify_closed(ledger_lines, account_map, as_of)
        .groupBy("fiscal_year", "entity", "account_group")
        .agg(
            F.count_if(raw_month < post_month).alias("early_lines"),
            F.count_if(raw_month > post_month).alias("late_lines"),
            sum_money("signed_amount", raw_month < post_month).alias("early_amount"),
            sum_money("signed_amount", raw_month > post_month).alias("late_amount"),
            sum_money("signed_amount", raw_month == post_month).alias("in_year_amount"),
            sum_money("signed_amount").alias("clamped_amount"),
        )
    )


def reconcile_statement(
    ledger_lines: DataFrame, account_map: DataFrame, as_of: date, first_month: date
) -> DataFrame:
    """Aggregate lines by fiscal year and dense statement outcome (reported or exclusion reason)."""
    last_month = last_closed_month(as_of)
    in_calendar = F.col("post_month").between(end_of_month(first_month), last_month)
    outcome = (
        F.when(F.isnull("raw_month"), "undated")
        .when(F.col("raw_month") > last_month, "open_period")
        .when(~in_calendar, "outside_calendar")
        .when(F.isnull("account_number"), "unmapped")
        .when(~has_required_attributes(), "incomplete")
        .otherwise("reported")
    )
    return (
        classify(ledger_lines, account_map)
        .groupBy("fiscal_year", outcome.alias("outcome"))
        .agg(F.count("*").alias("lines"), sum_money("signed_amount").alias("amount"))
    )


def validate_reconciliation(outcomes: DataFrame, statement: DataFrame) -> None:
    """Raise `ReconciliationError` if a year's reported amount differs from its statement total."""
    reported_amounts = outcomes.filter(F.col("outcome") == "reported").select(
        "fiscal_year", "amount"
    )
    negated_statement = statement.select(
        "fiscal_year", (-F.col("amount")).alias("amount")
    )
    differences = (
        union_by_name([reported_amounts, negated_statement])
        .groupBy("fiscal_year")
        .agg(F.sum("amount").alias("difference"))
        .filter(F.col("difference") != 0)
        .collect()
    )
    if differences:
        details = ", ".join(
            f"{difference} in {year}" for year, difference in sorted(differences)
        )
        raise ReconciliationError(f"the ledger differs from the statement by {details}")


def compute_restatements(ledger_lines: DataFrame, account_map: DataFrame) -> DataFrame:
    """Compute the revisions to each month's reported amount caused by late-arriving lines.

    A line is first reported in the month it was loaded, but not before its own month has closed.
    """
    group_keys = ["entity", "account_group", "post_month"]
    report_month = F.greatest(month_start("loaded_at"), F.date_add("raw_month", 1))
    changes = (
        classify(ledger_lines.filter(F.isnotnull("post_date")), account_map)
        .groupBy(*group_keys, report_month.alias("report_month"))
        .agg(
            F.count("*").alias("lines"),
            sum_money("signed_amount").alias("change_amount"),
        )
    )
    revision_window = Window.partitionBy(*group_keys).orderBy("report_month")
    return changes.select(
        *group_keys,
        "report_month",
        (F.row_number().over(revision_window) - 1).alias("revision"),
        "lines",
        "change_amount",
        F.sum("change_amount")
        .over(revision_window)
        .cast(MONEY_TYPE)
        .alias("reported_amount"),
    )


def find_duplicate_postings(ledger_lines: DataFrame) -> DataFrame:
    """Find duplicates among dated, non-zero postings, ignoring line id and load metadata.

    The statements do not deduplicate them. `kind` distinguishes a re-exported line from a bill
    entered under multiple ids, and `excess_amount` is the total of all but one occurrence.
    """
    posting_keys = [
        "subsidiary",
        "counterparty",
        "post_date",
        "account_label",
        "department_path",
        "amount",
    ]
    first_id = F.min("line_id")
    last_id = F.max("line_id")
    line_count = F.count("*")
    return (
        ledger_lines.filter(F.isnotnull("post_date") & (F.col("amount") != 0))
        .groupBy(*posting_keys)
        .agg(
            F.when(first_id == last_id, "exported_again")
            .otherwise("entered_again")
            .alias("kind"),
            first_id.alias("first_line_id"),
            last_id.alias("last_line_id"),
            line_count.alias("lines"),
            ((line_count - 1) * F.col("amount"))
            .cast(MONEY_TYPE)
            .alias("excess_amount"),
        )
        .filter(F.col("lines") > 1)
    )
