"""Ledger and budget jobs. The month containing `as_of` is treated as the open period."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.defaults import AS_OF, FIRST_MONTH, SCAFFOLD_FIRST_MONTH
from tallyloom.finance import (
    audits,
    budget,
    classification,
    counterparties,
    estimates,
    forecast,
    statements,
)
from tallyloom.functions.periods import end_of_month, last_closed_month, month_ends
from tallyloom.plans.datasets import Dataset, publish
from tallyloom.sources.extracts import read_table, read_tables
from tallyloom.sources.schemas import LEDGER_TABLES
from tallyloom.sources.scratch import materialize
from tallyloom.sources.tables import Warehouse

log = logging.getLogger(__name__)

_ACCOUNT_GROUP = ("entity", "account_group")

# Rows with equal sort keys cannot be split across tasks, so every sort order ends in a column
# whose cardinality grows with the data.
_NEWEST_FIRST = ("-post_month", "account_number", "department", "entity")

LEDGER_TOTALS = Dataset(
    "ledger_totals",
    classification.ledger_totals,
    ("ledger_lines",),
    parameters=("as_of",),
)
ACTUALS_STATEMENT = Dataset(
    "income_statement_actuals",
    statements.actuals_from_totals,
    (LEDGER_TOTALS, "account_map"),
    order=_NEWEST_FIRST,
)
DENSE_STATEMENT = Dataset(
    "income_statement_dense",
    statements.dense_from_totals,
    (LEDGER_TOTALS, "account_map"),
    parameters=("as_of", "first_month"),
    order=_NEWEST_FIRST,
    partition_by="fiscal_year",
    varying=("entity",),
)
MONTHLY_BUDGET = Dataset(
    "budget_long",
    budget.monthly_budget,
    ("budget_sheet",),
    order=("account_number", "budget_month", "department", "subsidiary"),
)
BUDGET_WITH_ACCOUNTS = Dataset(
    "budget_with_accounts",
    budget.with_accounts,
    (MONTHLY_BUDGET, "account_map"),
    order=("budget_month", "account_number", "department", "subsidiary"),
)


def ledger_classified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every ledger line with its account hierarchy, fiscal period and signed amount."""
    classified_lines = classification.classify(
        *read_tables(spark, source_dir, *LEDGER_TABLES)
    )
    return classified_lines.select(*classification.LINE_COLUMNS)


def income_statement_actuals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the income statement for the closed months that have postings."""
    return publish(spark, ACTUALS_STATEMENT, source_dir, output_dir, as_of=as_of)


def income_statement_dense(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
    keep_incomplete: bool = False,
    by_calendar: bool = False,
) -> DataFrame:
    """Publish the income statement with every account in every closed month, zero-filled.

    `keep_incomplete` includes the amounts of unmapped accounts and lines without an entity, and
    `by_calendar` compares each row with earlier calendar months for the same key.
    """
    flags = {"keep_incomplete": keep_incomplete, "by_calendar": by_calendar}
    # Fingerprint only the enabled flags, so a refresh still recognizes the default statement.
    enabled_flags = {name: True for name, enabled in flags.items() if enabled}
    dataset = replace(
        DENSE_STATEMENT, parameters=(*DENSE_STATEMENT.parameters, *enabled_flags)
    )
    return publish(
        spark,
        dataset,
        source_dir,
        output_dir,
        as_of=as_of,
        first_month=first_month,
        **enabled_flags,
    )


def income_statement_by_account(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Build the dense statement per account, with calendar comparatives and unmapped amounts."""
    sources = read_tables(spark, source_dir, *LEDGER_TABLES)
    return statements.build_account_statement(*sources, as_of, first_month)


def profit_and_loss_summary(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Summarize revenue, gross profit, operating and net income per entity and consolidated."""
    return statements.build_profit_and_loss(
        *read_tables(spark, source_dir, *LEDGER_TABLES), as_of, first_month
    )


def budget_long(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the wide annual budget unpivoted to one row per line and month."""
    return publish(spark, MONTHLY_BUDGET, source_dir, output_dir)


def budget_with_accounts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly budget enriched with each account's functional line and rollup."""
    return publish(spark, BUDGET_WITH_ACCOUNTS, source_dir, output_dir)


def account_month_scaffold(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = SCAFFOLD_FIRST_MONTH,
) -> DataFrame:
    """Expand the chart of accounts to every closed month, as a scaffold for gap-free reports."""
    account_map = read_table(spark, source_dir, "account_map")
    return budget.account_scaffold(account_map, as_of, first_month).orderBy(
        ["post_month", "account_number", "department"], ascending=[False, True, True]
    )


def income_statement_with_budget(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Compare actuals with budget per account and month, keeping unmatched rows from both."""
    sources = read_tables(spark, source_dir, *LEDGER_TABLES, "budget_sheet")
    return budget.budget_variance(*sources, as_of, first_month)


def income_statement_compare_to(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
    start_month: date | None = None,
    end_month: date | None = None,
) -> DataFrame:
    """Compare each month with budget, the prior month, quarter and year, and the trailing average.

    The reporting range defaults to `first_month` through the last closed month.
    """
    sources = read_tables(spark, source_dir, *LEDGER_TABLES, "budget_sheet")
    totals = budget.actuals_and_budget(*sources, _ACCOUNT_GROUP, as_of, first_month)
    return budget.comparisons(
        totals,
        _ACCOUNT_GROUP,
        start_month or first_month,
        end_month or last_closed_month(as_of),
    )


def counterparty_statement(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate signed monthly amounts per customer or vendor name."""
    return counterparties.aggregate_monthly_by_party(
        *read_tables(spark, source_dir, *LEDGER_TABLES), as_of
    )


def aged_receivables(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    term_days: int = counterparties.PAYMENT_TERM_DAYS,
    receipts_table: str | None = None,
) -> DataFrame:
    """Report open customer balances per entity by aging bucket, net of credits and any receipts."""
    ledger_lines = read_table(spark, source_dir, "ledger_lines")
    receipts = read_table(spark, source_dir, receipts_table) if receipts_table else None
    return counterparties.compute_receivables_aging(
        ledger_lines, as_of, term_days, receipts
    )


def account_mapping_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ledger accounts with missing or duplicate mappings, and the amounts affected."""
    return audits.find_mapping_gaps(*read_tables(spark, source_dir, *LEDGER_TABLES))


def fiscal_cutoff_comparison(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compare fiscal year totals with out-of-year postings excluded versus clamped to the year."""
    return audits.compare_fiscal_cutoffs(
        *read_tables(spark, source_dir, *LEDGER_TABLES), as_of
    )


def statement_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Reconcile ledger amounts to the dense statement by outcome; fail if the totals differ."""
    sources = read_tables(spark, source_dir, *LEDGER_TABLES)
    outcomes = materialize(audits.reconcile_statement(*sources, as_of, first_month))
    audits.validate_reconciliation(
        outcomes, statements.build_dense_statement(*sources, as_of, first_month)
    )
    return outcomes


def late_posting_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute restatements of previously reported months caused by late-arriving lines."""
    return audits.compute_restatements(*read_tables(spark, source_dir, *LEDGER_TABLES))


def duplicate_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate ledger postings and the resulting overstatement."""
    return audits.find_duplicate_postings(read_table(spark, source_dir, "ledger_lines"))


def approx_posting_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute posting amounts per account and fiscal year."""
    return estimates.estimate_posting_quantiles(
        *read_tables(spark, source_dir, *LEDGER_TABLES)
    )


def approx_active_customers(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate distinct paying customers per entity for each month and its trailing 12 months."""
    return estimates.estimate_active_customers(
        *read_tables(spark, source_dir, *LEDGER_TABLES), as_of
    )


def income_statement_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
    horizon: int = 6,
    model: str = "seasonal",
) -> DataFrame:
    """Publish a backtest of forecast versus actuals for each account group's last closed months.

    Forecast and baseline errors are logged and written to `income_statement_forecast_error`.
    """
    sources = read_tables(spark, source_dir, *LEDGER_TABLES)
    amounts = statements.aggregate_dense_amounts(
        *sources, _ACCOUNT_GROUP, as_of, first_month
    )
    months = statements.list_closed_months(as_of, first_month)
    warehouse = Warehouse(spark, output_dir)
    forecasts = warehouse.table("income_statement_forecast").replace(
        forecast.predict(amounts, _ACCOUNT_GROUP, months, horizon, model)
    )
    error_metrics = warehouse.table("income_statement_forecast_error").replace(
        forecast.compute_backtest_error(forecasts)
    )
    log.info("forecast quality: %s", error_metrics.first().asDict())
    return forecasts


def income_statement_outlook(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
    horizon: int = 6,
    model: str = "seasonal",
) -> DataFrame:
    """Forecast each account group from the open month onward, training on all closed months."""
    sources = read_tables(spark, source_dir, *LEDGER_TABLES)
    amounts = statements.aggregate_dense_amounts(
        *sources, _ACCOUNT_GROUP, as_of, first_month
    )
    months = month_ends(first_month, end_of_month(as_of, horizon - 1))
    return forecast.predict(amounts, _ACCOUNT_GROUP, months, horizon, model).drop(
        "actual_amount"
    )
