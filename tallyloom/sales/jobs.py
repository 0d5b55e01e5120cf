"""Sales jobs for deals, line items and customer accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.defaults import AS_OF, FIRST_MONTH
from tallyloom.finance.counterparties import get_party_postings
from tallyloom.plans.datasets import Dataset, publish
from tallyloom.sales import (
    bundles,
    cases,
    customers,
    history,
    lines,
    performance,
    products,
)
from tallyloom.sales.recognition import compute_deferred_revenue
from tallyloom.services.risk import project_effort
from tallyloom.services.staging import build_billing_entries
from tallyloom.sources.extracts import read_table, read_tables
from tallyloom.sources.schemas import (
    DEAL_TABLES,
    LEDGER_TABLES,
    SALES_TABLES,
    SERVICES_TABLES,
)
from tallyloom.sources.tables import Warehouse

DEALS_WITH_PRODUCTS = Dataset(
    "opportunities_with_products",
    products.deals_with_products,
    SALES_TABLES,
    order=("-close_date", "opportunity_full_id", "line_item_id"),
    varying=tuple(products.LINE_COLUMNS),
)


def opportunities_with_products(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish reportable line items, denormalized with deal, account and allocation columns."""
    return publish(spark, DEALS_WITH_PRODUCTS, source_dir, output_dir)


def opportunity_line_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate deal, account and cancellation metrics to line items to avoid double counting."""
    return lines.compute_line_allocations(
        *read_tables(spark, source_dir, *SALES_TABLES)
    )


def opportunity_market_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the go-to-market category of each reportable line item."""
    opportunities, line_items = read_tables(spark, source_dir, *DEAL_TABLES)
    return lines.join_lines(
        lines.filter_reportable_deals(opportunities), line_items
    ).select(
        "line_item_id",
        "opportunity_id",
        lines.market_category().alias("market_category"),
    )


def latest_closed_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's latest closed cancellation case that did not end in retention."""
    return cases.latest_cancellations(read_table(spark, source_dir, "account_cases"))


def product_sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by won sales within each go-to-market category and fiscal year."""
    return performance.rank_products(*read_tables(spark, source_dir, *DEAL_TABLES))


def opportunity_win_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute win rate, won value, sales cycle and top loss reason per owner and fiscal year."""
    return performance.compute_win_rates(read_table(spark, source_dir, "opportunities"))


def opportunity_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find deals whose line items are missing, orphaned, stale or do not sum to the header."""
    return performance.find_line_discrepancies(
        *read_tables(spark, source_dir, *DEAL_TABLES)
    )


def deferred_revenue_schedule(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: date = AS_OF,
    first_month: date = FIRST_MONTH,
) -> DataFrame:
    """Recognize software bookings over their terms, with monthly deferred balances per region."""
    return compute_deferred_revenue(
        read_table(spark, source_dir, "opportunities"), as_of, first_month
    )


def customer_overview(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Summarize sales, ARR, cancellations, ledger revenue and services work per account."""
    return customers.build_customer_overview(
        *read_tables(
            spark, source_dir, "opportunities", "account_cases", "plan_figures"
        ),
        get_party_postings(*read_tables(spark, source_dir, *LEDGER_TABLES), as_of),
        project_effort(
            build_billing_entries(*read_tables(spark, source_dir, *SERVICES_TABLES))
        ),
        as_of,
    )


def customer_health_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    extract_date: date = AS_OF,
) -> DataFrame:
    """Merge this extract's health scores and owners for non-test accounts into the history table.

    Run on every extract with the same `output_dir`. Returns all periods so far, with their trend.
    """
    deals = lines.filter_non_test_deals(read_table(spark, source_dir, "opportunities"))
    warehouse_dir = Warehouse(spark, output_dir).folder
    return history.load_account_extract(
        history.get_latest_accounts(deals), extract_date, warehouse_dir
    )


def product_cross_sell(
    spark: SparkSession,
    source_dir: str,
    *,
    min_share: float = bundles.MIN_SHARE,
    min_deals: int = bundles.MIN_DEALS,
) -> DataFrame:
    """Mine cross-sell rules from products that frequently appear together in won deals."""
    baskets = bundles.build_won_baskets(*read_tables(spark, source_dir, *DEAL_TABLES))
    return bundles.mine_cross_sell_rules(baskets, min_share, min_deals)
