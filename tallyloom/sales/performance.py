"""Sales performance by product and deal owner, and reconciliation of deals with their lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.measures import MONEY_TYPE, sum_money, safe_divide, sum_or_zero
from tallyloom.functions.periods import fiscal_year
from tallyloom.operators.joins import lookup
from tallyloom.operators.ranking import exact_median
from tallyloom.sales import picklists as crm
from tallyloom.sales.lines import (
    amortized_amount,
    count_lines,
    join_lines,
    market_category,
    filter_non_test_deals,
    filter_reportable_deals,
)


def rank_products(opportunities: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank products by won net sales per fiscal year and market category, with prior-year sales."""
    won_deals = filter_reportable_deals(opportunities).filter(
        F.col("stage") == crm.CLOSED_WON
    )
    yearly_sales = (
        join_lines(count_lines(won_deals, lines), lines)
        .groupBy(
            fiscal_year("close_date").alias("fiscal_year"),
            market_category().alias("market_category"),
            "product_name",
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("opportunity_id").alias("opportunities"),
            F.count_distinct("account_id").alias("accounts"),
            sum_money("total_price_net").alias("net_sales"),
            F.sum(amortized_amount("total_revenues")).alias("revenues"),
        )
    )
    # Both windows run on aggregated rows, so they scale with the product catalog, not with sales.
    product_window = Window.partitionBy("market_category", "product_name").orderBy(
        "fiscal_year"
    )
    rank_window = Window.partitionBy("fiscal_year", "market_category").orderBy(
        F.desc("net_sales")
    )
    return yearly_sales.select(
        "*",
        F.first("net_sales")
        .over(product_window.rangeBetween(-1, -1))
        .alias("prior_year_net_sales"),
        F.rank().over(rank_window).alias("sales_rank"),
    )


def compute_win_rates(opportunities: DataFrame) -> DataFrame:
    """Compute win rate, sales cycle and top loss reason per fiscal year, owner and record type."""
    group_keys = ["fiscal_year", "owner_name", "record_type_name"]
    closed_deals = (
        filter_non_test_deals(opportunities)
        .filter(F.col("stage").isin(crm.CLOSED_WON, crm.CLOSED_LOST))
        .withColumn("fiscal_year", fiscal_year("close_date"))
    )
    is_won = F.col("stage") == crm.CLOSED_WON
    lost_reason = F.when(~is_won, F.col("primary_lost_reason")).alias("reason")
    per_reason = closed_deals.groupBy(*group_keys, lost_reason).agg(
        F.count_if(is_won).alias("won"),
        F.count_if(~is_won).alias("lost"),
        sum_money("total_amount", is_won).alias("won_amount"),
    )
    reason_sort_key = F.when(F.isnotnull("reason"), F.struct(-F.col("lost"), "reason"))
    totals = per_reason.groupBy(*group_keys).agg(
        F.sum("won").alias("won"),
        F.sum("lost").alias("lost"),
        sum_money("won_amount").alias("won_amount"),
        F.min_by("reason", reason_sort_key).alias("top_lost_reason"),
    )
    won_deals = closed_deals.filter(is_won)
    deal_count = opportunities.count()
    sales_cycles = exact_median(
        won_deals, group_keys, "age_days", "median_days_to_win", row_bound=deal_count
    )
    return lookup(totals, sales_cycles, group_keys, nulls_match=True).select(
        *group_keys,
        "won",
        "lost",
        safe_divide("won", F.col("won") + F.col("lost")).alias("win_rate"),
        "won_amount",
        "median_days_to_win",
        "top_lost_reason",
    )


def find_line_discrepancies(opportunities: DataFrame, lines: DataFrame) -> DataFrame:
    """Find deals whose lines are missing, orphaned, stale or do not sum to the header amount."""
    per_date = lines.groupBy("opportunity_id", "opportunity_close_date").agg(
        F.count("*").alias("lines"), F.sum("total_price_net").alias("line_total")
    )
    headers = opportunities.select(
        "opportunity_id", "close_date", "total_amount", F.lit(True).alias("has_header")
    )
    is_stale = F.col("has_header") & ~F.col("opportunity_close_date").eqNullSafe(
        F.col("close_date")
    )
    per_deal = (
        per_date.join(headers, "opportunity_id", "full")
        .groupBy("opportunity_id", "has_header", "total_amount")
        .agg(
            sum_or_zero("lines").alias("lines"),
            sum_or_zero("lines", is_stale).alias("stale_lines"),
            F.sum("line_total").cast(MONEY_TYPE).alias("line_total"),
        )
    )
    discrepancy_type = (
        F.when(F.isnull("has_header"), "no_header")
        .when(F.col("lines") == 0, "no_lines")
        .when(F.col("stale_lines") > 0, "stale_lines")
        .when(
            F.zeroifnull("total_amount") != F.zeroifnull("line_total"),
            "amount_mismatch",
        )
    )
    return per_deal.select(
        "opportunity_id",
        discrepancy_type.alias("problem"),
        "lines",
        "stale_lines",
        "total_amount",
        "line_total",
    ).filter(F.isnotnull("problem"))
