"""Monthly revenue recognition and deferred revenue for subscription bookings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import sum_money
from tallyloom.functions.periods import (
    date_array,
    last_closed_month,
    month_ends,
    month_number,
)
from tallyloom.sales.lines import filter_non_test_deals
from tallyloom.sales.picklists import CLOSED_WON

# Recognition period for deals without a valid term of at least one month.
DEFAULT_TERM_MONTHS = 12


def compute_deferred_revenue(
    opportunities: DataFrame, as_of: date, first_month: date
) -> DataFrame:
    """Compute the deferred software revenue roll-forward per sales region and closed month.

    A won deal's net software amount is recognized straight-line over its term, rounded to whole
    months, starting in its close month. Deals are aggregated by region, month and term before
    being exploded by calendar month. Cumulative recognized revenue is rounded to cents, so that
    the monthly amounts sum to exactly the booked amount.
    """
    last_month_end = last_closed_month(as_of)
    term_months = F.round("subscription_term").try_cast("int")
    grouped_bookings = (
        filter_non_test_deals(opportunities)
        .filter(
            (F.col("stage") == CLOSED_WON) & (F.col("close_date") <= last_month_end)
        )
        .groupBy(
            "sales_region",
            month_number("close_date").alias("start"),
            F.when(term_months >= 1, term_months)
            .otherwise(DEFAULT_TERM_MONTHS)
            .alias("term"),
        )
        .agg(sum_money("total_software_net").alias("amount"))
    )
    amount = F.col("amount")
    age_months = month_number("month_end") - F.col("start")

    def cumulative_revenue(months: Column) -> Column:
        return F.round(amount * F.least(months, "term") / F.col("term"), 2)

    return (
        grouped_bookings.withColumn(
            "month_end", F.explode(date_array(month_ends(first_month, last_month_end)))
        )
        .filter(age_months >= 0)
        .groupBy("sales_region", "month_end")
        .agg(
            sum_money(amount - cumulative_revenue(age_months), age_months > 0).alias(
                "opening_deferred"
            ),
            sum_money(amount, age_months == 0).alias("booked"),
            sum_money(
                cumulative_revenue(age_months + 1) - cumulative_revenue(age_months)
            ).alias("earned"),
            sum_money(amount - cumulative_revenue(age_months + 1)).alias(
                "closing_deferred"
            ),
        )
    )
