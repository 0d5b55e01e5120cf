"""Receivables reports: roll-forward, bookings to cash, aging and payment behavior."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.finance.counterparties import OVERDUE_BANDS
from tallyloom.functions.measures import MONEY_TYPE, sum_money, safe_divide, sum_if
from tallyloom.functions.periods import end_of_month, last_closed_month, month_ends
from tallyloom.operators.joins import lookup
from tallyloom.operators.series import calendar_window, fill_missing_months
from tallyloom.receivables.settlement import ACCOUNT_KEYS, get_entries_as_of
from tallyloom.sales.picklists import CLOSED_WON

# Entry types for billings, cash movements and write-offs.
BILLING_TYPES = ("Invoice", "Credit Note")
RECEIPT = "Receipt"
CASH_TYPES = (RECEIPT, "Returned Payment", "Refund")
WRITE_OFF = "Write-off"

# Number of trailing months of billings used to calculate days sales outstanding (DSO).
DSO_WINDOW_MONTHS = 3


def build_roll_forward(
    receivable_entries: DataFrame, as_of: date, first_month: date
) -> DataFrame:
    """Roll each entity's balance forward by closed month, including months with no activity."""
    # Undated entries and those before the first DSO window are grouped into one baseline month.
    baseline_month = end_of_month(first_month, -DSO_WINDOW_MONTHS)
    last_month = last_closed_month(as_of)
    entry_type = F.col("entry_type")
    amount = F.col("amount")
    monthly = (
        get_entries_as_of(receivable_entries, last_month)
        .groupBy(
            "entity",
            F.greatest(F.last_day("entry_date"), F.lit(baseline_month)).alias(
                "month_end"
            ),
        )
        .agg(
            sum_money(amount).alias("change"),
            sum_money(amount, entry_type.isin(*BILLING_TYPES)).alias("billed"),
            sum_money(-amount, entry_type.isin(*CASH_TYPES)).alias("collected"),
        )
    )
    window = calendar_window(["entity"], "month_end")
    closing = (
        F.sum("change")
        .over(window.rangeBetween(Window.unboundedPreceding, 0))
        .cast(MONEY_TYPE)
    )
    adjustments = F.col("change") - F.col("billed") + F.col("collected")
    trailing_sales = F.sum("billed").over(window.rangeBetween(1 - DSO_WINDOW_MONTHS, 0))
    window_days = F.datediff(
        "month_end", F.last_day(F.add_months("month_end", -DSO_WINDOW_MONTHS))
    )
    return (
        fill_missing_months(
            monthly, ["entity"], "month_end", month_ends(baseline_month, last_month)
        )
        .select(
            "entity",
            "month_end",
            (closing - F.col("change")).cast(MONEY_TYPE).alias("opening_balance"),
            "billed",
            "collected",
            adjustments.cast(MONEY_TYPE).alias("adjustments"),
            closing.alias("closing_balance"),
            F.when(
                trailing_sales > 0, safe_divide(closing * window_days, trailing_sales)
            ).alias("days_sales_outstanding"),
        )
        .filter(F.col("month_end") >= end_of_month(first_month))
    )


def build_bookings_to_cash(
    opportunities: DataFrame, entries: DataFrame, matches: DataFrame, as_of: date
) -> DataFrame:
    """Return booked, billed, collected and open amounts for each won or billed deal."""
    credits = entries.filter(F.col("amount") < 0).select(
        F.col("entry_id").alias("credit_id"),
        (F.col("entry_type") == RECEIPT).alias("is_cash"),
    )
    settled = (
        lookup(matches.filter(F.isnotnull("bill_id")), credits, "credit_id")
        .groupBy(F.col("bill_id").alias("entry_id"))
        .agg(
            sum_money("applied_amount").alias("settled"),
            sum_money("applied_amount", F.col("is_cash")).alias("collected"),
        )
    )
    amount = F.col("amount")
    billings = (
        entries.filter(
            F.col("entry_type").isin(*BILLING_TYPES) & F.isnotnull("opportunity_id")
        )
        .join(settled, "entry_id", "left")
        .groupBy("opportunity_id")
        .agg(
            sum_money(amount).alias("billed"),
            sum_money("collected").alias("collected"),
            sum_money(amount - F.zeroifnull("settled"), amount > 0).alias("open"),
        )
    )
    is_won = F.col("stage").eqNullSafe(CLOSED_WON) & (F.col("close_date") <= as_of)
    deals = opportunities.select(
        "opportunity_id",
        "account_id",
        is_won.alias("won"),
        F.when(is_won, F.col("total_amount")).alias("booked"),
    )

    def to_amount_column(name: str) -> Column:
        return F.zeroifnull(name).cast(MONEY_TYPE).alias(f"{name}_amount")

    unbilled = F.col("unbilled")
    status = (
        F.when(F.isnull("won"), "unknown_deal")
        .when(~F.col("won"), "not_won")
        .when(unbilled == 0, "matched")
        .when(F.isnull("billed"), "never_billed")
        .when(unbilled > 0, "underbilled")
        .otherwise("overbilled")
    )
    return (
        deals.join(billings, "opportunity_id", "full")
        .filter(F.col("won") | F.isnotnull("billed"))
        .withColumn("unbilled", F.zeroifnull("booked") - F.zeroifnull("billed"))
        .select(
            "opportunity_id",
            "account_id",
            status.alias("status"),
            *map(
                to_amount_column, ("booked", "billed", "unbilled", "collected", "open")
            ),
        )
    )


def build_open_item_aging(
    entries: DataFrame, matches: DataFrame, as_of: date
) -> DataFrame:
    """Summarize open bills by aging bucket, plus unapplied credits, per customer and entity."""
    applications = matches.filter(F.isnotnull("bill_id")).select(
        F.explode(F.array("credit_id", "bill_id")).alias("entry_id"), "applied_amount"
    )
    settled = applications.groupBy("entry_id").agg(
        F.sum("applied_amount").alias("settled")
    )
    open_amount = F.abs("amount") - F.zeroifnull("settled")
    is_bill = F.col("amount") > 0

    bucket = F.when(~is_bill, "unapplied_credit").when(F.isnull("day"), "undated")
    for name, min_days_overdue in OVERDUE_BANDS.items():
        bucket = bucket.when(F.datediff(F.lit(as_of), "day") >= min_days_overdue, name)
    bucket = bucket.otherwise("not_due")
    bucket_names = ("not_due", *reversed(OVERDUE_BANDS), "undated", "unapplied_credit")
    return (
        entries.join(settled, "entry_id", "left")
        .filter(open_amount > 0)
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.count_if(is_bill).alias("open_bills"),
            sum_money(open_amount, is_bill).alias("open_amount"),
            *(
                sum_money(open_amount, bucket == name).alias(name)
                for name in bucket_names
            ),
        )
    )


def summarize_payment_behavior(entries: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize settled, paid and written-off amounts and days late per customer and entity.

    Only receipts count as payments. `mean_days_late` is weighted by amount and is negative for
    early payers; it excludes matches where the receipt or the bill has no date.
    """
    credits = entries.filter(F.col("amount") < 0)
    credit_types = credits.select(F.col("entry_id").alias("credit_id"), "entry_type")
    amount = F.col("applied_amount")
    days_late = F.col("days_late")
    entry_type = F.col("entry_type")
    is_cash = entry_type == RECEIPT
    mean_days_late = safe_divide(
        sum_if(is_cash, amount * days_late),
        sum_if(is_cash & days_late.isNotNull(), amount),
    )
    return (
        lookup(matches.filter(F.isnotnull("bill_id")), credit_types, "credit_id")
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            sum_money(amount).alias("settled_amount"),
            sum_money(amount, is_cash).alias("paid_amount"),
            sum_money(amount, is_cash & (days_late > 0)).alias("paid_late_amount"),
            sum_money(amount, entry_type == WRITE_OFF).alias("written_off_amount"),
            mean_days_late.alias("mean_days_late"),
            F.max(F.when(is_cash, days_late)).alias("most_days_late"),
        )
    )
