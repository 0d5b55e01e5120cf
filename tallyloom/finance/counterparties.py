"""Ledger reports by customer and vendor."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.finance.classification import classify_closed
from tallyloom.functions.measures import MONEY_TYPE, sum_money
from tallyloom.operators.reshape import union_by_name

# A counterparty starts with a record code: one of these prefixes, five characters and a space.
CUSTOMER_PREFIX = "CUST"
VENDOR_PREFIX = "VEND"
RECORD_CODE_LENGTH = 10

# The account types on which customers are billed.
BILLED_ACCOUNT_TYPES = ("Income", "Other Income")

PAYMENT_TERM_DAYS = 30

# Aging buckets, oldest first, mapped to their minimum number of days past due.
OVERDUE_BANDS = {
    "overdue_over_90": 91,
    "overdue_61_90": 61,
    "overdue_31_60": 31,
    "overdue_1_30": 1,
}


def extract_party_name(counterparty: Column) -> Column:
    """Strip the leading record code from a counterparty; values without one are unchanged."""
    has_record_code = counterparty.startswith(
        CUSTOMER_PREFIX
    ) | counterparty.startswith(VENDOR_PREFIX)
    name = F.substr(counterparty, F.lit(RECORD_CODE_LENGTH + 1))
    return F.when(has_record_code, name).otherwise(counterparty)


def get_party_postings(
    ledger_lines: DataFrame, account_map: DataFrame, as_of: date
) -> DataFrame:
    """Return the classified lines for closed months with a `party_name` column."""
    closed_postings = classify_closed(ledger_lines, account_map, as_of)
    return closed_postings.withColumn(
        "party_name", extract_party_name(F.col("counterparty"))
    )


def aggregate_monthly_by_party(
    ledger_lines: DataFrame, account_map: DataFrame, as_of: date
) -> DataFrame:
    """Sum signed monthly amounts per party name, combining record codes that share a name."""
    return (
        get_party_postings(ledger_lines, account_map, as_of)
        .groupBy("party_name", "account_group", "post_month")
        .agg(F.count("*").alias("lines"), F.sum("signed_amount").alias("amount"))
    )


def compute_receivables_aging(
    ledger_lines: DataFrame,
    as_of: date,
    term_days: int = PAYMENT_TERM_DAYS,
    receipts: DataFrame | None = None,
) -> DataFrame:
    """Compute the open balance per entity and customer on `as_of`, split into aging buckets.

    A positive income posting to a customer is an invoice, due `term_days` after its date;
    re-exported lines are deduplicated. Negative postings are credit notes. Credit notes and
    `receipts` (`subsidiary`, `counterparty`, `post_date`, `amount` received) are applied to the
    oldest invoices first and `undated` invoices last; any remainder is `unapplied_credit`. The
    income statement export has no cash transactions, so without `receipts` the balances are an
    upper bound. Fully settled accounts are excluded.
    """
    columns = ["subsidiary", "counterparty", "post_date", "amount"]
    billing_lines = ledger_lines.filter(
        F.col("counterparty").startswith(CUSTOMER_PREFIX)
        & F.col("account_type").isin(*BILLED_ACCOUNT_TYPES)
    )
    transactions = billing_lines.select("line_id", *columns).distinct()
    if receipts is not None:
        transactions = union_by_name(
            [transactions, receipts.withColumn("amount", -F.col("amount"))]
        )

    amount = F.col("amount")
    days_overdue = F.datediff(F.lit(as_of), "post_date") - term_days
    customer_totals = (
        transactions.filter(F.isnull("post_date") | (F.col("post_date") <= as_of))
        .groupBy(F.col("subsidiary").alias("entity"), "counterparty")
        .agg(
            sum_money(amount, amount > 0).alias("billed"),
            sum_money(amount, (amount > 0) & F.isnotnull("post_date")).alias("dated"),
            sum_money(-amount, amount < 0).alias("credited"),
            *(
                sum_money(amount, (amount > 0) & (days_overdue >= min_days)).alias(
                    bucket
                )
                for bucket, min_days in OVERDUE_BANDS.items()
            ),
        )
    )

    # FIFO settlement needs no sort: the open amount in a bucket and all older ones equals the
    # amount by which their invoices exceed total credits.
    def subtract_or_zero(left_col: str, right_col: str) -> Column:
        return F.greatest(F.col(left_col) - F.col(right_col), F.lit(0))

    cumulative_open = {
        bucket: subtract_or_zero(bucket, "credited") for bucket in OVERDUE_BANDS
    }
    cumulative_open["not_due"] = subtract_or_zero("dated", "credited")
    previous_totals = [F.lit(0), *cumulative_open.values()]
    bucket_amounts = [
        (total - previous_total).cast(MONEY_TYPE).alias(bucket)
        for (bucket, total), previous_total in zip(
            cumulative_open.items(), previous_totals
        )
    ]
    return customer_totals.filter(F.col("billed") != F.col("credited")).select(
        "entity",
        "counterparty",
        extract_party_name(F.col("counterparty")).alias("customer_name"),
        subtract_or_zero("billed", "credited").cast(MONEY_TYPE).alias("open_amount"),
        *reversed(bucket_amounts),
        (subtract_or_zero("billed", "credited") - cumulative_open["not_due"])
        .cast(MONEY_TYPE)
        .alias("undated"),
        subtract_or_zero("credited", "billed")
        .cast(MONEY_TYPE)
        .alias("unapplied_credit"),
    )
