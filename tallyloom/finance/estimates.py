"""Approximate ledger statistics using mergeable sketches with bounded memory per group."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.finance.classification import REVENUE, classify, classify_closed
from tallyloom.functions.measures import build_distinct_sketch
from tallyloom.operators.series import calendar_window

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.1%.
SKETCH_SIZE = 4096


def estimate_posting_quantiles(
    ledger_lines: DataFrame, account_map: DataFrame
) -> DataFrame:
    """Estimate quantiles of the absolute posting amount per fiscal year and account.

    The sketch stores integer cents, so each quantile exactly matches an amount in the data.
    """
    cents = (F.abs("signed_amount") * 100).cast("bigint")

    def get_quantile(rank: float) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
            "decimal(18,0)"
        )
        return (quantile_cents / 100).cast("decimal(18,2)")

    return (
        classify(ledger_lines.filter(F.isnotnull("amount")), account_map)
        .groupBy("fiscal_year", "account_group", "account_number")
        .agg(
            F.count("*").alias("lines"),
            F.kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"),
        )
        .withColumns({name: get_quantile(rank) for name, rank in QUANTILES.items()})
        .drop("sketch")
    )


def estimate_active_customers(
    ledger_lines: DataFrame, account_map: DataFrame, as_of: date
) -> DataFrame:
    """Estimate distinct paying customers per entity for each month and its trailing 12 months.

    The trailing count merges the monthly sketches, so the ledger is scanned only once.
    """
    sketches = (
        classify_closed(ledger_lines, account_map, as_of)
        .filter((F.col("account_group") == REVENUE) & (F.col("counterparty") != ""))
        .groupBy("entity", "post_month")
        .agg(build_distinct_sketch("counterparty").alias("sketch"))
    )
    trailing_year_window = calendar_window(["entity"], "post_month").rangeBetween(
        -11, 0
    )
    merged_sketch = F.hll_union_agg("sketch").over(trailing_year_window)
    return sketches.select(
        "entity",
        "post_month",
        F.hll_sketch_estimate("sketch").alias("month_customers"),
        F.hll_sketch_estimate(merged_sketch).alias("trailing_12_customers"),
    )
