"""Build the functional income statement and its summary views.

Each statement scans the ledger once and aggregates it by month before any other shuffle. Downstream
data size is bounded by the chart of accounts times the number of months, not by posting volume.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.finance.classification import (
    ACCOUNT_KEY,
    ATTRIBUTES,
    COST_OF_SALES,
    OPERATING_EXPENSES,
    REVENUE,
    classify,
    classify_closed,
    ledger_totals,
)
from tallyloom.functions.measures import MONEY_TYPE, sum_money, safe_divide
from tallyloom.functions.periods import (
    fiscal_first_month,
    fiscal_last_month,
    fiscal_year,
    last_closed_month,
    month_ends,
)
from tallyloom.operators.reshape import move_columns_to_end
from tallyloom.operators.series import fill_missing_months, window_mean

# Attributes that distinguish rows within the same account and month.
_DETAIL_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in ACCOUNT_KEY)

# The dense statement reports amounts only for rows where all of these are non-null.
REQUIRED_ATTRIBUTES = ("entity", "account_name", "account_number")

# Target number of monthly totals per task for gap filling and computing comparatives.
TOTALS_PER_TASK = 150_000


def build_actuals_statement(
    ledger_lines: DataFrame, account_map: DataFrame, as_of: date
) -> DataFrame:
    """Build the statement for closed months that have postings.

    Postings clamped to their fiscal year stay in separate rows, distinguished by `raw_month`.
    """
    totals = ledger_totals(ledger_lines, as_of)
    return actuals_from_totals(totals, account_map, row_bound=ledger_lines.count())


def actuals_from_totals(
    totals: DataFrame, account_map: DataFrame, *, row_bound: int | None = None
) -> DataFrame:
    """Build the actuals statement from `ledger_totals`. Pass `row_bound` to skip the row count."""
    periods = ["fiscal_year", "post_month", "raw_month"]
    monthly_df = _aggregate_by_account(totals, account_map, periods, row_bound)
    year = F.col("fiscal_year")
    return monthly_df.select(
        F.concat(F.lit("FY"), year.cast("string")).alias("fiscal_year"),
        *_build_fiscal_bounds(year),
        "post_month",
        "raw_month",
        *ATTRIBUTES,
        "amount",
        *_build_comparatives(
            ACCOUNT_KEY, ["fiscal_year", "raw_month", *_DETAIL_ATTRIBUTES]
        ),
    )


def build_dense_statement(
    ledger_lines: DataFrame,
    account_map: DataFrame,
    as_of: date,
    first_month: date,
    *,
    keep_incomplete: bool = False,
    by_calendar: bool = False,
) -> DataFrame:
    """Build a zero-filled statement with one row per attribute combination and closed month.

    By default, as in the published statement, combinations missing any of `REQUIRED_ATTRIBUTES`
    show only zeros, and comparatives use row offsets within an account, which may have several
    rows per month. Set `keep_incomplete` to retain those amounts, and `by_calendar` to compare
    each combination with its own prior months.
    """
    return dense_from_totals(
        ledger_totals(ledger_lines, as_of),
        account_map,
        as_of,
        first_month,
        keep_incomplete=keep_incomplete,
        by_calendar=by_calendar,
        row_bound=ledger_lines.count(),
    )


def dense_from_totals(
    totals: DataFrame,
    account_map: DataFrame,
    as_of: date,
    first_month: date,
    *,
    keep_incomplete: bool = False,
    by_calendar: bool = False,
    row_bound: int | None = None,
) -> DataFrame:
    """Build the dense statement from `ledger_totals`. Pass `row_bound` to skip the row count."""
    monthly_df = _aggregate_by_account(totals, account_map, ["post_month"], row_bound)
    if not keep_incomplete:
        monthly_df = monthly_df.withColumn(
            "amount", F.when(has_required_attributes(), F.col("amount"))
        )
    filled_df = fill_missing_months(
        monthly_df, ATTRIBUTES, "post_month", list_closed_months(as_of, first_month)
    )
    year = fiscal_year("post_month")
    return filled_df.select(
        year.alias("fiscal_year"),
        *_build_fiscal_bounds(year),
        "post_month",
        *ATTRIBUTES,
        "amount",
        *_build_comparatives(
            ATTRIBUTES if by_calendar else ACCOUNT_KEY, _DETAIL_ATTRIBUTES
        ),
    )


def aggregate_monthly_amounts(
    ledger_lines: DataFrame, account_map: DataFrame, keys: Sequence[str], as_of: date
) -> DataFrame:
    """Sum the signed amounts of lines dated in closed months by `keys` and `post_month`."""
    closed_df = classify_closed(ledger_lines, account_map, as_of)
    return closed_df.groupBy(*keys, "post_month").agg(
        F.sum("signed_amount").alias("amount")
    )


def aggregate_dense_amounts(
    ledger_lines: DataFrame,
    account_map: DataFrame,
    keys: Sequence[str],
    as_of: date,
    first_month: date,
) -> DataFrame:
    """Sum signed amounts by `keys` and closed month, filling missing months with zero."""
    monthly_df = aggregate_monthly_amounts(ledger_lines, account_map, keys, as_of)
    return fill_missing_months(
        monthly_df, keys, "post_month", list_closed_months(as_of, first_month)
    )


def build_account_statement(
    ledger_lines: DataFrame, account_map: DataFrame, as_of: date, first_month: date
) -> DataFrame:
    """Build the dense statement with one row per account and month.

    At this grain, comparatives align with calendar months. Unmapped postings keep their amounts.
    """
    amounts_df = aggregate_dense_amounts(
        ledger_lines, account_map, ACCOUNT_KEY, as_of, first_month
    )
    return amounts_df.select("*", *_build_comparatives(ACCOUNT_KEY))


def build_profit_and_loss(
    ledger_lines: DataFrame, account_map: DataFrame, as_of: date, first_month: date
) -> DataFrame:
    """Build the monthly P&L, from revenue to net result, per entity and consolidated."""
    group = F.col("account_group")
    subtotal_conditions = {
        "revenue": group == REVENUE,
        "cost_of_sales": group == COST_OF_SALES,
        "operating_expenses": group == OPERATING_EXPENSES,
        "gross_profit": group.isin(REVENUE, COST_OF_SALES),
        "operating_result": group.isin(REVENUE, COST_OF_SALES, OPERATING_EXPENSES),
        "net_result": None,
    }
    monthly_df = (
        aggregate_monthly_amounts(
            ledger_lines, account_map, ["entity", "account_group"], as_of
        )
        .groupingSets(
            [["entity", "post_month"], ["post_month"]], "entity", "post_month"
        )
        .agg(
            (F.grouping("entity") == 1).alias("consolidated"),
            *(
                sum_money("amount", condition).alias(name)
                for name, condition in subtotal_conditions.items()
            ),
        )
    )
    entity_keys = ["consolidated", "entity"]
    filled_df = fill_missing_months(
        monthly_df, entity_keys, "post_month", list_closed_months(as_of, first_month)
    )
    ytd_window = Window.partitionBy(*entity_keys, fiscal_year("post_month")).orderBy(
        "post_month"
    )
    return filled_df.select(
        "*",
        safe_divide("gross_profit", "revenue").alias("gross_margin"),
        F.sum("net_result").over(ytd_window).cast(MONEY_TYPE).alias("net_result_ytd"),
    )


def list_closed_months(as_of: date, first_month: date) -> list[date]:
    return month_ends(first_month, last_closed_month(as_of))


def has_required_attributes() -> Column:
    """Check that all `REQUIRED_ATTRIBUTES` of a classified row are non-null."""
    has_entity, has_name, has_number = map(F.isnotnull, REQUIRED_ATTRIBUTES)
    return has_entity & has_name & has_number


def _aggregate_by_account(
    totals: DataFrame,
    account_map: DataFrame,
    periods: Sequence[str],
    row_bound: int | None,
) -> DataFrame:
    """Sum signed amounts by attribute combination and `periods`, partitioned by account.

    Aggregation, gap filling and comparatives reuse this partitioning, so only the totals are
    shuffled. The partition count is based on the row count, because adaptive query execution
    would use the compressed size, which is far smaller than the data once filled and sorted.
    """
    row_count = totals.count() if row_bound is None else row_bound
    parallelism = totals.sparkSession.sparkContext.defaultParallelism
    return (
        move_columns_to_end(classify(totals, account_map, carry=()), "entity")
        .repartition(
            max(parallelism, math.ceil(row_count / TOTALS_PER_TASK)), *ACCOUNT_KEY
        )
        .groupBy(*ATTRIBUTES, *periods)
        .agg(
            F.sum("signed_amount")
            .cast(totals.schema["amount"].dataType)
            .alias("amount")
        )
    )


def _build_fiscal_bounds(year: Column) -> list[Column]:
    return [
        fiscal_first_month(year).alias("fy_start_month"),
        fiscal_last_month(year).alias("fy_end_month"),
    ]


def _build_comparatives(
    keys: Sequence[str], tiebreakers: Sequence[str] = ()
) -> list[Column]:
    """Build lagged amounts and a trailing average over a window partitioned by `keys`.

    Offsets are in rows, so they equal months only if a series has exactly one row per month.
    """
    # Sort by entity last so rows with the same account strings stay adjacent and compress well.
    partition_keys = sorted(keys, key=lambda name: name == "entity")
    window = Window.partitionBy(*partition_keys).orderBy("post_month", *tiebreakers)
    return [
        F.lag("amount", 1).over(window).alias("prior_month_amount"),
        window_mean("amount", window.rowsBetween(-3, -1)).alias("trailing_3_avg"),
        F.lag("amount", 12).over(window).alias("prior_year_amount"),
    ]
