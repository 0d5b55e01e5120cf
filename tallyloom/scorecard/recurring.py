"""Annual recurring revenue (ARR): balances, movements and retention.

The sheets have one row per contract, month and type. Each function aggregates to monthly grain
first, so its window partitions contain one row per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.measures import MONEY_TYPE, sum_money, safe_divide, sum_if
from tallyloom.functions.periods import month_number, month_start
from tallyloom.operators.reshape import unpivot_metrics
from tallyloom.operators.series import collect_month_map, calendar_window, lag_months

ACTUAL_SHEET = "arr_actual"
TARGET_SHEET = "arr_target"

# The values of arr_type with a fixed meaning. Any other type is an expansion.
BEGINNING_ARR = "Beginning ARR"
ENDING_ARR = "Ending ARR"
NEW_LOGO = "New Logo"
CHURN_TYPES = ("Downsell", "Lost")

# The product that is reported separately, and the core product on which retention is measured.
OFF_CAMPUS_GROUP = "Off Campus"
CORE_GROUP = "Housing"
CORE_TYPE = "Software"


def compute_arr_metrics(plan_figures: DataFrame, *sheets: str) -> DataFrame:
    """Compute the nine ARR metrics per sheet, one row per month and metric that has source rows."""
    product_group = F.col("product_group")
    is_ending = F.col("arr_type") == ENDING_ARR
    is_core = (product_group == CORE_GROUP) & (F.col("product_type") == CORE_TYPE)
    balance_filters = {
        "ARR": is_ending,
        "On-Campus ARR": is_ending & (product_group != OFF_CAMPUS_GROUP),
        "Off-Campus ARR": is_ending & (product_group == OFF_CAMPUS_GROUP),
        "Software ARR": is_ending & is_core,
    }
    movement_filters = {
        "T12 Upsell/Churn": is_core & _is_upsell_or_churn(),
        "T12 Churn": is_core & _is_churn(),
    }
    metric_filters = balance_filters | movement_filters
    monthly = (
        _filter_dated_rows(plan_figures, *sheets)
        .groupBy("sheet", "plan_month")
        .agg(
            *(
                sum_if(condition, "amount").alias(metric)
                for metric, condition in metric_filters.items()
            ),
            *(
                (F.count_if(condition) > 0).alias(f"has {metric}")
                for metric, condition in metric_filters.items()
            ),
        )
    )

    def sum_trailing_12m(metric: str) -> Column:
        """Sum the latest twelve months that have the movement, skipping months without it."""
        movement_window = Window.partitionBy("sheet", f"has {metric}").orderBy(
            "plan_month"
        )
        return F.sum(metric).over(movement_window.rowsBetween(-11, 0))

    month_window = calendar_window(["sheet"], "plan_month")
    has_prior_year_arr = lag_months("has Software ARR", month_window, 12)
    windowed = monthly.withColumns(
        {
            "base": lag_months("Software ARR", month_window, 12),
            "has base": F.col("has Software ARR") & has_prior_year_arr,
        }
    ).withColumns({metric: sum_trailing_12m(metric) for metric in movement_filters})

    prior_year_arr = F.col("base")
    retention_exprs = {
        "Prior Year Software ARR": prior_year_arr,
        "NRR": safe_divide(prior_year_arr + F.col("T12 Upsell/Churn"), prior_year_arr),
        "GRR": safe_divide(prior_year_arr + F.col("T12 Churn"), prior_year_arr),
    }
    metric_exprs = {
        metric: F.col(metric) for metric in metric_filters
    } | retention_exprs
    presence_flags = {metric: F.col(f"has {metric}") for metric in metric_filters}
    return unpivot_metrics(
        windowed,
        ["sheet", "plan_month"],
        {metric: expr.cast("double") for metric, expr in metric_exprs.items()},
        "metric",
        "metric_value",
        only_if=presence_flags | dict.fromkeys(retention_exprs, F.col("has base")),
    )


def build_arr_bridge(plan_figures: DataFrame) -> DataFrame:
    """Build the actual ARR bridge from beginning to ending balance per product and month.

    `unexplained` is the change that no movement accounts for. `carry_gap` is the beginning balance
    minus the prior month's ending balance. Both are 0 in a consistent sheet.
    """
    arr_type = F.col("arr_type")
    product_keys = ["product_group", "product_type"]
    component_filters = {
        "beginning_arr": arr_type == BEGINNING_ARR,
        "new_logo": arr_type == NEW_LOGO,
        "expansion": _is_upsell_or_churn() & ~_is_churn(),
        "churn": _is_churn(),
        "ending_arr": arr_type == ENDING_ARR,
    }
    signed_amount = F.when(arr_type == ENDING_ARR, F.col("amount")).otherwise(
        -F.col("amount")
    )
    monthly = (
        _filter_dated_rows(plan_figures, ACTUAL_SHEET)
        .groupBy(*product_keys, "plan_month")
        .agg(
            *(
                sum_money("amount", condition).alias(name)
                for name, condition in component_filters.items()
            ),
            sum_money(signed_amount).alias("unexplained"),
        )
    )
    prior_ending_arr = lag_months(
        "ending_arr", calendar_window(product_keys, "plan_month"), 1
    )
    return monthly.withColumn(
        "carry_gap", (F.col("beginning_arr") - prior_ending_arr).cast(MONEY_TYPE)
    )


def compute_account_retention(plan_figures: DataFrame) -> DataFrame:
    """Compute net and gross retention per account, twelve calendar months after each balance.

    Churned accounts are included even if the sheet has no row for them in the later month.
    """
    actuals = _filter_dated_rows(plan_figures, ACTUAL_SHEET).filter(
        F.isnotnull("account_id")
    )
    is_ending = F.col("arr_type") == ENDING_ARR
    # Emit each ending balance twice: for its own month, and as the baseline twelve months later.
    exploded_base_flag = F.explode(
        F.when(is_ending, F.lit([False, True])).otherwise(F.lit([False]))
    )
    is_base = F.col("is_base")
    report_month = F.when(is_base, F.add_months("plan_month", 12)).otherwise(
        F.col("plan_month")
    )
    monthly = (
        actuals.withColumn("is_base", exploded_base_flag)
        .groupBy("account_id", report_month.alias("plan_month"))
        .agg(
            F.bool_or(is_base).alias("has_base"),
            sum_money("amount", is_base).alias("prior_year_arr"),
            sum_money("amount", is_ending & ~is_base).alias("ending_arr"),
            sum_money("amount", _is_churn()).alias("churn_12m"),
            sum_money("amount", _is_upsell_or_churn()).alias("upsell_churn_12m"),
        )
    )
    window_12m = calendar_window(["account_id"], "plan_month").rangeBetween(-11, 0)
    trailing_sums = {
        name: F.sum(name).over(window_12m).cast(MONEY_TYPE)
        for name in ("churn_12m", "upsell_churn_12m")
    }
    latest_month = actuals.agg(F.max("plan_month")).scalar()
    prior_year_arr = F.col("prior_year_arr")
    return (
        monthly.withColumns(trailing_sums)
        .filter(F.col("has_base") & (F.col("plan_month") <= latest_month))
        .drop("has_base")
        .withColumn(
            "nrr",
            safe_divide(prior_year_arr + F.col("upsell_churn_12m"), prior_year_arr),
        )
        .withColumn(
            "grr", safe_divide(prior_year_arr + F.col("churn_12m"), prior_year_arr)
        )
    )


def compute_cohort_retention(plan_figures: DataFrame) -> DataFrame:
    """Compute retained accounts and ARR per cohort and month, up to the sheet's last balance.

    An account's cohort is its first month with a positive ending balance, and it is active in
    every month in which it has one. The earliest cohort also includes all older customers.
    """
    actuals = _filter_dated_rows(plan_figures, ACTUAL_SHEET)
    ending_balances = actuals.filter(
        (F.col("arr_type") == ENDING_ARR) & F.isnotnull("account_id")
    )
    is_active = F.col("balance") > 0
    first_active_month = F.min(F.when(is_active, F.col("plan_month")))
    cohorts = (
        ending_balances.groupBy("account_id", "plan_month")
        .agg(F.sum("amount").alias("balance"))
        .withColumn(
            "cohort_month", first_active_month.over(Window.partitionBy("account_id"))
        )
        .filter(F.col("plan_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "plan_month")
        .agg(F.count_if(is_active).alias("accounts"), sum_money("balance").alias("arr"))
        .groupBy("cohort_month")
        .agg(
            collect_month_map("plan_month", F.struct("accounts", "arr")).alias("months")
        )
        .withColumn("last_month", ending_balances.agg(F.max("plan_month")).scalar())
    )
    month_sequence = F.sequence(
        "cohort_month", "last_month", F.expr("INTERVAL 1 MONTH")
    )
    initial, current = (
        F.try_element_at("months", month) for month in ("cohort_month", "plan_month")
    )
    accounts = F.zeroifnull(current["accounts"])
    arr = F.zeroifnull(current["arr"]).cast(MONEY_TYPE)
    return cohorts.withColumn("plan_month", F.explode(month_sequence)).select(
        "cohort_month",
        "plan_month",
        (month_number("plan_month") - month_number("cohort_month")).alias(
            "months_since"
        ),
        initial["accounts"].alias("cohort_accounts"),
        initial["arr"].alias("cohort_arr"),
        accounts.alias("accounts"),
        arr.alias("ending_arr"),
        safe_divide(accounts, initial["accounts"]).alias("account_retention"),
        safe_divide(arr, initial["arr"]).alias("net_retention"),
    )


def _filter_dated_rows(plan_figures: DataFrame, *sheets: str) -> DataFrame:
    is_valid = (
        F.col("sheet").isin(*sheets)
        & F.isnotnull("period_date")
        & F.isnotnull("arr_type")
    )
    return plan_figures.filter(is_valid).withColumn(
        "plan_month", month_start("period_date")
    )


def _is_churn() -> Column:
    return F.col("arr_type").isin(*CHURN_TYPES)


def _is_upsell_or_churn() -> Column:
    return ~F.col("arr_type").isin(BEGINNING_ARR, ENDING_ARR, NEW_LOGO)
