"""Customer accounts across the CRM, the planning sheets, the ledger and the services system."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.finance.classification import REVENUE
from tallyloom.functions.measures import sum_if
from tallyloom.functions.periods import last_closed_month
from tallyloom.functions.text import normalize_join_key
from tallyloom.operators.joins import lookup
from tallyloom.sales.cases import latest_cancellations
from tallyloom.sales.lines import filter_non_test_deals
from tallyloom.sales.picklists import CLOSED_WON
from tallyloom.scorecard.recurring import ACTUAL_SHEET, ENDING_ARR
from tallyloom.services.columns import NO_DATA


def build_customer_overview(
    opportunities: DataFrame,
    account_cases: DataFrame,
    plan_figures: DataFrame,
    party_postings: DataFrame,
    project_effort: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per non-test account with metrics from every source system.

    The ledger and the services system have no CRM IDs and are joined by name, so accounts that
    share a name each show the full amount. Each source is aggregated to one row per join key
    before joining to prevent fan-out.
    """
    accounts = (
        filter_non_test_deals(opportunities)
        .filter(F.isnotnull("account_id"))
        .groupBy("account_id")
        .agg(
            F.min("account_name").alias("account_name"),
            sum_if(F.col("stage") == CLOSED_WON, "total_amount").alias("won_amount"),
        )
    )
    month_end = last_closed_month(as_of)
    ending_arr = (
        plan_figures.filter(
            (F.col("sheet") == ACTUAL_SHEET) & (F.col("arr_type") == ENDING_ARR)
        )
        .filter(F.col("period_date").between(month_end.replace(day=1), month_end))
        .groupBy("account_id")
        .agg(F.sum("amount").alias("ending_arr"))
    )
    cancellations = latest_cancellations(account_cases).select(
        "account_id", "contract_end_date"
    )
    ledger_revenue = (
        party_postings.filter(F.col("account_group") == REVENUE)
        .groupBy(normalize_join_key("party_name").alias("name_key"))
        .agg(F.sum("signed_amount").alias("ledger_revenue"))
    )
    service_totals = (
        project_effort.filter(F.col("customer_name") != NO_DATA)
        .groupBy(normalize_join_key("customer_name").alias("name_key"))
        .agg(
            F.sum("total_hours").alias("service_hours"),
            F.sum("unbilled_value").alias("unbilled_value"),
        )
    )
    return (
        accounts.join(ending_arr, "account_id", "left")
        .join(cancellations, "account_id", "left")
        .withColumn("name_key", normalize_join_key("account_name"))
        .transform(
            lookup, ledger_revenue.join(service_totals, "name_key", "full"), "name_key"
        )
        .drop("name_key")
    )
