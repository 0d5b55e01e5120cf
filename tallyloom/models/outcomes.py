"""Classifier specs and labeled dataset builders for the three predicted outcomes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.models.classifier import ClassifierSpec, signed_log
from tallyloom.operators.dedup import deduplicate_by_order
from tallyloom.sales.cases import latest_cancellations
from tallyloom.sales.lines import filter_non_test_deals
from tallyloom.sales.picklists import CLOSED_LOST, CLOSED_WON
from tallyloom.services.records import filter_projects

COMPLETED_STATE = "/State/Completed"

DEAL_WIN = ClassifierSpec(
    name="opportunity_win_model",
    key="opportunity_id",
    label="won",
    probability="win_probability",
    categories=(
        "record_type_name",
        "order_type",
        "lead_source",
        "sales_region",
        "deal_grade",
    ),
    numbers=lambda: {
        "score": signed_log(F.col("opportunity_score") / 100),
        "health": signed_log(F.col("account_health_score") / 100),
        "term": signed_log("subscription_term"),
        "amount": signed_log("total_amount"),
    },
)

ACCOUNT_CANCELLATION = ClassifierSpec(
    name="account_cancellation_model",
    key="account_id",
    label="cancelled",
    probability="cancel_probability",
    categories=(
        "account_license_type",
        "account_customer_type",
        "account_contract_category",
    ),
    numbers=lambda: {
        "health": signed_log(F.col("account_health_score") / 100),
        "products": signed_log(F.col("account_licensed_products") / 2),
        "beds": signed_log("account_beds"),
        "arr": signed_log("account_total_arr"),
    },
)

PROJECT_OVERRUN = ClassifierSpec(
    name="project_overrun_model",
    key="project_id",
    label="overrun",
    probability="overrun_probability",
    categories=("project_type_id", "project_size_id", "conversion_type_id"),
    numbers=lambda: {
        "sold_hours": signed_log("service_hours"),
        "rate": signed_log("hourly_rate_value"),
        "planned_days": signed_log(F.datediff("due_at", "start_at")),
    },
)


def build_deal_examples(opportunities: DataFrame, holdout_start: date) -> DataFrame:
    """Build examples from non-test deals, training on those closed before `holdout_start`."""
    stage = F.col("stage")
    won = F.when(stage.isin(CLOSED_WON, CLOSED_LOST), stage == CLOSED_WON)
    deals = filter_non_test_deals(opportunities).withColumn("won", won)
    return _split_by_time(deals, "won", "close_date", holdout_start)


def build_account_examples(
    opportunities: DataFrame, account_cases: DataFrame
) -> DataFrame:
    """Build one example per account, taking attributes from its deal with the highest id.

    A quarter of the accounts are held out by id hash, so the split is stable across runs.
    """
    attributes = opportunities.filter(F.isnotnull("account_id")).select(
        "account_id",
        "opportunity_id",
        *ACCOUNT_CANCELLATION.categories,
        "account_health_score",
        "account_licensed_products",
        "account_beds",
        "account_total_arr",
    )
    split = F.when(F.substring(F.md5("account_id"), 1, 1) < "4", "test").otherwise(
        "train"
    )
    return (
        deduplicate_by_order(attributes, ["account_id"], ["opportunity_id"])
        .join(latest_cancellations(account_cases), "account_id", "left")
        .withColumns({"cancelled": F.isnotnull("case_number"), "split": split})
    )


def build_project_examples(
    work_items: DataFrame, project_effort: DataFrame, holdout_start: date
) -> DataFrame:
    """Build examples from projects with sold and logged hours.

    Completed projects that started before `holdout_start` form the training set.
    """
    logged = project_effort.select("project_id", "total_hours").filter(
        F.isnotnull("total_hours")
    )
    is_overrun = F.col("total_hours") > F.col("service_hours")
    projects = (
        filter_projects(work_items)
        .filter(F.col("service_hours") > 0)
        .join(logged, "project_id")
        .withColumn("overrun", F.when(F.col("state_id") == COMPLETED_STATE, is_overrun))
    )
    return _split_by_time(projects, "overrun", "start_at", holdout_start)


def _split_by_time(
    df: DataFrame, label_col: str, time_col: str, holdout_start: date
) -> DataFrame:
    split = F.when(F.isnull(label_col), "open").when(
        F.to_date(time_col) < holdout_start, "train"
    )
    return df.withColumn("split", split.otherwise("test"))
