"""Actuals and targets from the planning sheets, in the long format used by the scorecard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.periods import month_start
from tallyloom.scorecard.recurring import (
    ACTUAL_SHEET,
    TARGET_SHEET,
    compute_arr_metrics,
)

# Manually entered metrics in the scorecard's "AI" group.
AI_METRICS = ("AI Enablement", "AI Enabled Users", "AI Callouts", "AI Adoption")

RECURRING = "Annual Recurring Revenue"
UNGROUPED = "TBD"

_ENTERED_ACTUALS = ["operational_actual"]
_ENTERED_TARGETS = ["monthly_target", "quarterly_target"]


def sheet_actuals(plan_figures: DataFrame) -> DataFrame:
    """Return ARR actuals and all manually entered actuals, each with its scorecard group."""
    metrics = _build_metrics(plan_figures, [ACTUAL_SHEET], _ENTERED_ACTUALS)
    return metrics.drop("is_actual", "target_value")


def sheet_targets(plan_figures: DataFrame) -> DataFrame:
    """Return ARR targets and all manually entered targets.

    A quarterly target belongs to the quarter's last month and is not allocated across months.
    """
    metrics = _build_metrics(plan_figures, [TARGET_SHEET], _ENTERED_TARGETS)
    return metrics.drop("is_actual", "actual_value")


def build_sheet_metrics(plan_figures: DataFrame) -> DataFrame:
    """Build `sheet_actuals` and `sheet_targets` from shared scans, flagged by `is_actual`."""
    return _build_metrics(
        plan_figures, [ACTUAL_SHEET, TARGET_SHEET], _ENTERED_ACTUALS + _ENTERED_TARGETS
    )


def _build_metrics(
    plan_figures: DataFrame, arr_sheets: list[str], manual_sheets: list[str]
) -> DataFrame:
    is_actual = F.col("sheet").isin(ACTUAL_SHEET, *_ENTERED_ACTUALS)
    metric = F.col("metric")
    metric_group = (
        F.when(~is_actual, UNGROUPED)
        .when((metric == "Migrations") | metric.contains("Milestones"), "Bookings")
        .when(F.lower(metric).contains("nps"), "Satisfaction & Engagement")
        .when(metric.isin(*AI_METRICS), "AI")
        .otherwise(UNGROUPED)
    )

    def build_output_columns(
        group: Column, source: str, month: Column, value: Column
    ) -> list[Column]:
        return [
            group.alias("metric_group"),
            F.lit(source).alias("data_source"),
            month.alias("plan_month"),
            metric,
            F.when(is_actual, value).alias("actual_value"),
            F.when(~is_actual, value).alias("target_value"),
            is_actual.alias("is_actual"),
        ]

    arr_metrics = compute_arr_metrics(plan_figures, *arr_sheets).select(
        build_output_columns(
            F.lit(RECURRING), "Planning", F.col("plan_month"), F.col("metric_value")
        )
    )
    manual_metrics = plan_figures.filter(F.col("sheet").isin(manual_sheets)).select(
        build_output_columns(
            metric_group,
            "Workboard",
            month_start("period_date"),
            F.col("amount").cast("double"),
        )
    )
    return arr_metrics.unionByName(manual_metrics)
