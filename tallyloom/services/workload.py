"""Staff utilization and unbilled work aging reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import safe_divide, sum_or_zero
from tallyloom.functions.periods import month_start
from tallyloom.functions.text import is_true
from tallyloom.operators.series import calendar_window, trailing_average
from tallyloom.services.columns import NO_DATA


def compute_utilization(staged: DataFrame) -> DataFrame:
    """Compute monthly hours, margin, billable utilization and its trailing average per user."""
    user_column = "reported_by_name"
    monthly_totals = (
        staged.filter(F.isnotnull("created_on") & (F.col(user_column) != NO_DATA))
        .groupBy(user_column, month_start("created_on").alias("work_month"))
        .agg(
            F.count_distinct("project_id").alias("projects"),
            sum_or_zero("duration_value").alias("total_hours"),
            sum_or_zero("duration_value", is_true("billable")).alias("billable_hours"),
            sum_or_zero(F.col("price_value") - F.col("cost_value")).alias("margin"),
        )
    )
    utilization = F.when(
        F.col("total_hours") > 0, safe_divide("billable_hours", "total_hours")
    )
    trailing_utilization = trailing_average(
        "utilization", calendar_window([user_column], "work_month")
    )
    return monthly_totals.withColumn("utilization", utilization).withColumn(
        "trailing_3_utilization", trailing_utilization
    )


def build_unbilled_aging(staged: DataFrame, as_of: date) -> DataFrame:
    """Aggregate unbilled hours and value by customer and age band (in days)."""
    age_days = F.datediff(F.lit(as_of), F.to_date("created_on"))
    age_band = (
        F.when(age_days.isNull(), "undated")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("over 90")
    )
    return (
        staged.filter(~is_true("charged"))
        .groupBy("customer_id", age_band.alias("age_band"), "customer_name")
        .agg(
            F.count("*").alias("entries"),
            sum_or_zero("duration_value").alias("unbilled_hours"),
            sum_or_zero("price_value").alias("unbilled_value"),
        )
    )
