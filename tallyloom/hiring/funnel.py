"""Hiring funnel metrics and the department-level people scorecard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.measures import safe_divide
from tallyloom.hiring.applications import applications_to_real_jobs
from tallyloom.hiring.postings import open_positions
from tallyloom.operators.series import snap_to_zero, z_score

# Scorecard metrics and their direction: 1 if higher is better, -1 if lower is better.
PEOPLE_METRICS = {
    "applications": 1,
    "offer_rate": 1,
    "acceptance_rate": 1,
    "mean_days_to_accept": -1,
    "mean_age_days": -1,
}


def build_hiring_funnel(
    applications: DataFrame, job_postings: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Aggregate applications, offers and acceptances by `keys`, counting each application once."""
    is_accepted = F.col("offer.status") == "accepted"
    days_to_resolve = F.datediff(
        F.to_date("offer.resolved_at"), F.to_date("applied_at")
    )
    counts = {
        "applications": F.count("*"),
        "candidates": F.count_distinct("candidate_id"),
        "offered": F.count("offer"),
        "accepted": F.count_if(is_accepted),
        "rejected": F.count_if(F.col("application_status") == "rejected"),
    }
    return (
        applications_to_real_jobs(applications, job_postings)
        .groupBy(*keys)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            safe_divide(counts["offered"], counts["applications"]).alias("offer_rate"),
            safe_divide(counts["accepted"], counts["offered"]).alias("acceptance_rate"),
            F.avg(F.when(is_accepted, days_to_resolve)).alias("mean_days_to_accept"),
        )
    )


def build_people_scorecard(
    applications: DataFrame, job_postings: DataFrame, as_of: date, first_month: date
) -> DataFrame:
    """Compute `PEOPLE_METRICS`, z-scores and a composite score per department and closed month.

    Funnel metrics are cohorted by application month; `mean_age_days` is the mean age of the
    positions open at month end. Each z-score is relative to the department's own history, so
    departments of different sizes are comparable, and is signed so that higher is better.
    The composite is the mean of the non-null scores.
    """
    join_keys = ["department", "month_end"]
    cohorts = build_hiring_funnel(
        applications,
        job_postings,
        ["department", F.last_day("applied_at").alias("month_end")],
    )
    department_window = Window.partitionBy("department")
    scores = {
        f"{metric}_score": snap_to_zero(direction * z_score(metric, department_window))
        for metric, direction in PEOPLE_METRICS.items()
    }
    score_sum = sum(F.zeroifnull(score) for score in scores)
    return (
        open_positions(job_postings, as_of, first_month)
        .join(cohorts, join_keys, "left")
        .select(*join_keys, "still_open", *PEOPLE_METRICS)
        .fillna({"applications": 0})
        .withColumns(scores)
        .withColumn("scored_metrics", F.array_size(F.array_compact(F.array(*scores))))
        .withColumn(
            "composite_score", snap_to_zero(safe_divide(score_sum, "scored_metrics"))
        )
    )
