"""Jobs that publish plan metrics and score actuals against targets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.defaults import BOOKINGS_START
from tallyloom.plans.datasets import (
    Dataset,
    warn_on_findings,
    apply_sort_order,
    publish,
)
from tallyloom.scorecard import bookings, figures, recurring, scoring
from tallyloom.sources.extracts import read_table, read_tables
from tallyloom.sources.schemas import DEAL_TABLES
from tallyloom.sources.scratch import cached
from tallyloom.sources.tables import Warehouse

_SOURCES = (*DEAL_TABLES, "plan_figures")
_MONTH_DESC_ORDER = ("-plan_month", "metric")


def _build_scorecard(*stored: DataFrame) -> DataFrame:
    return scoring.scorecard(scoring.pair_figures(*stored))


def _find_duplicate_metrics(*stored: DataFrame) -> DataFrame:
    return scoring.repeated_metrics(scoring.pair_figures(*stored))


BOOKINGS_ACTUALS = Dataset(
    "bookings_actuals",
    bookings.bookings_metrics,
    DEAL_TABLES,
    parameters=("bookings_start",),
    order=_MONTH_DESC_ORDER,
)
SHEET_ACTUALS = Dataset(
    "arr_operational_actuals",
    figures.sheet_actuals,
    ("plan_figures",),
    order=(*_MONTH_DESC_ORDER, "actual_value"),
)
TARGETS = Dataset(
    "plan_targets",
    figures.sheet_targets,
    ("plan_figures",),
    order=(*_MONTH_DESC_ORDER, "target_value"),
)
_METRIC_DATASETS = (BOOKINGS_ACTUALS, SHEET_ACTUALS, TARGETS)
SCORECARD = Dataset(
    "plan_scorecard",
    _build_scorecard,
    _METRIC_DATASETS,
    order=_MONTH_DESC_ORDER,
    reports=(
        Dataset("plan_scorecard_repeats", _find_duplicate_metrics, _METRIC_DATASETS),
    ),
)


def bookings_base(
    spark: SparkSession, source_dir: str, *, bookings_start: date = BOOKINGS_START
) -> DataFrame:
    """Return won deals by line, with header totals allocated to be additive at any grain."""
    return bookings.build_booked_lines(
        *read_tables(spark, source_dir, *DEAL_TABLES), bookings_start
    )


def bookings_wide(
    spark: SparkSession, source_dir: str, *, bookings_start: date = BOOKINGS_START
) -> DataFrame:
    """Return the seven monthly bookings metrics in wide format."""
    return bookings.compute_monthly_bookings(
        *read_tables(spark, source_dir, *DEAL_TABLES), bookings_start
    )


def contract_duration_by_opportunity(
    spark: SparkSession, source_dir: str, *, bookings_start: date = BOOKINGS_START
) -> DataFrame:
    """Return the mean listing contract term per month, weighting each deal equally."""
    return bookings.compute_listing_terms(
        *read_tables(spark, source_dir, *DEAL_TABLES), bookings_start
    )


def bookings_actuals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    bookings_start: date = BOOKINGS_START,
) -> DataFrame:
    """Publish bookings actuals by month and metric."""
    return publish(
        spark, BOOKINGS_ACTUALS, source_dir, output_dir, bookings_start=bookings_start
    )


def arr_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual and target ARR, its product breakdown, and net and gross retention."""
    plan_figures = read_table(spark, source_dir, "plan_figures")
    return recurring.compute_arr_metrics(
        plan_figures, recurring.ACTUAL_SHEET, recurring.TARGET_SHEET
    )


def arr_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ARR bridge from beginning to ending balance, with any unexplained variance."""
    return recurring.build_arr_bridge(read_table(spark, source_dir, "plan_figures"))


def arr_retention_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net and gross revenue retention per account over twelve calendar months."""
    return recurring.compute_account_retention(
        read_table(spark, source_dir, "plan_figures")
    )


def arr_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return account and ARR retention for each monthly cohort of new customers."""
    return recurring.compute_cohort_retention(
        read_table(spark, source_dir, "plan_figures")
    )


def arr_operational_actuals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ARR actuals together with the manually entered actuals."""
    return publish(spark, SHEET_ACTUALS, source_dir, output_dir)


def plan_targets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ARR, monthly and quarterly targets as one table."""
    return publish(spark, TARGETS, source_dir, output_dir)


def plan_scorecard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    bookings_start: date = BOOKINGS_START,
) -> DataFrame:
    """Publish the scorecard comparing each metric's stored actuals and targets.

    Metrics entered more than once for a month are listed in `plan_scorecard_repeats`.
    """
    return publish(
        spark, SCORECARD, source_dir, output_dir, bookings_start=bookings_start
    )


def plan_scorecard_consolidated(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    bookings_start: date = BOOKINGS_START,
) -> DataFrame:
    """Publish the scorecard from a single query plan, without storing actuals and targets.

    Duplicate metrics are listed in `plan_scorecard_consolidated_repeats`.
    """
    warehouse = Warehouse(spark, output_dir)
    paired_metrics = scoring.pair_sides(
        _load_metrics(spark, source_dir, bookings_start)
    )
    duplicates_table = warehouse.table("plan_scorecard_consolidated_repeats")
    with cached(paired_metrics):
        duplicates_table.replace(scoring.repeated_metrics(paired_metrics))
        stored = warehouse.table("plan_scorecard_consolidated").replace(
            scoring.scorecard(paired_metrics)
        )
    warn_on_findings(duplicates_table)
    return apply_sort_order(stored, _MONTH_DESC_ORDER)


def scorecard_status_runs(
    spark: SparkSession, source_dir: str, *, bookings_start: date = BOOKINGS_START
) -> DataFrame:
    """Return each run of consecutive periods in which a metric had the same status color."""
    paired_metrics = scoring.pair_sides(
        _load_metrics(spark, source_dir, bookings_start)
    )
    return scoring.status_runs(scoring.scorecard(paired_metrics))


def scorecard_zscores(
    spark: SparkSession, source_dir: str, *, bookings_start: date = BOOKINGS_START
) -> DataFrame:
    """Return z-scores of actuals within each metric, with a composite per group and month."""
    return scoring.standardized(_load_metrics(spark, source_dir, bookings_start))


def scorecard_input_check(
    spark: SparkSession, source_dir: str, *, bookings_start: date = BOOKINGS_START
) -> DataFrame:
    """Find duplicate, conflicting or missing actuals and targets by metric and month."""
    return scoring.input_problems(_load_metrics(spark, source_dir, bookings_start))


def _load_metrics(
    spark: SparkSession, source_dir: str, bookings_start: date
) -> DataFrame:
    return scoring.source_figures(
        *read_tables(spark, source_dir, *_SOURCES), bookings_start
    )
