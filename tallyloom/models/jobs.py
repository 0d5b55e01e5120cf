"""Jobs that train a model and publish its scores, with holdout metrics in `<job>_quality`.

With `reuse_model`, a job skips training and scores the extract with its previously saved model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.defaults import HOLDOUT_START
from tallyloom.models import outcomes
from tallyloom.services.risk import project_effort
from tallyloom.services.staging import build_billing_entries
from tallyloom.sources.extracts import read_table, read_tables
from tallyloom.sources.schemas import SERVICES_TABLES
from tallyloom.sources.tables import Warehouse


def opportunity_win_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    holdout_start: date = HOLDOUT_START,
    reuse_model: bool = False,
) -> DataFrame:
    """Train on closed deals and predict each deal's win probability."""
    examples = outcomes.build_deal_examples(
        read_table(spark, source_dir, "opportunities"), holdout_start
    )
    return outcomes.DEAL_WIN.publish(
        examples, Warehouse(spark, output_dir), reuse_model
    )


def account_cancellation_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    reuse_model: bool = False,
) -> DataFrame:
    """Train on health scores and account attributes to predict cancellation probability."""
    sources = read_tables(spark, source_dir, "opportunities", "account_cases")
    examples = outcomes.build_account_examples(*sources)
    warehouse = Warehouse(spark, output_dir)
    return outcomes.ACCOUNT_CANCELLATION.publish(examples, warehouse, reuse_model)


def project_overrun_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    holdout_start: date = HOLDOUT_START,
    reuse_model: bool = False,
) -> DataFrame:
    """Train on completed projects and predict the probability of exceeding the hours sold."""
    timesheets, work_items, directory = read_tables(spark, source_dir, *SERVICES_TABLES)
    effort = project_effort(build_billing_entries(timesheets, work_items, directory))
    examples = outcomes.build_project_examples(work_items, effort, holdout_start)
    return outcomes.PROJECT_OVERRUN.publish(
        examples, Warehouse(spark, output_dir), reuse_model
    )
