"""Account history across CRM extracts, stored as a slowly changing dimension (SCD Type 2)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.dedup import deduplicate_by_order
from tallyloom.operators.reshape import union_by_name
from tallyloom.sources.tables import Table, Warehouse

HISTORY_TABLE = "account_history"
TRACKED_COLUMNS = ("account_owner_name", "health_score")


def get_latest_accounts(
    opportunities: DataFrame, score_col: str = "account_health_score"
) -> DataFrame:
    """Return each account's `TRACKED_COLUMNS` from its most recently created deal."""
    account_deals = opportunities.filter(F.isnotnull("account_id"))
    order_cols = ["created_at", "opportunity_id"]
    projected = account_deals.withColumn("health_score", F.col(score_col)).select(
        "account_id", *TRACKED_COLUMNS, *order_cols
    )
    return deduplicate_by_order(projected, ["account_id"], order_cols).drop(*order_cols)


def load_account_extract(
    accounts: DataFrame, extract_date: date, output_dir: str
) -> DataFrame:
    """Load an extract into the `account_history` table in `output_dir` using `merge_extract`."""
    table = Warehouse(accounts.sparkSession, output_dir).table(HISTORY_TABLE)
    return merge_extract(table, accounts, extract_date)


def merge_extract(history: Table, accounts: DataFrame, extract_date: date) -> DataFrame:
    """Merge an extract with one row per account into the history table and return the result.

    An extract is valid only from its date until the next extract's date, so extracts can be
    loaded out of order or reloaded. The rows and the extract date are committed together.
    """
    extract_dates = sorted(
        {*history.notes().get("extracts", []), extract_date.isoformat()}
    )
    next_date = next(
        (day for day in extract_dates if day > extract_date.isoformat()), None
    )
    start = F.lit(extract_date)
    end = F.lit(next_date).cast("date")
    valid_accounts = accounts.filter(F.isnotnull("account_id"))
    validity_cols = start.alias("valid_from"), end.alias("valid_to")
    periods = [valid_accounts.select("account_id", *validity_cols, *TRACKED_COLUMNS)]
    if history.exists():
        existing = history.read().select(periods[0].columns)
        earlier_periods = existing.filter(F.col("valid_from") < start)
        periods.append(
            earlier_periods.withColumn("valid_to", F.least("valid_to", start))
        )
        if next_date:
            later_periods = existing.filter(
                F.isnull("valid_to") | (F.col("valid_to") > end)
            )
            periods.append(
                later_periods.withColumn("valid_from", F.greatest("valid_from", end))
            )
    return history.replace(
        _with_trend(_merge_adjacent_periods(union_by_name(periods))),
        {"extracts": extract_dates},
    )


def get_accounts_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return account records as of the latest extract on or before `as_of`."""
    return history.filter(
        (F.col("valid_from") <= as_of)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of))
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge contiguous periods with identical tracked values.

    Each account has at most one period per extract.
    """
    window = Window.partitionBy("account_id").orderBy("valid_from")
    is_continuation = F.lag("valid_to").over(window).eqNullSafe(F.col("valid_from"))
    for name in TRACKED_COLUMNS:
        is_continuation &= F.lag(name).over(window).eqNullSafe(F.col(name))
    return (
        periods.withColumn("change", F.when(~is_continuation, F.col("valid_from")))
        .withColumn("since", F.max("change").over(window))
        .groupBy("account_id", "since", *TRACKED_COLUMNS)
        .agg(F.max_by("valid_to", "valid_from").alias("valid_to"))
        .select(
            "account_id",
            F.col("since").alias("valid_from"),
            "valid_to",
            *TRACKED_COLUMNS
        )
    )


def _with_trend(periods: DataFrame) -> DataFrame:
    window = Window.partitionBy("account_id").orderBy("valid_from")
    score = F.col("health_score")
    previous_score = F.lag("health_score").over(window)
    trend = (
        F.when(F.row_number().over(window) == 1, "first")
        .when(score > previous_score, "improving")
        .when(score < previous_score, "declining")
        .when(score == previous_score, "steady")
        .otherwise("unknown")
    )
    return periods.withColumns({"previous_score": previous_score, "trend": trend})
