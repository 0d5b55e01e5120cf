"""Row-level security that restricts the income statement to each user's legal entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import MONEY_TYPE
from tallyloom.operators.joins import lookup
from tallyloom.services.records import filter_directory_entries


def user_groups(directory: DataFrame) -> DataFrame:
    """Map each user to the access group of their employing entity, or null if they have none."""
    return filter_directory_entries(directory, "User").select(
        F.col("entry_id").alias("user_id"), F.col("subsidiary").alias("user_group")
    )


def filter_by_user_access(
    statement_df: DataFrame, groups_df: DataFrame, user_id: str
) -> DataFrame:
    """Return the rows a user can access. Unknown users and users without a group get no rows."""
    user_df = groups_df.filter(F.col("user_id") == user_id)
    return statement_df.join(
        user_df, F.col("entity") == F.col("user_group"), "left_semi"
    )


def summarize_user_access(statement_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return each user's visible row count and amount, aggregating by entity before the join."""
    entity_totals_df = statement_df.groupBy(F.col("entity").alias("user_group")).agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    return lookup(groups_df, entity_totals_df, "user_group").select(
        "user_id",
        "user_group",
        F.zeroifnull("rows").alias("visible_rows"),
        F.zeroifnull("amount").cast(MONEY_TYPE).alias("visible_amount"),
    )
