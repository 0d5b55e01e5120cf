"""Monthly income statement amounts, updated as ledger lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.finance.classification import ACCOUNT_KEY, classify
from tallyloom.functions.measures import sum_money
from tallyloom.sources.tables import Warehouse
from tallyloom.streaming.batches import BATCH_ID, LiveTable, add_to_totals, append_batch


def build_live_income_statement(
    ledger_stream: DataFrame, account_map: DataFrame, warehouse: Warehouse
) -> LiveTable:
    """Build the `live_income_statement` table, routing undated lines to `undated_ledger_lines`."""
    statement_table = warehouse.partitioned("live_income_statement", "post_month")
    undated_table = warehouse.partitioned("undated_ledger_lines", BATCH_ID)
    keys = [*ACCOUNT_KEY, "post_month"]

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(undated_table, batch_df.filter(F.isnull("post_date")), batch_id)
        deltas = (
            classify(batch_df.filter(F.isnotnull("post_date")), account_map)
            .groupBy(*keys)
            .agg(
                F.count("*").alias("lines"), sum_money("signed_amount").alias("amount")
            )
        )
        add_to_totals(statement_table, deltas, keys, "lines", batch_id)

    return LiveTable(ledger_stream, apply_batch, statement_table, [undated_table])
