"""Batch upserts that maintain the latest version of each time entry."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.periods import month_start
from tallyloom.operators.dedup import deduplicate_by_order
from tallyloom.sources.tables import PartitionedTable, PartitionValue

log = logging.getLogger(__name__)

# Partition column. Most updates are to recent entries, so a batch rewrites few partitions.
CREATED_MONTH = "created_month"

PERIOD_FORMATS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}


def upsert_batches(table: PartitionedTable, batches: Mapping[str, DataFrame]) -> None:
    """Upsert each named batch that has not yet been applied to the table.

    An entry is replaced in full, and only by a row that was loaded later, so upserts are idempotent
    and independent of batch order. A batch's name is committed atomically with its rows.
    """
    applied_names = table.notes().get("deliveries", [])
    for name, batch_df in batches.items():
        if name in applied_names:
            continue
        changes = batch_df.withColumn(CREATED_MONTH, month_start("created_on"))
        affected_partitions, merged_df = _merge_changes(table, changes)
        applied_names = [*applied_names, name]
        rebalanced_df = merged_df.hint("rebalance", CREATED_MONTH)
        table.replace_partitions(
            rebalanced_df, affected_partitions, {"deliveries": applied_names}
        )
        log.info(
            "merged delivery %s into %d partitions", name, len(affected_partitions)
        )


def split_by_load_period(timesheets: DataFrame, period: str) -> dict[str, DataFrame]:
    """Split an extract into batches by the calendar period of `loaded_at`, oldest first.

    Batch names include the row count and latest load time, so a batch with new rows is reapplied.
    """
    if period not in PERIOD_FORMATS:
        raise ValueError(
            f"period must be one of {', '.join(PERIOD_FORMATS)}, not {period}"
        )
    loaded_at = F.col("loaded_at")
    period_stats = timesheets.groupBy(
        F.date_format(F.to_date(loaded_at), PERIOD_FORMATS[period])
    ).agg(
        F.count("*"), F.min(loaded_at).cast("string"), F.max(loaded_at).cast("string")
    )
    batches = {}
    for label, row_count, *bounds in sorted(period_stats.collect()):
        start, end = (F.lit(timestamp).cast("timestamp_ntz") for timestamp in bounds)
        name = f"{label}: {row_count} rows through {bounds[-1]}"
        batches[name] = timesheets.filter(loaded_at.between(start, end))
    return batches or {"no rows": timesheets}


def _merge_changes(
    table: PartitionedTable, changes: DataFrame
) -> tuple[list[PartitionValue], DataFrame]:
    """Return the partitions affected by `changes` and their merged rows."""
    if table.exists():
        # An update can move an entry to another month, so rewrite its old partition too.
        changed_ids = changes.select("timesheet_id").distinct()
        existing_entries = table.read().join(changed_ids, "timesheet_id", "left_semi")
        affected_partitions = table.partitions_of(changes.unionByName(existing_entries))
        versions = table.read_partitions(affected_partitions).unionByName(changes)
    else:
        affected_partitions = table.partitions_of(changes)
        versions = changes
    return affected_partitions, deduplicate_by_order(
        versions, ["timesheet_id"], ["loaded_at"]
    )
