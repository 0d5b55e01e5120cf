"""Exactly-once micro-batch writes to stored tables.

On restart, Spark replays the unfinished batch with the same batch ID and input files. Each table
commits the batch ID atomically with its data and skips batches it has already committed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.reshape import create_empty_df
from tallyloom.session import session_settings
from tallyloom.sources.files import Folder
from tallyloom.sources.scratch import cached
from tallyloom.sources.tables import PartitionedTable, Table

BATCH_ID = "batch_id"

# An append-only table compacts its per-batch partitions into one after this many batches.
BATCHES_PER_MERGE = 100

# Keep state on disk and upload only each batch's changelog to the checkpoint.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A `result` table and its `side_tables`, updated from a stream by `apply_batch`."""

    feed: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    result: Table
    side_tables: Sequence[Table] = ()
    output_mode: str = "append"

    def start(self, poll_seconds: int | None = None) -> StreamingQuery:
        """Start processing the available files. If `poll_seconds` is set, keep polling for more."""
        checkpoint_dir = f"{self.result.path}/_progress"
        if not Folder(self.feed.sparkSession, checkpoint_dir).last_name("*"):
            # Without a checkpoint, batch IDs restart at 0 and would be skipped as already committed.
            stale_paths = ", ".join(
                t.path for t in (self.result, *self.side_tables) if t.exists()
            )
            if stale_paths:
                raise RuntimeError(
                    f"{checkpoint_dir} is missing, but rows are stored in {stale_paths}"
                )
        writer = self.feed.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_whole
        )
        if poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
        with session_settings(self.feed.sparkSession, _STATE_STORE_CONF):
            return writer.option("checkpointLocation", checkpoint_dir).start()

    def run(self, poll_seconds: int | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and read the result table."""
        query = self.start(poll_seconds)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.result.exists():
            # No input yet. Create the tables with an empty batch whose ID precedes any real batch.
            self.apply_batch(
                create_empty_df(self.feed.sparkSession, self.feed.schema), -1
            )
        return self.result.read()

    def _apply_whole(self, batch_df: DataFrame, batch_id: int) -> None:
        # State only advances if the batch is fully evaluated, even if the tables already have it.
        with cached(batch_df):
            batch_df.count()
            self.apply_batch(batch_df, batch_id)


def append_batch(
    table: PartitionedTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch to a table partitioned by `BATCH_ID` and return the batch as stored.

    Compacted rows take the ID of the last batch included in the compaction.
    """
    if not _is_batch_committed(table, batch_id):
        output_df = _with_batch_id(batch_df, batch_id)
        compacted_ids = []
        if batch_id > 0 and batch_id % BATCHES_PER_MERGE == 0:
            compacted_ids = range(batch_id - BATCHES_PER_MERGE, batch_id)
            output_df = output_df.unionByName(
                _with_batch_id(table.read_partitions(compacted_ids), batch_id - 1)
            )
        table.replace_partitions(
            output_df, [*compacted_ids, batch_id], {BATCH_ID: batch_id}
        )
    return table.read_partitions([batch_id])


def add_to_totals(
    totals_table: PartitionedTable,
    deltas: DataFrame,
    keys: Sequence[str],
    count_column: str,
    batch_id: int,
    add_derived_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Add a batch's `deltas` to the stored totals, rewriting only the affected partitions.

    `keys` must include the partition column, and all non-key columns of `deltas` are summed. Rows
    whose `count_column` reaches zero are deleted. `add_derived_columns` is applied to the rest.
    """
    if _is_batch_committed(totals_table, batch_id):
        return
    sum_exprs = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in deltas.dtypes
        if name not in keys
    ]
    with cached(deltas):
        affected_partitions = totals_table.partitions_of(deltas)
        updated_totals = deltas
        if totals_table.exists():
            stored_totals = totals_table.read_partitions(affected_partitions).select(
                deltas.columns
            )
            updated_totals = stored_totals.union(deltas).groupBy(*keys).agg(*sum_exprs)
        output_df = add_derived_columns(updated_totals.filter(F.col(count_column) != 0))
        totals_table.replace_partitions(
            output_df.hint("rebalance", totals_table.column),
            affected_partitions,
            {**(metadata or {}), BATCH_ID: batch_id},
        )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))


def _is_batch_committed(table: Table, batch_id: int) -> bool:
    last_batch_id = table.notes().get(BATCH_ID)
    return last_batch_id is not None and last_batch_id >= batch_id
