"""Monthly bookings per solution family, from separate deal and line item streams."""

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import sum_money, sum_or_zero
from tallyloom.functions.periods import month_start
from tallyloom.operators.reshape import union_by_name
from tallyloom.scorecard.bookings import filter_booked_deals
from tallyloom.sources.tables import Warehouse
from tallyloom.streaming.batches import LiveTable, add_to_totals

_KEYS = ("plan_month", "solution_family")
_DEAL_FAMILY_KEYS = ["opportunity_id", "solution_family"]


def live_solution_bookings(
    deal_stream: DataFrame,
    line_stream: DataFrame,
    warehouse: Warehouse,
    bookings_start: date,
) -> LiveTable:
    """Build the `live_solution_bookings` table. A line is counted once its deal has also arrived.

    Uses a stream-stream join without a watermark. Both sides are buffered indefinitely in Spark's
    state store, and each batch looks up only the deals it affects.
    """
    totals_table = warehouse.partitioned("live_solution_bookings", "plan_month")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.groupBy(*_KEYS).agg(
            sum_or_zero("lines").alias("lines"),
            F.count("first_sale").alias("opportunities"),
            sum_money("net").alias("net_bookings"),
        )
        add_to_totals(totals_table, deltas, _KEYS, "lines", batch_id)

    booked_deals = filter_booked_deals(deal_stream, bookings_start).select(
        "opportunity_id", month_start("close_date").alias("plan_month")
    )
    sales = _preaggregate_lines(line_stream)
    first_sales = (
        sales.select(_DEAL_FAMILY_KEYS)
        .dropDuplicates()
        .withColumn("first_sale", F.lit(True))
    )
    return LiveTable(
        union_by_name([sales, first_sales]).join(booked_deals, "opportunity_id"),
        apply_batch,
        totals_table,
    )


def _preaggregate_lines(lines: DataFrame) -> DataFrame:
    """Sum lines by deal and family within each Arrow batch to reduce skew from very large deals.

    A streaming aggregation cannot precede a join without a watermark, which would drop late rows.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widened_net = batch["total_price_net"].cast(pa.decimal128(38, 2))
            grouped = pa.table(batch.append_column("net", widened_net)).group_by(
                _DEAL_FAMILY_KEYS, use_threads=False
            )
            sums = grouped.aggregate([([], "count_all"), ("net", "sum")])
            yield from sums.rename_columns(
                {"count_all": "lines", "net_sum": "net"}
            ).to_batches()

    return lines.select(*_DEAL_FAMILY_KEYS, "total_price_net").mapInArrow(
        aggregate_batches,
        "opportunity_id string, solution_family string, lines long, net decimal(38,2)",
    )
