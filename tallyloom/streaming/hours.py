"""Logged versus sold hours per project, updated as time entries and corrections arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import sum_or_zero
from tallyloom.services.records import filter_projects
from tallyloom.services.staging import join_work_items
from tallyloom.sources.tables import Warehouse
from tallyloom.streaming.batches import LiveTable, add_to_totals

# Sum hours as decimals so that retractions cancel exactly, regardless of arrival order.
# Values that overflow this type are summed separately as doubles.
HOURS_DECIMAL_TYPE = "decimal(28,12)"

# A batch rewrites only the buckets of the affected projects.
PROJECTS_PER_BUCKET = 1000


def live_project_hours(
    timesheet_stream: DataFrame, work_items: DataFrame, warehouse: Warehouse
) -> LiveTable:
    """Keep `live_project_hours` current; each entry counts by its latest loaded version.

    Spark's state store holds each entry's versions under its id: one per load, however many copies
    arrive. A batch looks up only the entries that it brings, and the totals change by the
    difference of their latest versions.
    """
    totals_table = warehouse.partitioned("live_project_hours", "bucket")
    projects = filter_projects(work_items).select("project_id", "service_hours")
    num_buckets = (
        totals_table.notes().get("buckets")
        or 1 + projects.count() // PROJECTS_PER_BUCKET
    )

    def add_budget_columns(df: DataFrame) -> DataFrame:
        overflow_hours = F.when(
            F.col("outsize_entries") > 0, F.col("outsize_hours")
        ).otherwise(0.0)
        logged_hours = F.col("hours").cast("double") + overflow_hours
        return df.join(projects, "project_id").withColumns(
            {
                "outsize_hours": overflow_hours,
                "logged_hours": logged_hours,
                "over_budget": logged_hours > F.col("service_hours"),
            }
        )

    def apply_batch(changelog: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("project_id"), F.lit(num_buckets))
        deltas = _aggregate_by_project(changelog, work_items).withColumn(
            "bucket", bucket
        )
        keys = ["project_id", "bucket"]
        metadata = {"buckets": num_buckets}
        add_to_totals(
            totals_table,
            deltas,
            keys,
            "entries",
            batch_id,
            add_budget_columns,
            metadata,
        )

    return LiveTable(
        _build_changelog(timesheet_stream),
        apply_batch,
        totals_table,
        output_mode="update",
    )


def _build_changelog(timesheet_stream: DataFrame) -> DataFrame:
    """Emit each incoming entry's latest version (`sign` 1) and retract its previous latest (-1)."""
    # The timestamp is fixed per micro-batch, even on replay, so it identifies that batch's rows.
    version = F.struct(
        "loaded_at", "work_item_id", "project_id", "duration_value", "batch"
    )
    entries = (
        timesheet_stream.withColumn("batch", F.current_timestamp())
        .groupBy("timesheet_id")
        .agg(F.collect_set(version).alias("versions"))
        .withColumn("batch", F.current_timestamp())
    )
    previous_versions = F.filter("versions", lambda v: v["batch"] != F.col("batch"))
    signed_versions = [
        F.array_max(versions).withField("sign", F.lit(sign))
        for versions, sign in ((F.col("versions"), 1), (previous_versions, -1))
    ]
    return entries.select(F.inline(F.array_compact(F.array(*signed_versions))))


def _aggregate_by_project(changelog: DataFrame, work_items: DataFrame) -> DataFrame:
    signed_hours = F.col("duration_value") * F.col("sign")
    decimal_hours = signed_hours.try_cast(HOURS_DECIMAL_TYPE)
    is_overflow = signed_hours.isNotNull() & decimal_hours.isNull()
    return (
        join_work_items(changelog, work_items.select("work_item_id", "project_id"))
        .filter(F.isnotnull("project_id"))
        .groupBy("project_id")
        .agg(
            F.sum("sign").alias("entries"),
            sum_or_zero(decimal_hours).alias("hours"),
            sum_or_zero("sign", is_overflow).alias("outsize_entries"),
            sum_or_zero(signed_hours, is_overflow).alias("outsize_hours"),
        )
    )
