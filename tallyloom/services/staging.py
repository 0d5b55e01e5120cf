"""Stage time entries: resolve IDs, deduplicate, convert currencies and allocate project totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.dedup import deduplicate_by_order
from tallyloom.operators.joins import HotKeys, salted_left_join, find_hot_keys, lookup
from tallyloom.operators.reshape import move_columns_to_end, union_by_name
from tallyloom.services import columns, records
from tallyloom.sources.scratch import materialize

_BOOKING_KEYS = ("timesheet_id", "work_item_id", "project_id")
_ENTRY_IDS = (*_BOOKING_KEYS, "loaded_at")

# Maps each user ID column on an entry to its staged name and optional region columns.
_ENTRY_USER_COLUMNS = {
    "reported_by_id": ("reported_by_name",),
    "created_by_id": ("created_by_name", "user_region"),
    "approved_by_id": ("approved_by_name",),
}

# String columns whose length varies between entries.
_HIGH_CARDINALITY_COLUMNS = ("regular_hours", "charged", "external_id", "comment_text")


def join_work_items(timesheets: DataFrame, items: DataFrame) -> DataFrame:
    """Join each entry to its work item, whose project takes precedence over the entry's own.

    `work_item_id` is set to null if no work item matches.
    """
    return _resolve_ids(lookup(timesheets, _prepare_item_lookup(items), "work_item_id"))


def resolve_entries(
    timesheets: DataFrame, work_items: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return each deduplicated entry's resolved IDs, load timestamp and project row count."""
    projects = records.resolve_project_customers(work_items, directory)
    items = work_items.select("work_item_id", "project_id")
    deduplicated = _deduplicate_entries(timesheets.select(*_ENTRY_IDS), items, projects)
    project_customers = projects.select("project_id", "customer_id", "link_entity_id")
    return _join_projects(deduplicated, project_customers).select(
        *columns.ID_COLUMNS, "loaded_at", "project_rows"
    )


def compute_entry_values(
    timesheets: DataFrame, work_items: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return deduplicated entries with amounts in company currency and allocated project totals."""
    items = records.with_item_cost(work_items, directory)
    projects = records.with_project_figures(
        records.filter_projects(work_items), directory
    )
    deduplicated = _deduplicate_entries(
        timesheets.select(*_ENTRY_IDS, "billing_rate_currency", *columns.ENTRY_AMOUNTS),
        items.select("work_item_id", "project_id", "work_item_actual_cost"),
        records.resolve_project_customers(work_items, directory),
    )
    allocated = _with_project_allocations(
        deduplicated, projects.select("project_id", *columns.PROJECT_MEASURES)
    )
    return _convert_entry_amounts(allocated, directory).select(
        "timesheet_id",
        "work_item_id",
        "project_id",
        *columns.ENTRY_AMOUNTS,
        "work_item_actual_cost",
        *columns.AMORTIZED_COLUMNS,
    )


def build_billing_entries(
    timesheets: DataFrame, work_items: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return the staged entries' hours, amounts, billing flags, customer and `reported_by_id`.

    Reports that need only these columns use this to avoid shuffling wide rows.
    """
    entries = timesheets.select(
        *_ENTRY_IDS,
        "reported_by_id",
        "created_on",
        "duration_value",
        "charged",
        "billing_rate_currency",
        *columns.ENTRY_AMOUNTS,
    )
    deduplicated = _deduplicate_entries(
        entries,
        work_items.select("work_item_id", "project_id", "billable"),
        records.resolve_project_customers(work_items, directory),
        carry=["customer_id", "customer_name"],
    )
    return _convert_entry_amounts(deduplicated, directory).fillna(
        columns.NO_DATA, ["billable", "customer_name"]
    )


def staged_entries(
    timesheets: DataFrame, work_items: DataFrame, directory: DataFrame
) -> DataFrame:
    """Build the staging table for services reports, with one row per entry and work item."""
    item_projects = work_items.select("work_item_id", "project_id")
    hot = find_hot_keys(
        timesheets,
        "timesheet_id",
        [*_BOOKING_KEYS, *_ENTRY_USER_COLUMNS],
        lambda sample: join_work_items(
            _with_booking_key(sample), item_projects
        ).withColumn("work_item_id", F.col("booking.work_item_id")),
    )
    if "timesheet_id" in hot.salts:
        # Duplicates of an entry share a salt, so deduplicate early to reduce skew.
        timesheets = deduplicate_by_order(timesheets, _BOOKING_KEYS, ["loaded_at"])

    items = records.build_work_item_details(work_items, directory)
    projects = records.resolve_project_customers(work_items, directory)
    superseded = _find_superseded_bookings(timesheets, item_projects, projects, hot)
    deduplicated = _get_latest_versions(timesheets, superseded, items, hot)
    derived_columns = {
        "implementation_type": F.coalesce(
            "implementation_type", "project_implementation_type"
        ),
        # Reports use the work item manager as the project manager.
        "project_manager_name": F.col("work_item_manager_name"),
    }
    fill_values = dict.fromkeys(columns.LABEL_COLUMNS, columns.NO_DATA) | {
        "user_region": columns.NO_REGION
    }
    return (
        _with_project_allocations(
            deduplicated,
            records.build_project_details(projects, work_items, directory),
            hot,
        )
        .transform(_convert_entry_amounts, directory)
        .transform(_with_users, directory, hot)
        .withColumns(derived_columns)
        .fillna(fill_values)
        .select(*columns.STAGED_COLUMNS)
    )


def flat_report(
    timesheets: DataFrame, work_items: DataFrame, directory: DataFrame
) -> DataFrame:
    """Build the narrower timesheet dataset that predates the star schema."""
    return staged_entries(timesheets, work_items, directory).drop(
        *columns.FLAT_REPORT_EXCLUDED_COLUMNS
    )


def _prepare_item_lookup(items: DataFrame) -> DataFrame:
    return items.withColumnRenamed("project_id", "item_project_id").withColumn(
        "found_item_id", F.col("work_item_id")
    )


def _resolve_ids(joined: DataFrame) -> DataFrame:
    """Resolve the work item and project IDs of entries joined to `_prepare_item_lookup` output."""
    resolved_ids = {
        "work_item_id": F.col("found_item_id"),
        "project_id": F.coalesce("item_project_id", "project_id"),
    }
    return joined.withColumns(resolved_ids).drop("found_item_id", "item_project_id")


def _with_booking_key(timesheets: DataFrame) -> DataFrame:
    """Add `booking`, a composite key of the original timesheet, work item and project IDs."""
    return timesheets.withColumn("booking", F.struct(*_BOOKING_KEYS))


def _find_superseded_bookings(
    timesheets: DataFrame, items: DataFrame, projects: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return the booking keys that deduplication drops for entries with multiple bookings."""
    candidates = timesheets.select(*_ENTRY_IDS)
    # Skip single-booking entries, unless the window would send a hot key to a single task.
    if "timesheet_id" not in hot.salts:
        booking_window = Window.partitionBy("timesheet_id").orderBy(
            "work_item_id", "project_id"
        )
        candidates = (
            candidates.withColumn("place", F.dense_rank().over(booking_window))
            .withColumn(
                "bookings", F.max("place").over(Window.partitionBy("timesheet_id"))
            )
            .filter(F.col("bookings") > 1)
            .select(*_ENTRY_IDS)
        )
    candidates = materialize(candidates)
    deduplicated = _deduplicate_entries(_with_booking_key(candidates), items, projects)
    return materialize(
        candidates.select(*_BOOKING_KEYS).subtract(deduplicated.select("booking.*"))
    )


def _get_latest_versions(
    timesheets: DataFrame, superseded: DataFrame, items: DataFrame, hot: HotKeys
) -> DataFrame:
    """Join work items and keep the latest version of each non-superseded booking in one shuffle.

    Superseded keys are unioned in as tombstones that rank first, which avoids an anti join.
    """
    with_tombstones = union_by_name(
        [timesheets, superseded.withColumn("is_overruled", F.lit(True))]
    )
    joined, join_keys = salted_left_join(
        move_columns_to_end(with_tombstones, *_HIGH_CARDINALITY_COLUMNS),
        _prepare_item_lookup(items),
        "work_item_id",
        hot,
    )
    dedup_keys = [*join_keys, "timesheet_id", "project_id"]
    latest = deduplicate_by_order(joined, dedup_keys, ["is_overruled", "loaded_at"])
    return move_columns_to_end(
        _resolve_ids(latest.filter(F.isnull("is_overruled"))),
        *_HIGH_CARDINALITY_COLUMNS,
    )


def _with_users(entries: DataFrame, directory: DataFrame, hot: HotKeys) -> DataFrame:
    users = records.filter_directory_entries(directory, "User")
    user_lookup = records.broadcast_if_small(
        users.dropDuplicates(["entry_id"]), users.count()
    )
    for user_id, attributes in _ENTRY_USER_COLUMNS.items():
        entries = records.with_user(entries, user_lookup, user_id, *attributes, hot=hot)
    return entries


def _deduplicate_entries(
    timesheets: DataFrame,
    items: DataFrame,
    projects: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per entry and work item, dropping rows with no matching project.

    Prefer rows whose customer has a go-live date, then the highest project ID, then the latest
    load. The result has the entry and work item columns, plus the project columns in `carry`.
    """
    is_live = F.isnotnull("customer_go_live_date").alias("is_live")
    project_lookup = projects.select("project_id", is_live, *carry)
    candidates = lookup(
        join_work_items(timesheets, items), project_lookup, "project_id", "inner"
    )
    return deduplicate_by_order(
        candidates,
        ["timesheet_id", "work_item_id"],
        ["is_live", "project_id", "loaded_at"],
    )


def _join_projects(
    entries: DataFrame, projects: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join `projects` and their entry counts (`project_rows`) in a single lookup.

    Entries with no matching project are dropped.
    """
    entry_counts = entries.groupBy("project_id").agg(F.count("*").alias("project_rows"))
    return lookup(
        entries,
        entry_counts.join(projects, "project_id"),
        "project_id",
        "inner",
        hot=hot,
    )


def _with_project_allocations(
    entries: DataFrame, projects: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join `projects` and allocate each project's measures evenly across its entries."""
    column_pairs = zip(columns.AMORTIZED_COLUMNS, columns.PROJECT_MEASURES, strict=True)
    return _join_projects(entries, projects, hot).withColumns(
        {
            allocation: F.col(measure) / F.col("project_rows")
            for allocation, measure in column_pairs
        }
    )


def _convert_entry_amounts(entries: DataFrame, directory: DataFrame) -> DataFrame:
    amount_columns = {name: name for name in columns.ENTRY_AMOUNTS}
    return records.convert_to_company_currency(
        entries, directory, "billing_rate_currency", amount_columns
    )
