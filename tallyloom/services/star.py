"""Services star schema built from the staged entries, plus two denormalized reports.

Surrogate keys are MD5 hashes of IDs or names, so every table can be built independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.dedup import aggregate_per_key
from tallyloom.operators.joins import (
    find_hot_keys,
    lookup,
    lookup_within_group,
    salt_bucket,
)
from tallyloom.operators.reshape import move_columns_to_end, unpivot_metrics
from tallyloom.services.columns import (
    AMORTIZED_COLUMNS,
    CUSTOMER_ATTRIBUTES,
    ENTRY_FACTS,
    NO_DATA,
    PROJECT_CURRENCIES,
    PROJECT_DATES,
    PROJECT_MEASURES,
    PROJECT_LABELS,
    WORK_ITEM_LABELS,
)
from tallyloom.services.records import broadcast_if_small
from tallyloom.sources.scratch import materialize

# Maps each user role's column prefix to its label and staged name column.
ROLES = {
    "manager": ("Manager", "work_item_manager_name"),
    "reported_by": ("ReportedBy", "reported_by_name"),
    "created_by": ("CreatedBy", "created_by_name"),
    "approved_by": ("ApprovedBy", "approved_by_name"),
}

_PROJECT_COLUMNS = ("project_id", *PROJECT_DATES, *PROJECT_LABELS)
_PROJECT_ATTRIBUTES = (
    *_PROJECT_COLUMNS,
    "project_manager_name",
    "project_track_status",
)
_PROJECT_SUMS = tuple(f"project_{measure}" for measure in PROJECT_MEASURES)
_PROJECT_FACTS = (*_PROJECT_SUMS, *PROJECT_CURRENCIES)
_WORK_ITEM_FACTS = ("work_item_created_date", "work_item_actual_cost")


def currency_dimension(staged: DataFrame) -> DataFrame:
    symbols = staged.select(
        F.explode(F.array(*PROJECT_CURRENCIES)).alias("currency_symbol")
    )
    return _distinct_with_key(symbols, "currency_key", "currency_symbol")


def customer_dimension(staged: DataFrame) -> DataFrame:
    """Build the customer dimension, with one row per customer and linked project."""
    columns = ["customer_id", *CUSTOMER_ATTRIBUTES, "link_entity_id"]
    return _distinct_with_key(staged, "customer_key", *columns)


def project_dimension(staged: DataFrame) -> DataFrame:
    """Build the project dimension, with one row per project and work item manager."""
    return _distinct_with_key(staged, "project_key", *_PROJECT_ATTRIBUTES, "sysid")


def user_dimension(staged: DataFrame) -> DataFrame:
    """Build the user dimension, with one row per user name, role and entry creator's region."""
    name_columns = {label: F.col(column) for label, column in ROLES.values()}
    users = unpivot_metrics(
        staged, ["user_region"], name_columns, "user_role", "user_name"
    )
    known_users = users.filter(F.col("user_name") != NO_DATA)
    return _distinct_with_key(
        known_users, "user_key", "user_name", "user_role", "user_region"
    )


def work_item_dimension(staged: DataFrame) -> DataFrame:
    """Build the work item dimension, with one row per work item and implementation type.

    The implementation type may be inherited from the project.
    """
    return _distinct_with_key(
        staged, "work_item_key", "work_item_id", *WORK_ITEM_LABELS
    )


def entry_facts(staged: DataFrame) -> DataFrame:
    return staged.select(
        "timesheet_id",
        *map(_surrogate_key, ["project", "work_item", "customer"]),
        *(F.md5(column).alias(f"{role}_key") for role, (_, column) in ROLES.items()),
        F.md5(F.coalesce(*PROJECT_CURRENCIES)).alias("currency_key"),
        *ENTRY_FACTS,
    )


def work_item_facts(staged: DataFrame) -> DataFrame:
    """Build the work item fact table, deduplicating costs repeated across entries."""
    items = staged.select("work_item_id", "project_id", *_WORK_ITEM_FACTS).distinct()
    return items.select(
        _surrogate_key("work_item"),
        "work_item_id",
        _surrogate_key("project"),
        *_WORK_ITEM_FACTS,
    )


def project_facts(staged: DataFrame) -> DataFrame:
    """Build the project fact table by summing per-entry allocations."""
    totals = staged.groupBy("project_id", *PROJECT_CURRENCIES).agg(
        *(
            F.sum(allocation).alias(total)
            for allocation, total in zip(AMORTIZED_COLUMNS, _PROJECT_SUMS, strict=True)
        )
    )
    return totals.select(_surrogate_key("project"), "project_id", *_PROJECT_FACTS)


def flatten(
    entries: DataFrame,
    project_totals: DataFrame,
    work_item_costs: DataFrame,
    projects: DataFrame,
    work_items: DataFrame,
    customers: DataFrame,
    users: DataFrame,
    currencies: DataFrame,
) -> DataFrame:
    """Denormalize the star schema to exactly one row per entry.

    Each lookup table is reduced to one row per key. Currencies and users are joined first.
    Entries are then shuffled once by `engagement`, a composite key of project, customer and a
    salt bucket for hot projects. The wide work item, project and customer rows are replicated
    to the engagements that reference them.
    """
    narrow_lookups = {
        "currency_key": aggregate_per_key(
            currencies, "currency_key", ["currency_symbol"]
        )
    }
    narrow_lookups |= _get_users_by_role(users)
    wide_lookups = {
        "customer_key": aggregate_per_key(
            customers, "customer_key", CUSTOMER_ATTRIBUTES
        )
    }
    for key, dimension, attributes, facts, fact_columns in (
        (
            "work_item_key",
            work_items,
            WORK_ITEM_LABELS,
            work_item_costs,
            _WORK_ITEM_FACTS,
        ),
        ("project_key", projects, _PROJECT_ATTRIBUTES, project_totals, _PROJECT_FACTS),
    ):
        max_facts = aggregate_per_key(facts, key, fact_columns, F.max)
        wide_lookups[key] = aggregate_per_key(dimension, key, attributes).join(
            max_facts, key, "full"
        )

    hot = find_hot_keys(entries, "timesheet_id", [*narrow_lookups, "project_key"])
    engagement_key = F.struct(
        "project_key", "customer_key", salt_bucket("project_key", hot).alias("part")
    )
    enriched = entries.withColumn("engagement", engagement_key).drop(
        "project_key", "customer_key"
    )
    items = enriched.select("engagement", "work_item_key").distinct()
    items = lookup(items, wide_lookups["work_item_key"], "work_item_key", "inner")
    engagements = enriched.select("engagement").distinct()
    for key in ("customer_key", "project_key"):
        keyed_engagements = engagements.withColumn(key, F.col("engagement")[key])
        engagements = lookup(keyed_engagements, wide_lookups[key], key)

    for key, table in narrow_lookups.items():
        enriched = lookup(enriched, table, key, hot=hot)
    enriched = lookup_within_group(
        move_columns_to_end(enriched, *ENTRY_FACTS),
        items,
        "engagement",
        "work_item_key",
    )
    return enriched.join(engagements, "engagement", "left").select(
        "timesheet_id",
        "work_item_key",
        *ENTRY_FACTS,
        *_PROJECT_ATTRIBUTES,
        *_PROJECT_FACTS,
        *WORK_ITEM_LABELS,
        *_WORK_ITEM_FACTS,
        *CUSTOMER_ATTRIBUTES,
        *(f"{role}.*" for role in ROLES),
        "currency_symbol",
    )


def project_report(
    entries: DataFrame,
    project_totals: DataFrame,
    work_item_costs: DataFrame,
    projects: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return each project's totals with its attributes, one customer and total work item cost."""
    attributes = [*PROJECT_DATES, *PROJECT_LABELS, "project_track_status"]
    customer_columns = [*CUSTOMER_ATTRIBUTES, "link_entity_id"]
    # Work item facts have one row per project and item, so a distinct count is unnecessary.
    item_totals = work_item_costs.groupBy("project_key").agg(
        F.sum("work_item_actual_cost").alias("work_item_actual_cost"),
        F.count("work_item_id").alias("work_item_count"),
    )
    return (
        project_totals.join(
            aggregate_per_key(projects, "project_key", attributes),
            "project_key",
            "left",
        )
        .join(item_totals, "project_key", "left")
        .join(
            aggregate_per_key(entries, "project_key", ["customer_key"]),
            "project_key",
            "left",
        )
        .transform(
            lookup,
            aggregate_per_key(customers, "customer_key", customer_columns),
            "customer_key",
        )
        .select(
            "project_id",
            *attributes,
            *_PROJECT_FACTS,
            *customer_columns,
            "work_item_actual_cost",
            F.zeroifnull("work_item_count").alias("work_item_count"),
        )
    )


def _get_users_by_role(users: DataFrame) -> dict[str, DataFrame]:
    """Map each role's key column to a lookup with one name and region struct per user key.

    The dimension repeats users by role and region, so Spark's size estimate for a single role is
    unreliable. Rows are counted explicitly to decide whether to broadcast.
    """
    attributes = ("name", "region")
    min_exprs = (F.min(f"user_{name}").alias(name) for name in attributes)
    user_roles = materialize(users.groupBy("user_key", "user_role").agg(*min_exprs))
    role_counts = dict(user_roles.groupBy("user_role").count().collect())
    lookups = {}
    for role, (label, _) in ROLES.items():
        user_struct = F.struct(
            *(F.col(name).alias(f"{role}_{name}") for name in attributes)
        )
        role_users = user_roles.filter(F.col("user_role") == label)
        role_lookup = role_users.select(
            F.col("user_key").alias(f"{role}_key"), user_struct.alias(role)
        )
        lookups[f"{role}_key"] = broadcast_if_small(
            role_lookup, role_counts.get(label, 0)
        )
    return lookups


def _surrogate_key(record: str) -> Column:
    return F.md5(f"{record}_id").alias(f"{record}_key")


def _distinct_with_key(
    df: DataFrame, surrogate_key: str, natural_key: str, *attributes: str
) -> DataFrame:
    """Deduplicate, then add the surrogate key so that only distinct rows are hashed."""
    return (
        df.select(natural_key, *attributes)
        .distinct()
        .select(F.md5(natural_key).alias(surrogate_key), "*")
    )
