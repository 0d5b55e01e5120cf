"""Column groups used to split the staged time entries into star schema tables."""

# Placeholders for unknown values, which sort last in dashboards. The user region placeholder has
# no spaces around the hyphen because dashboards filter on that spelling.
NO_DATA = "z - No Data"
NO_REGION = "z-No Data"

ID_COLUMNS = (
    "timesheet_id",
    "work_item_id",
    "project_id",
    "customer_id",
    "link_entity_id",
)

PROJECT_DATES = ("project_created_date", "project_start_date", "project_due_date")
PROJECT_LABELS = (
    "project_name",
    "project_type",
    "project_size",
    "project_state",
    "parent_project_name",
)
PROJECT_CURRENCIES = ("hourly_rate_currency", "services_net_currency")

# Project-level measures that staging allocates across the project's time entries.
PROJECT_MEASURES = (
    "remaining_hours",
    "revenue",
    "hourly_rate",
    "service_hours",
    "actual_cost",
)
AMORTIZED_COLUMNS = tuple(f"{measure}_amortized" for measure in PROJECT_MEASURES)

WORK_ITEM_LABELS = (
    "work_item_name",
    "implementation_type",
    "work_item_phase",
    "work_item_track_status",
    "utilization_category",
    "resource_utilization_category",
    "billable",
)

USER_NAME_COLUMNS = (
    "project_manager_name",
    "work_item_manager_name",
    "reported_by_name",
    "created_by_name",
    "approved_by_name",
)

CUSTOMER_LABELS = (
    "customer_name",
    "customer_state",
    "customer_owner_name",
    "customer_account_status",
    "customer_tier",
    "customer_region",
)
CUSTOMER_ATTRIBUTES = (*CUSTOMER_LABELS, "customer_go_live_date")

# Columns whose nulls are filled with NO_DATA.
LABEL_COLUMNS = (
    *PROJECT_LABELS,
    "project_track_status",
    *WORK_ITEM_LABELS,
    *USER_NAME_COLUMNS,
    *CUSTOMER_LABELS,
)

ENTRY_AMOUNTS = ("billing_rate_value", "cost_value", "price_value")
ENTRY_FACTS = (
    "external_id",
    "created_on",
    "duration_unit",
    "duration_value",
    "regular_hours",
    *ENTRY_AMOUNTS,
    "charged",
    "comment_text",
)

STAGED_COLUMNS = (
    *ID_COLUMNS,
    "sysid",
    *PROJECT_DATES,
    *PROJECT_LABELS,
    "project_track_status",
    "work_item_created_date",
    *WORK_ITEM_LABELS,
    *USER_NAME_COLUMNS,
    "user_region",
    *CUSTOMER_ATTRIBUTES,
    *ENTRY_FACTS,
    "work_item_actual_cost",
    *AMORTIZED_COLUMNS,
    *PROJECT_CURRENCIES,
)

# Staged columns excluded from the legacy flat report.
FLAT_REPORT_EXCLUDED_COLUMNS = (
    *PROJECT_DATES,
    "project_track_status",
    "work_item_created_date",
    "service_hours_amortized",
    "actual_cost_amortized",
)
