"""Naming conventions for the published datasets."""

from tallyloom.governance.naming import NamingConvention
from tallyloom.sales import lines, products
from tallyloom.sales.jobs import DEALS_WITH_PRODUCTS

SALES_CONVENTION = NamingConvention(
    subjects={
        "account": [
            *products.ACCOUNT_COLUMNS,
            *(name for name in lines.ALLOCATION_COLUMNS if name.startswith("account_")),
        ],
        "case": [*products.CASE_COLUMNS, "cancellation_arr_amortized"],
        "opportunity": [*products.DEAL_COLUMNS, *lines.ALLOCATION_COLUMNS],
        "product": products.LINE_COLUMNS,
    },
    synonyms={
        "account_zip": "postal_code",
        "deal_grade": "grade",
        "sales_region": "region",
    },
    periods=["fiscal_year"],
    appendix=[
        "account_beds_static",
        "account_row_number",
        "cancellation_reason",
        "opportunity_close_date",
        "opportunity_row_count",
        "opportunity_row_number",
        "secondary_cancellation_reason",
    ],
)

# Column name prefixes by subject, used for all other datasets.
_SUBJECT_PREFIXES = {
    "account": ("account_", "subgroup", "branch", "functional_line"),
    "application": (
        "applica",
        "applied_",
        "rejec",
        "source_",
        "credited_",
        "current_stage",
    ),
    "customer": ("customer_",),
    "job": ("job_",),
    "metric": ("metric", "data_source"),
    "offer": ("offer_",),
    "opening": ("opening_",),
    "period": (
        "fiscal_",
        "fy_",
        "post_month",
        "raw_month",
        "plan_month",
        "budget_month",
    ),
    "project": ("project_", "parent_project"),
    "unit": (
        "entity",
        "subsidiary",
        "department",
        "sub_department",
        "sales_category",
        "office",
    ),
    "user": ("user_", "manager_", "reported_by", "created_by", "approved_by"),
    "work_item": ("work_item_",),
}


def get_naming_convention(dataset: str, columns: list[str]) -> NamingConvention:
    """Return a dataset's naming convention. Outside sales, the default subject is its name."""
    if dataset == DEALS_WITH_PRODUCTS.name:
        return SALES_CONVENTION
    subjects = {
        subject: [name for name in columns if name.startswith(prefixes)]
        for subject, prefixes in _SUBJECT_PREFIXES.items()
    }
    synonyms = {
        "subsidiary": "entity",
        "functional_line": "subgroup",
        "account_rollup": "branch",
    }
    synonyms |= dict.fromkeys(("post_month", "plan_month", "budget_month"), "month")
    return NamingConvention(
        subjects | {dataset: columns}, synonyms, periods=["fiscal_year"]
    )
