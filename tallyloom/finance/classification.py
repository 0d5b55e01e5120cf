"""Map ledger lines to the functional account hierarchy and to fiscal periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.periods import clamp_to_fiscal_year, last_closed_month
from tallyloom.functions.text import extract_path_level

REVENUE = "Revenue"
COST_OF_SALES = "Cost of Sales"
OPERATING_EXPENSES = "Operating Expenses"

# The functional lines, in lower case, that make up operating expenses.
OPERATING_LINES = (
    "general & administrative expense",
    "marketing expense",
    "sales expense",
    "research & development expense",
)

# Placeholders: an unmapped hierarchy level, a missing level of the department path, and the
# chart of accounts' name for postings without a department.
UNMAPPED = "Blank"
NO_LEVEL = "N/A"
NO_DEPARTMENT = "- No Department -"

DEPARTMENT_SEPARATOR = " : "

# Key columns of an account within an entity, and the finer-grained key of a statement row.
ACCOUNT_KEY = ("entity", "account_group", "department", "account_number")
ATTRIBUTES = (
    "entity",
    "account_group",
    "subgroup",
    "branch",
    "department",
    "sub_department",
    "sales_category",
    "account_name",
    "account_number",
)

MAPPING_KEY = ("key_number", "key_department", "key_type")

LINE_COLUMNS = (
    "line_id",
    "fiscal_year",
    "raw_month",
    "post_month",
    "counterparty",
    *ATTRIBUTES,
    "signed_amount",
)


def build_mapping_key(account_number: Column, department_col: str) -> list[Column]:
    """Build the key columns for joining postings to the chart of accounts."""
    return [
        account_number.alias("key_number"),
        F.coalesce(department_col, F.lit(NO_DEPARTMENT)).alias("key_department"),
        F.col("account_type").alias("key_type"),
    ]


def build_ledger_mapping_key() -> list[Column]:
    """Build a ledger line's mapping key, parsing the account number from its label's prefix."""
    return build_mapping_key(
        F.substring_index("account_label", " ", 1), "department_leaf"
    )


def build_account_hierarchy(account_map: DataFrame) -> DataFrame:
    """Derive mapping keys and hierarchy levels from the chart of accounts, keeping duplicates."""
    subgroup = F.coalesce("functional_line", F.lit(UNMAPPED))
    functional_line = F.lower(subgroup)
    account_group = (
        F.when(functional_line == "cost of sales", COST_OF_SALES)
        .when(functional_line.isin(*OPERATING_LINES), OPERATING_EXPENSES)
        .when(functional_line.contains("revenue"), REVENUE)
        .otherwise(subgroup)
    )
    return account_map.select(
        F.trim("account_number").alias("key_number"),
        F.col("department").alias("key_department"),
        F.col("account_type").alias("key_type"),
        account_group.alias("account_group"),
        subgroup.alias("subgroup"),
        F.col("account_rollup").alias("branch"),
        "department",
        "account_name",
        "account_number",
    )


def join_account_hierarchy(postings: DataFrame, account_map: DataFrame) -> DataFrame:
    """Left join postings to the account hierarchy on the mapping key and add `signed_amount`.

    The sources store both income and cost as positive amounts; the statement negates everything
    except revenue. Duplicate keys in the chart of accounts fan a posting out to one row per match.
    """
    joined_postings = postings.join(
        build_account_hierarchy(account_map), list(MAPPING_KEY), "left"
    ).fillna(UNMAPPED, ["account_group", "subgroup", "branch", "department"])
    amount = F.col("amount")
    signed_amount = F.when(F.col("account_group") == REVENUE, amount).otherwise(-amount)
    return joined_postings.withColumn("signed_amount", signed_amount).drop(
        "amount", *MAPPING_KEY
    )


def classify(
    ledger_lines: DataFrame,
    account_map: DataFrame,
    carry: Sequence[str] = ("line_id", "post_date", "loaded_at", "counterparty"),
) -> DataFrame:
    """Classify ledger lines, returning `LINE_COLUMNS`, `post_date` and `loaded_at` by default.

    A line's fiscal year comes from its source export. `raw_month` is the month of its posting
    date, and `post_month` is that month clamped to the fiscal year. `carry` lists the columns to
    pass through unchanged.
    """
    raw_month = F.last_day("post_date")

    def extract_department_level(level: int) -> Column:
        level_name = extract_path_level("department_path", DEPARTMENT_SEPARATOR, level)
        return F.coalesce(level_name, F.lit(NO_LEVEL))

    postings = ledger_lines.select(
        *carry,
        "amount",
        F.col("export_year").alias("fiscal_year"),
        raw_month.alias("raw_month"),
        clamp_to_fiscal_year(raw_month, F.col("export_year")).alias("post_month"),
        F.col("subsidiary").alias("entity"),
        extract_department_level(2).alias("sub_department"),
        extract_department_level(3).alias("sales_category"),
        *build_ledger_mapping_key(),
    )
    return join_account_hierarchy(postings, account_map)


def classify_closed(
    ledger_lines: DataFrame, account_map: DataFrame, as_of: date
) -> DataFrame:
    """Classify the lines dated in closed months. The date filter is pushed down to the scan."""
    return classify(_filter_closed_months(ledger_lines, as_of), account_map)


def ledger_totals(ledger_lines: DataFrame, as_of: date) -> DataFrame:
    """Pre-aggregate closed-month ledger lines by the values that determine their classification.

    The result has fewer rows than the ledger and fewer columns than `classify` returns. It is
    sorted within partitions because rows clustered by account compress well in files and shuffles.
    """
    group_exprs = {
        "account_label": F.substring_index("account_label", " ", 1),
        **{
            name: F.col(name)
            for name in (
                "account_type",
                "department_leaf",
                "department_path",
                "subsidiary",
            )
        },
        "export_year": F.col("export_year"),
        "post_date": F.last_day("post_date"),
    }
    return (
        _filter_closed_months(ledger_lines, as_of)
        .groupBy(*(expr.alias(name) for name, expr in group_exprs.items()))
        .agg(F.sum("amount").alias("amount"))
        .sortWithinPartitions(*group_exprs)
    )


def _filter_closed_months(ledger_lines: DataFrame, as_of: date) -> DataFrame:
    return ledger_lines.filter(F.col("post_date") <= last_closed_month(as_of))
