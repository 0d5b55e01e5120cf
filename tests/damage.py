"""Generate a corrupted copy of an extract that still satisfies the source systems' guarantees."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.sources.schemas import SCHEMAS

# Non-nullable columns, including each table's key. These are never corrupted.
PROTECTED_COLUMNS = {
    "ledger_lines": ("line_id", "export_year", "loaded_at"),
    "plan_figures": ("sheet",),
    "opportunities": (
        "opportunity_id",
        "opportunity_full_id",
        "close_date",
        "created_at",
    ),
    "opportunity_lines": ("line_item_id", "opportunity_id"),
    "account_cases": ("case_number",),
    "timesheets": ("timesheet_id", "loaded_at"),
    "work_items": ("work_item_id", "item_kind"),
    "service_directory": ("entry_id", "entry_kind"),
    "job_postings": ("job_id",),
    "applications": ("application_id", "candidate_id"),
    "receivable_entries": ("entry_id", "loaded_at"),
}

TABLES_ALLOWING_DUPLICATES = (
    "ledger_lines",
    "account_map",
    "budget_sheet",
    "plan_figures",
    "timesheets",
    "applications",
    "receivable_entries",
)

# To simulate skew, a third of the rows get the same value in each of these columns.
SKEWED_COLUMNS = (
    "subsidiary",
    "counterparty",
    "account_short_name",
    "work_item_id",
    "job_id",
)

# Synthetic strings that exercise edge cases in matching, splitting and quoting.
EDGE_CASE_STRINGS = (
    "",
    " ",
    'a "b", \\c\n#d',
    "CUST1",
    " : : x : ",
    "Żółć 確認 🙂",
    " TRUE ",
    "N/A",
)


def write_corrupted_copy(source_dir: str, output_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        corrupted = [
            _corrupt_row(row, rows[0], PROTECTED_COLUMNS.get(name, ())) for row in rows
        ]
        if name in TABLES_ALLOWING_DUPLICATES:
            corrupted += corrupted[::17] + [corrupted[1]] * (len(rows) // 20)
        pq.write_table(
            pa.Table.from_pylist(corrupted, table.schema),
            output_dir / f"{name}.parquet",
        )


def _corrupt_row(
    row: dict, hot_values: dict, protected_columns: tuple[str, ...]
) -> dict:
    # Seed with the row's content so that duplicates are corrupted identically and stay duplicates.
    rng = random.Random(repr(row))
    corrupted = dict(row)
    for column, value in row.items():
        if column not in protected_columns:
            use_hot_value = column in SKEWED_COLUMNS and rng.random() < 1 / 3
            corrupted[column] = (
                hot_values[column] if use_hot_value else _corrupt_value(value, rng)
            )
    return corrupted


def _corrupt_value(value, rng: random.Random):
    draw = rng.random()
    if draw < 0.03:
        return None
    if isinstance(value, dict):
        return {field: _corrupt_value(item, rng) for field, item in value.items()}
    if isinstance(value, list):
        return [_corrupt_value(item, rng) for item in value + value[: draw < 0.2]]
    if isinstance(value, str) and draw < 0.05:
        return rng.choice([*EDGE_CASE_STRINGS, value.upper(), f" {value} "])
    return value
