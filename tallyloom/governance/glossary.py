"""Conform column names and value formats across datasets using a shared glossary."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import quoted
from tallyloom.operators.reshape import union_by_name
from tallyloom.plans.datasets import MAX_CONCURRENT_BUILDS
from tallyloom.sources.tables import Warehouse


@dataclass(frozen=True)
class Glossary:
    """Canonical column names and value formats.

    `names` maps exact source column names to canonical names, with per-dataset overrides in
    `exceptions`. `forms` maps canonical names to functions that normalize the column's values.
    """

    names: Mapping[str, str]
    forms: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    exceptions: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def renaming(self, dataset: str, columns: list[str]) -> dict[str, str]:
        canonical_names = {**self.names, **self.exceptions.get(dataset, {})}
        rename_map = {column: canonical_names.get(column, column) for column in columns}
        name_counts = Counter(name.lower() for name in rename_map.values())
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(
                f"several columns of {dataset} would be named {', '.join(duplicates)}"
            )
        return rename_map

    def conform(self, dataset: str, df: DataFrame) -> DataFrame:
        renamed_df = df.toDF(*self.renaming(dataset, df.columns).values())
        to_normalize = (name for name in renamed_df.columns if name in self.forms)
        return renamed_df.withColumns(
            {n: self.forms[n](F.col(quoted(n))) for n in to_normalize}
        )

    def report(
        self, dataset: str, source_columns: list[str], conformed_df: DataFrame
    ) -> DataFrame:
        """Report each column's old and new name, non-null count and, if normalized, min and max."""

        def build_agg_expr(agg_func: str, name: str) -> str:
            return (
                f"string({agg_func}({quoted(name)}))"
                if name in self.forms
                else "string(NULL)"
            )

        names = conformed_df.columns
        stats_df = conformed_df.selectExpr(
            "count(*) AS row_count",
            f"array({', '.join(f'count({quoted(name)})' for name in names)}) AS filled",
            *(
                f"array({', '.join(build_agg_expr(f, n) for n in names)}) AS {f}"
                for f in ("min", "max")
            ),
        )
        column_index = F.col("place")
        return stats_df.select(
            "*", F.posexplode("filled").alias("place", "filled_rows")
        ).select(
            F.lit(dataset).alias("dataset"),
            F.lit(source_columns)[column_index].alias("source_column"),
            F.lit(names)[column_index].alias("column_name"),
            "row_count",
            "filled_rows",
            F.col("min")[column_index].alias("least_value"),
            F.col("max")[column_index].alias("greatest_value"),
        )


def conform_tables(
    warehouse: Warehouse, datasets: Sequence[str], glossary: Glossary
) -> DataFrame:
    """Write each conformed table to `conformed_<name>` and their report to `conformed_columns`.

    Nothing is written if renaming would produce duplicate column names in any table.
    """
    source_dfs = {name: warehouse[name] for name in datasets}
    conformed_dfs = {
        name: glossary.conform(name, df) for name, df in source_dfs.items()
    }

    def write_and_report(name: str) -> DataFrame:
        stored_df = warehouse.table(f"conformed_{name}").replace(conformed_dfs[name])
        return glossary.report(name, source_dfs[name].columns, stored_df)

    with ThreadPoolExecutor(MAX_CONCURRENT_BUILDS) as pool:
        wrap_target = inheritable_thread_target(warehouse.spark)
        futures = [
            pool.submit(wrap_target(write_and_report), name) for name in conformed_dfs
        ]
    return warehouse.table("conformed_columns").replace(
        union_by_name(future.result() for future in futures)
    )


_MONTH_COLUMNS = ("post_month", "plan_month", "budget_month", "close_month")
_LEDGER_ACCOUNT_COLUMNS = ("account_name", "account_number", "account_type")

COMPANY_GLOSSARY = Glossary(
    names={
        "subsidiary": "entity",
        "functional_line": "subgroup",
        "account_rollup": "branch",
        "manager_name": "work_item_manager_name",
        **{name: f"ledger_{name}" for name in _LEDGER_ACCOUNT_COLUMNS},
        **dict.fromkeys(_MONTH_COLUMNS, "report_month"),
    },
    forms={
        "report_month": lambda month: F.last_day(month.cast("date")),
        "fiscal_year": lambda year: F.regexp_replace(
            year.cast("string"), "^FY", ""
        ).cast("int"),
    },
    # In the sales dataset, "account" means a customer rather than a ledger account.
    exceptions={
        "opportunities_with_products": {name: name for name in _LEDGER_ACCOUNT_COLUMNS}
    },
)
