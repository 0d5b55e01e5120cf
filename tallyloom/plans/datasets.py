"""Define published datasets and build them in dependency order."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom import __version__
from tallyloom.operators.reshape import move_columns_to_end
from tallyloom.sources.extracts import compute_file_signatures, read_table
from tallyloom.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

# Maximum number of independent datasets to build in parallel.
MAX_CONCURRENT_BUILDS = 8


@dataclass(frozen=True)
class Dataset:
    """Definition of a warehouse table and how to build it.

    `build` takes one DataFrame per input (a source table name or another dataset), followed by
    `parameters` as keyword arguments. `order` lists the output sort columns, with a leading "-"
    for descending. `partition_by` partitions the files by a column that readers filter on.
    `reports` are tables of findings, written along with this one. `varying` lists the string
    columns that usually differ between adjacent rows in `order`; it is only a sort optimization.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str | Dataset, ...]
    parameters: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    partition_by: str | None = None
    reports: tuple[Dataset, ...] = ()
    varying: tuple[str, ...] = ()

    @property
    def upstream(self) -> list[Dataset]:
        return [dep for dep in self.inputs if isinstance(dep, Dataset)]

    def table(self, warehouse: Warehouse) -> Table:
        if self.partition_by:
            return warehouse.partitioned(self.name, self.partition_by)
        return warehouse.table(self.name)

    def deliver(self, warehouse: Warehouse) -> DataFrame:
        """Read the table sorted by `order`. Downstream datasets avoid the cost of this sort."""
        df = warehouse[self.name]
        return move_columns_to_end(
            apply_sort_order(move_columns_to_end(df, *self.varying), self.order),
            *df.columns,
        )


def apply_sort_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    sort_keys = [
        F.desc(key[1:]) if key.startswith("-") else F.asc(key) for key in order
    ]
    return df.orderBy(*sort_keys) if sort_keys else df


def sort_topologically(datasets: Iterable[Dataset]) -> list[Dataset]:
    """Return the datasets, their dependencies and reports, deduplicated and in dependency order."""
    ordered: dict[str, Dataset] = {}
    for dataset in datasets:
        required = [
            *sort_topologically(dataset.upstream),
            dataset,
            *sort_topologically(dataset.reports),
        ]
        ordered |= {item.name: item for item in required}
    return list(ordered.values())


def get_source_tables(datasets: Iterable[Dataset]) -> list[str]:
    inputs = (dep for dataset in sort_topologically(datasets) for dep in dataset.inputs)
    return sorted({dep for dep in inputs if isinstance(dep, str)})


def build_datasets(
    spark: SparkSession,
    datasets: Sequence[Dataset],
    source_dir: str,
    output_dir: str | None,
    parameters: Mapping[str, Any],
    rebuild: Iterable[Dataset] = (),
) -> Warehouse:
    """Refresh the datasets and their upstream dependencies in `output_dir`.

    Each table is committed together with a fingerprint of its source files and parameters.
    A table with an unchanged fingerprint is skipped unless it is listed in `rebuild`, so an
    interrupted run can be resumed by rerunning it.
    """
    warehouse = Warehouse(spark, output_dir)
    # A scratch warehouse starts empty and is never reused, so skip listing the source files.
    signatures = (
        compute_file_signatures(spark, source_dir, get_source_tables(datasets))
        if output_dir
        else {}
    )
    rebuild_names = {dataset.name for dataset in rebuild}

    def build_dataset(dataset: Dataset) -> None:
        table = dataset.table(warehouse)
        fingerprint = _compute_fingerprint(dataset, signatures, parameters)
        if (
            dataset.name not in rebuild_names
            and table.notes().get("fingerprint") == fingerprint
        ):
            log.info("%s is up to date", dataset.name)
            return
        input_dfs = [
            (
                read_table(spark, source_dir, dep)
                if isinstance(dep, str)
                else warehouse[dep.name]
            )
            for dep in dataset.inputs
        ]
        df = dataset.build(
            *input_dfs, **{name: parameters[name] for name in dataset.parameters}
        )
        table.replace(df, {"fingerprint": fingerprint})
        log.info("stored %s", dataset.name)

    _build_concurrently(spark, sort_topologically(datasets), build_dataset)
    for dataset in datasets:
        for report in dataset.reports:
            warn_on_findings(report.table(warehouse))
    return warehouse


def publish(
    spark: SparkSession,
    dataset: Dataset,
    source_dir: str,
    output_dir: str | None,
    **parameters: Any,
) -> DataFrame:
    """Refresh a dataset's dependencies, overwrite its table, and return the sorted rows."""
    warehouse = build_datasets(
        spark, [dataset], source_dir, output_dir, parameters, rebuild=[dataset]
    )
    return dataset.deliver(warehouse)


def warn_on_findings(report: Table) -> None:
    """Log a warning if the report table is not empty."""
    if finding_count := report.read().count():
        log.warning("%d rows to review in %s", finding_count, report.path)


def _build_concurrently(
    spark: SparkSession,
    datasets: Iterable[Dataset],
    build_fn: Callable[[Dataset], None],
) -> None:
    """Build each dataset as soon as its dependencies succeed; raise the first failure."""
    futures: dict[str, Future[bool]] = {}

    def build_when_ready(dataset: Dataset) -> bool:
        upstream_futures = [futures[dep.name] for dep in dataset.upstream]
        is_ready = all(
            not future.exception() and future.result() for future in upstream_futures
        )
        if is_ready:
            build_fn(dataset)
        return is_ready

    pool = ThreadPoolExecutor(MAX_CONCURRENT_BUILDS)
    try:
        for dataset in sorted(datasets, key=_depth):
            build_in_caller_job_group = inheritable_thread_target(spark)(
                build_when_ready
            )
            futures[dataset.name] = pool.submit(build_in_caller_job_group, dataset)
        for future in futures.values():
            future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def _depth(dataset: Dataset) -> int:
    return 1 + max(map(_depth, dataset.upstream), default=0)


def _compute_fingerprint(
    node: str | Dataset, signatures: Mapping[str, int], parameters: Mapping[str, Any]
) -> str:
    if isinstance(node, str):
        return str(signatures.get(node))
    input_hashes = [
        _compute_fingerprint(dep, signatures, parameters) for dep in node.inputs
    ]
    param_values = [parameters[name] for name in node.parameters]
    return hashlib.sha256(
        repr((__version__, node.name, input_hashes, param_values)).encode()
    ).hexdigest()
