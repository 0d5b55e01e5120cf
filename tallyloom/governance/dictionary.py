"""Build the data dictionary for stored datasets."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.functions.measures import safe_divide
from tallyloom.governance.profile import profile_columns
from tallyloom.plans.datasets import Dataset, get_source_tables
from tallyloom.sources.tables import Warehouse


def describe_datasets(warehouse: Warehouse, datasets: Sequence[Dataset]) -> DataFrame:
    """Return each column's position, data type, dataset lineage and profile statistics."""
    tables = {dataset.name: warehouse[dataset.name] for dataset in datasets}
    column_metadata = [
        {
            "table_name": dataset.name,
            "column_name": name,
            "position": position,
            "data_type": dtype,
            "source_tables": ", ".join(get_source_tables([dataset])),
        }
        for dataset in datasets
        for position, (name, dtype) in enumerate(tables[dataset.name].dtypes, start=1)
    ]
    metadata_df = warehouse.spark.createDataFrame(pa.Table.from_pylist(column_metadata))
    return metadata_df.join(
        profile_columns(tables), ["table_name", "column_name"], "left"
    ).select(
        *metadata_df.columns,
        "row_count",
        safe_divide("null_count", "row_count").alias("null_share"),
        "distinct_estimate",
    )
