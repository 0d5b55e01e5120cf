"""Helpers for building small DataFrames and inspecting results and query plans."""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyloom.session import session_settings
from tallyloom.sources.schemas import SCHEMAS


def create_df(spark: SparkSession, schema: str, *rows: dict | tuple) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Dates, timestamps and decimals may be strings."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    records_json = json.dumps(records, default=str)
    parsed = F.from_json(
        F.lit(records_json), ArrayType(struct_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def source_frame(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    return create_df(spark, SCHEMAS[table], *rows)


def values(rows: DataFrame, column: str, *order_by: str) -> list:
    return [
        row[0] for row in rows.orderBy(*order_by or [column]).select(column).collect()
    ]


def collect_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping `key` to each row's value or tuple of values. Keys must be unique."""
    collected = rows.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected
    }
    assert len(values_by_key) == len(collected), f"{key} repeats"
    return values_by_key


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles_with_column(rows: DataFrame, column: str) -> int:
    """Count the shuffles that include `column` when automatic broadcast joins are disabled."""
    spark = rows.sparkSession
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, no_broadcast_conf):
        execution = rows.select("*")._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    return sum(
        f"{column}#" in shuffle_input
        for shuffle_input in re.findall(r"\) Exchange\nInput (.*)", plan)
    )
