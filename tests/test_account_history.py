from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyloom.sales import history, jobs
from tallyloom.sources.tables import Warehouse
from tests.builders import collect_by_key, create_df

MARCH, JUNE, SEPTEMBER, DECEMBER = (date(2025, month, 30) for month in (3, 6, 9, 12))

EXTRACTS = {
    MARCH: [("elm", "Al", 50), ("oak", None, None), ("ash", "Al", 1)],
    JUNE: [("elm", "Al", 50), ("oak", None, None)],
    SEPTEMBER: [("elm", "Bo", 50), ("oak", None, 3), ("ash", "Al", 1)],
    DECEMBER: [],
}


def make_accounts_df(spark, extract_date: date):
    schema = "account_id string, account_owner_name string, health_score double"
    return create_df(spark, schema, *EXTRACTS[extract_date])


def test_incremental_loads_track_trend_and_preserve_history(spark, extract, tmp_path):
    def load_extract(extract_date: date, score: int) -> dict:
        deal = {
            "account_id": "elm",
            "account_is_test": "false",
            "account_health_score": score,
        }
        source_dir = extract(opportunities=[deal])
        history_df = jobs.customer_health_history(
            spark, source_dir, str(tmp_path), extract_date=extract_date
        )
        return collect_by_key(history_df, "valid_from", "health_score", "trend")

    assert load_extract(MARCH, 50) == {MARCH: (50, "first")}
    load_extract(JUNE, 70)
    expected = {
        MARCH: (50, "first"),
        JUNE: (70, "improving"),
        SEPTEMBER: (60, "declining"),
    }
    assert load_extract(SEPTEMBER, 60) == load_extract(JUNE, 70) == expected


@pytest.mark.parametrize(
    "order", [list(EXTRACTS), [DECEMBER, MARCH, SEPTEMBER, JUNE, MARCH]]
)
def test_validity_periods_are_independent_of_load_order(spark, tmp_path, order):
    for extract_date in order:
        history_df = history.load_account_extract(
            make_accounts_df(spark, extract_date), extract_date, str(tmp_path)
        )
    assert sorted(map(tuple, history_df.collect())) == [
        ("ash", MARCH, JUNE, "Al", 1, None, "first"),
        ("ash", SEPTEMBER, DECEMBER, "Al", 1, 1, "steady"),
        ("elm", MARCH, SEPTEMBER, "Al", 50, None, "first"),
        ("elm", SEPTEMBER, DECEMBER, "Bo", 50, 50, "steady"),
        ("oak", MARCH, SEPTEMBER, None, None, None, "first"),
        ("oak", SEPTEMBER, DECEMBER, None, 3, None, "unknown"),
    ]
    june_df = history.get_accounts_as_of(history_df, JUNE)
    assert collect_by_key(june_df, "account_id", "account_owner_name") == {
        "elm": "Al",
        "oak": None,
    }


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("history")
    original_rows = set(
        history.merge_extract(table, make_accounts_df(spark, MARCH), MARCH).collect()
    )
    failing_df = make_accounts_df(spark, JUNE).filter(
        F.assert_true(F.col("account_id") == "elm").isNull()
    )
    with pytest.raises(PySparkException):
        history.merge_extract(table, failing_df, JUNE)
    assert set(table.read().collect()) == original_rows and table.notes() == {
        "extracts": ["2025-03-30"]
    }
