import logging
import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.definitions import build_sql_query
from tallyloom.finance import audits, counterparties, forecast, jobs, loads, statements
from tallyloom.finance.classification import classify
from tallyloom.finance.estimates import estimate_posting_quantiles
from tallyloom.functions.periods import month_ends
from tallyloom.plans.datasets import build_datasets
from tallyloom.sources.extracts import SourceError, validate_tables, read_table
from tallyloom.sources.tables import Warehouse
from tests.builders import collect_by_key, get_executed_plan, create_df, values
from tests.comparison import run_sql

AS_OF = date(2024, 10, 15)
FIRST_MONTH = date(2024, 7, 31)


def make_ledger_line(post_date, amount, **overrides) -> dict:
    return {
        "line_id": 1,
        "export_year": 2025,
        "post_date": post_date,
        "amount": amount,
        "subsidiary": "North",
        "counterparty": "CUST00001 Elm College",
        "account_label": "4000 Fees",
        "account_type": "Income",
        "loaded_at": "2024-08-01T02:00:00",
    } | overrides


def make_account(account_number, functional_line) -> dict:
    return {
        "account_number": account_number,
        "functional_line": functional_line,
        "account_name": "Fees",
        "account_type": "Income",
        "department": "- No Department -",
    }


@pytest.fixture(scope="module")
def chart(source):
    return source("account_map", make_account(" 4000", "Services REVENUE"))


def test_classify_signs_amounts_and_emits_one_row_per_matching_account(source):
    chart_df = source(
        "account_map",
        make_account("4000", "Recurring Revenue"),
        make_account("6000", "SALES EXPENSE"),
        make_account("6000", None),
    )
    labels = ["4000 Fees", "6000", " 4000 Fees"]
    ledger_df = source(
        "ledger_lines",
        *(make_ledger_line("2024-07-05", 10, account_label=x) for x in labels),
    )
    classified_df = classify(ledger_df, chart_df).select(
        "account_group", "account_number", "signed_amount"
    )
    assert set(map(tuple, classified_df.collect())) == {
        ("Revenue", "4000", 10),
        ("Operating Expenses", "6000", -10),
        ("Blank", "6000", -10),
        ("Blank", None, -10),
    }


def test_actuals_keep_clamped_months_separate_and_lag_by_row(source, chart):
    dates = ["2024-05-10", "2024-06-10", "2024-09-30", "2024-10-01", None]
    ledger_df = source(
        "ledger_lines", *(make_ledger_line(day, 10**n) for n, day in enumerate(dates))
    )
    statement_df = statements.build_actuals_statement(ledger_df, chart, AS_OF)
    assert collect_by_key(
        statement_df, "raw_month", "post_month", "amount", "prior_month_amount"
    ) == {
        date(2024, 5, 31): (FIRST_MONTH, 1, None),
        date(2024, 6, 30): (FIRST_MONTH, 10, 1),
        date(2024, 9, 30): (date(2024, 9, 30), 100, 10),
    }


def test_dense_statement_zeroes_unmapped_accounts_unless_keep_incomplete(source, chart):
    ledger_df = source(
        "ledger_lines", make_ledger_line("2024-08-02", 7, account_label="9900 Suspense")
    )
    default_df = statements.build_dense_statement(ledger_df, chart, AS_OF, FIRST_MONTH)
    with_incomplete_df = statements.build_dense_statement(
        ledger_df, chart, AS_OF, FIRST_MONTH, keep_incomplete=True
    )
    assert values(default_df, "amount", "post_month") == [0, 0, 0]
    assert values(with_incomplete_df, "amount", "post_month") == [0, -7, 0]


@pytest.mark.parametrize(
    ("by_calendar", "expected"),
    [(False, [None, 1, 2, 0, 0, 0]), (True, [None, None, 1, 2, 0, 0])],
)
def test_dense_prior_month_amounts_with_two_sub_departments(
    source, chart, by_calendar, expected
):
    ledger_df = source(
        "ledger_lines",
        make_ledger_line("2024-07-02", 1, department_path="Sales : East"),
        make_ledger_line("2024-07-02", 2, department_path="Sales : West"),
    )
    dense_df = statements.build_dense_statement(
        ledger_df, chart, AS_OF, FIRST_MONTH, by_calendar=by_calendar
    )
    assert (
        values(dense_df, "prior_month_amount", "post_month", "sub_department")
        == expected
    )


def test_statement_scans_ledger_once_with_predicate_pushdown(spark, small_extract):
    plan = get_executed_plan(jobs.income_statement_by_account(spark, small_extract))
    assert plan.count("LessThanOrEqual(post_date,2026-05-31)") == 1
    assert "counterparty" not in plan and "NestedLoop" not in plan


def test_reconciliation_fails_on_statement_mismatch(source, chart):
    ledger_df = source(
        "ledger_lines",
        make_ledger_line("2024-07-02", 5),
        make_ledger_line("2024-07-02", 3, subsidiary=None),
    )
    outcomes_df = audits.reconcile_statement(ledger_df, chart, AS_OF, FIRST_MONTH)
    assert collect_by_key(outcomes_df, "outcome", "amount") == {
        "reported": 5,
        "incomplete": 3,
    }
    mismatched_df = statements.build_dense_statement(
        ledger_df, chart, AS_OF, FIRST_MONTH, keep_incomplete=True
    )
    with pytest.raises(audits.ReconciliationError, match="-3.00 in 2025"):
        audits.validate_reconciliation(outcomes_df, mismatched_df)


def test_credits_and_receipts_settle_oldest_bills_first(source):
    ledger_df = source(
        "ledger_lines",
        make_ledger_line("2024-01-01", 100),
        make_ledger_line("2024-01-01", 100),
        make_ledger_line("2024-09-14", 50, line_id=2),
        make_ledger_line("2024-09-15", 20, line_id=3),
        make_ledger_line("2024-10-01", -30, line_id=4),
        make_ledger_line("2024-10-16", 999, line_id=5),
    )
    receipts_df = source("ledger_lines", make_ledger_line("2024-10-02", 80))
    aging_df = counterparties.compute_receivables_aging(
        ledger_df, AS_OF, receipts=receipts_df
    )
    aging_cols = ("open_amount", "not_due", "overdue_1_30", "overdue_over_90")
    assert collect_by_key(aging_df, "customer_name", *aging_cols) == {
        "Elm College": (60, 20, 40, 0)
    }


def test_load_statement_csv_rejects_empty_directory(spark, tmp_path):
    with pytest.raises(SourceError, match="no CSV files"):
        loads.load_statement_csv(spark, str(tmp_path))


def test_approx_quantiles_are_within_rank_tolerance(spark, large_extract):
    reference_table = run_sql(
        f"""SELECT fiscal_year, account_group, account_number, list_sort(list(abs(signed_amount)))
        FROM ({build_sql_query("ledger_classified")})
        WHERE signed_amount IS NOT NULL GROUP BY ALL""",
        large_extract,
    )
    amounts_by_key = {
        tuple(key): amounts
        for *key, amounts in map(dict.values, reference_table.to_pylist())
    }
    estimates = jobs.approx_posting_quantiles(spark, large_extract).collect()
    assert len(estimates) == len(amounts_by_key)
    for row in estimates:
        sorted_amounts = amounts_by_key[row[:3]]
        assert row.lines == len(sorted_amounts) and row.p50 <= row.p90 <= row.p99
        for estimate, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = max(1, math.ceil((q - 0.005) * row.lines - 1))
            assert (
                estimate
                in sorted_amounts[
                    min_rank - 1 : math.floor((q + 0.005) * row.lines + 1)
                ]
            )


def test_approx_customer_counts_are_within_tolerance(spark, large_extract):
    reference_table = run_sql(
        f"""SELECT DISTINCT entity, post_month,
            count(DISTINCT counterparty) OVER (PARTITION BY entity, post_month) AS in_month,
            count(DISTINCT counterparty) OVER (PARTITION BY entity
                ORDER BY 12 * year(post_month) + month(post_month) RANGE 11 PRECEDING) AS in_year
        FROM ({build_sql_query("closed_postings")})
        WHERE account_group = 'Revenue' AND counterparty <> ''""",
        large_extract,
    )
    estimates = jobs.approx_active_customers(spark, large_extract).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        (entity, month): pytest.approx(counts, rel=0.05, abs=2)
        for entity, month, *counts in map(dict.values, reference_table.to_pylist())
    }


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    months = month_ends(date(2023, 7, 1), date(2026, 5, 1))
    seasonal = [
        round(500 + 3 * t + 80 * math.sin((t + 2) * math.pi / 6), 2) for t in range(35)
    ]
    series = {
        "wave": seasonal,
        "then broken": seasonal[:29] + [-1] * 6,
        None: [0] * 29 + [9] * 6,
    }
    rows = (
        (key, month, Decimal(str(amount)))
        for key, amounts in series.items()
        for month, amount in zip(months, amounts, strict=True)
    )
    amounts_df = create_df(
        spark, "key string, post_month date, amount decimal(28,2)", *rows
    )
    forecast_df = forecast.predict(amounts_df, ["key"], months, 6)
    predictions = values(forecast_df, "forecast_amount", "key", "post_month")
    assert predictions[:6] == [0] * 6
    assert (
        predictions[6:12] == predictions[12:] == pytest.approx(seasonal[29:], abs=0.02)
    )
    with pytest.raises(ValueError, match="2 months of history"):
        forecast.predict(amounts_df, ["key"], months[:8], 6)


def test_forecast_beats_baseline_on_holdout_months(spark, large_extract, tmp_path):
    jobs.income_statement_forecast(spark, large_extract, str(tmp_path))
    report_df = Warehouse(spark, str(tmp_path))["income_statement_forecast_error"]
    assert report_df.first().error_ratio <= 0.9


def test_backdated_outlook_matches_forecast_backtest(spark, small_extract):
    outlook_df = jobs.income_statement_outlook(
        spark, small_extract, as_of=date(2025, 12, 1)
    )
    backtest_df = jobs.income_statement_forecast(spark, small_extract).drop(
        "actual_amount"
    )
    is_nonzero = F.col("forecast_amount") != 0
    assert set(outlook_df.filter(is_nonzero).collect()) == set(
        backtest_df.filter(is_nonzero).collect()
    )


def test_insufficient_history_raises_without_model_fallback(spark):
    months = month_ends(date(2023, 7, 1), date(2024, 12, 1))
    rows = (("rising", month, 10 * step) for step, month in enumerate(months))
    amounts_df = create_df(
        spark, "key string, post_month date, amount decimal(28,2)", *rows
    )
    with pytest.raises(
        ValueError, match="17 months of history; the seasonal model needs 18"
    ):
        forecast.predict(amounts_df, ["key"], months, 1)
    for model, expected in (("trend", 170), ("level", 80)):
        forecast_df = forecast.predict(amounts_df, ["key"], months, 1, model)
        assert values(forecast_df, "forecast_amount") == pytest.approx([expected])


@pytest.mark.parametrize("amount", ["99999999999999.99", "-9999999999999999.99"])
def test_quantiles_preserve_decimal_precision_for_large_amounts(source, chart, amount):
    row = estimate_posting_quantiles(
        source("ledger_lines", make_ledger_line("2024-07-05", amount)), chart
    ).first()
    assert row.p50 == row.p99 == abs(Decimal(amount))


def test_undated_bills_are_reported_and_settled_last(source):
    rows = [
        make_ledger_line(None, 100),
        make_ledger_line("2024-10-01", 50, line_id=2),
        make_ledger_line(None, -70, line_id=3),
    ]
    aging_df = counterparties.compute_receivables_aging(
        source("ledger_lines", *rows), AS_OF
    )
    assert collect_by_key(aging_df, "entity", "open_amount", "not_due", "undated") == {
        "North": (80, 0, 80)
    }


@pytest.mark.parametrize("split", [False, True])
def test_invalid_records_are_quarantined_in_single_csv_scan(
    spark, source, tmp_path, written_plans, split
):
    header = ",".join(source("ledger_lines").drop("export_year").columns)
    # Synthetic test data with deliberately invalid records.
    records = [
        "1,2024-08-01,,,,,,,5,",
        "2,2024-08-01,,,,,,,n/a,",
        "three,2024-08-01,,,,,,,6,",
    ]
    export_dir = tmp_path / f"{loads.EXPORT_PREFIX}2025"
    export_dir.mkdir()
    (export_dir / "lines.csv").write_text("\n".join([header, *records, ""]))
    summary_df = loads.load_ledger_exports(
        spark, str(tmp_path), f"{tmp_path}/out", single_line=split
    )
    assert collect_by_key(summary_df, "outcome", "amount") == {
        "loaded": 5,
        "no_amount": None,
        "malformed": 6,
    }
    quarantine_df = Warehouse(spark, f"{tmp_path}/out")[loads.QUARANTINE_TABLE]
    assert [
        record.strip() for record in values(quarantine_df, loads.RAW_RECORD)
    ] == records[1:]
    assert "".join(written_plans).count("] csv") == 1


def test_dense_job_forwards_statement_options(spark, extract):
    amounts_by_path = {"Sales : East": 1, "Sales : West": 2}
    ledger_rows = [
        make_ledger_line("2024-07-02", amount, department_path=path)
        for path, amount in amounts_by_path.items()
    ]
    source_dir = extract(ledger_lines=ledger_rows, account_map=[])
    options = {"as_of": AS_OF, "first_month": FIRST_MONTH, "keep_incomplete": True}
    dense_df = jobs.income_statement_dense(
        spark, source_dir, by_calendar=True, **options
    )
    prior_amounts = values(
        dense_df, "prior_month_amount", "post_month", "sub_department"
    )
    assert prior_amounts == [None, None, -1, -2, 0, 0]


def test_actuals_and_dense_statements_share_one_ledger_scan(
    spark, extract, written_plans
):
    ledger_rows = [
        make_ledger_line("2024-07-02", 1, department_path="Sales : East"),
        make_ledger_line(
            "2024-07-09",
            2,
            department_path="Sales : East",
            account_label="4000 Old name",
        ),
        make_ledger_line("2024-07-31", 4, department_path="Support : East"),
        make_ledger_line("2024-10-01", 8),
    ]
    source_dir = extract(
        ledger_lines=ledger_rows, account_map=[make_account("4000", "Revenue")] * 2
    )
    datasets = [jobs.ACTUALS_STATEMENT, jobs.DENSE_STATEMENT]
    warehouse = build_datasets(
        spark, datasets, source_dir, None, {"as_of": AS_OF, "first_month": FIRST_MONTH}
    )
    assert (
        sum("line_id" in plan and "Relation [" in plan for plan in written_plans) == 1
    )
    assert values(warehouse["income_statement_actuals"], "amount") == [14]
    assert values(warehouse["income_statement_dense"], "amount", "post_month") == [
        14,
        0,
        0,
    ]


def test_dense_statement_partition_count_scales_with_ledger_size(
    spark, source, chart, monkeypatch
):
    monkeypatch.setattr(statements, "TOTALS_PER_TASK", 2)
    parallelism = spark.sparkContext.defaultParallelism
    for num_partitions in (parallelism, 3 * parallelism):
        rows = [
            make_ledger_line("2024-07-02", 1, subsidiary=f"Entity {n}")
            for n in range(2 * num_partitions)
        ]
        ledger_df = source("ledger_lines", *rows)
        dense_df = statements.build_dense_statement(
            ledger_df, chart, AS_OF, FIRST_MONTH
        )
        assert dense_df.rdd.getNumPartitions() == num_partitions
        assert values(dense_df, "amount") == [0] * 2 * len(rows) + [1] * len(rows)
