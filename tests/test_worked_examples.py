"""End-to-end report tests on a small company dataset with hand-calculated expected values."""

from datetime import date
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tallyloom.finance import jobs as finance
from tallyloom.sales import jobs as sales
from tallyloom.scorecard import jobs as scorecard
from tallyloom.services import jobs as services
from tallyloom.services.columns import NO_DATA
from tallyloom.sources.tables import Warehouse
from tests.builders import collect_by_key, values

JULY = date(2024, 7, 31)
AUGUST = date(2024, 8, 31)
SEPTEMBER = date(2024, 9, 30)
QUARTER_PARAMS = {"as_of": date(2024, 10, 15), "first_month": JULY}
PLAN_JULY, PLAN_AUGUST, PLAN_SEPTEMBER = (date(2025, month, 1) for month in (7, 8, 9))


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def collect_sorted_rows(df, columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(columns.split()).collect()), key=repr)


def md5_hex(text: str) -> str:
    return md5(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def company(extract) -> str:
    ledger_defaults = {"account_type": "Income", "subsidiary": "North"}
    project_defaults = {"item_kind": "Project", "services_net_currency": "EUR"}
    return extract(
        ledger_lines=table(
            "line_id post_date account_label amount subsidiary loaded_at",
            (1, "2024-06-20", "4000 Fees", 7),
            (2, "2024-07-05", "4000 Fees", 93),
            (3, "2024-07-09", "4000 Fees", 100, "North", "2024-10-02T02:00:00"),
            (4, "2024-07-10", "5000 Hosting", 25),
            (4, "2024-07-10", "5000 Hosting", 25),
            (5, "2024-09-01", "4000 Fees", 60, "South"),
            (6, "2024-09-02", "9900 Suspense", 4),
            **ledger_defaults,
            export_year=2025,
            counterparty="CUST00001 Elm College",
            loaded_at="2024-08-01T02:00:00",
        ),
        account_map=table(
            "account_number functional_line",
            ("4000", "Recurring Revenue"),
            ("5000", "Sales Expense"),
            account_type="Income",
            department="- No Department -",
        ),
        budget_sheet=table(
            "account_number department m_2024_07 m_2024_10",
            ("4000 ", None, 160, 5),
            ("5000", "- No Department -", 40),
            **ledger_defaults,
        ),
        plan_figures=table(
            "sheet period_date amount metric",
            ("operational_actual", "2025-07-20", 10, "Team NPS"),
            ("operational_actual", "2025-08-20", 20, "Team NPS"),
            ("operational_actual", "2025-09-20", 30, "Team NPS"),
            ("monthly_target", "2025-07-02", 1250, "Software Bookings"),
            ("monthly_target", "2025-08-02", 1, "Team NPS"),
            ("monthly_target", "2025-08-03", 2, "Team NPS"),
            ("quarterly_target", "2025-09-30", 31, "Team NPS"),
        )
        + table(
            "period_date arr_type amount",
            ("2026-04-30", "Ending ARR", 95),
            ("2026-05-01", "Beginning ARR", 100),
            ("2026-05-02", "Upsell", 30),
            ("2026-05-03", "Lost", -10),
            ("2026-05-31", "Ending ARR", 122),
            sheet="arr_actual",
            account_id="elm",
        ),
        opportunities=table(
            "opportunity_id stage total_amount age_days primary_lost_reason close_date",
            ("a", "Closed Won", 1000, 10),
            ("b", "Closed Won", 200, 40),
            ("c", "Closed Lost", 9, 1, "Timing"),
            ("d", "Closed Lost", 9, 1, "Price"),
            ("e", "Closed Won", 300, 5, None, "2025-06-30"),
            close_date="2025-07-01",
            account_id="elm",
            account_name="Elm College",
            account_is_test="false",
            record_type_name="New Business",
            order_type="New",
            total_revenues=80,
            total_software_net=500,
        ),
        opportunity_lines=table(
            "line_item_id opportunity_id product_name total_price_net opportunity_close_date",
            ("a1", "a", "Portal", 300),
            ("a2", "a", "Forms", 700),
            ("b1", "b", "Portal", 200),
            ("e1", "e", "Portal", 300, "2025-06-30"),
            opportunity_close_date="2025-07-01",
            product_family="Software",
        ),
        account_cases=[],
        timesheets=table(
            "timesheet_id work_item_id duration_value price_value charged created_on comment_text",
            ("1", "build", 6, 50, "Yes", "2026-04-10T09:00:00", "done"),
            ("2", "admin", 2, 20, None, "2026-04-20T09:00:00", " "),
            ("3", "build", 4, 30, "no", "2026-05-20T09:00:00"),
            ("4", "other", 1, 15, "no"),
            loaded_at="2026-06-01T03:00:00",
            billing_rate_currency="EUR",
            cost_value=10,
            reported_by_id="al",
        ),
        work_items=table(
            "work_item_id project_id item_name billable phase_id actual_cost_value manager_id",
            ("build", "p", "Build", "true", "/Phase/Rework 2", 8, "bo"),
            ("admin", "p", "Admin", "false", None, 1),
            ("other", "q", "Other"),
            item_kind="Task",
            actual_cost_currency="EUR",
        )
        + table(
            "work_item_id services_net_value remaining_hours customer_links",
            ("p", 300, 9, [{"link_id": "L1", "customer_id": "c"}]),
            ("q", 10),
            **project_defaults,
        ),
        service_directory=table(
            "entry_id entry_kind display_name currency_symbol conversion_rate",
            ("al", "User", "Al"),
            ("bo", "User", "Bo"),
            ("c", "Customer", " ELM college"),
            ("r", "Rate", None, "EUR", 2),
        ),
        job_postings=table(
            "job_id department is_template openings",
            (
                1,
                "Support",
                "false",
                [{"opening_id": 1, "opened_at": "2024-07-01T09:00:00"}],
            ),
        ),
        applications=table(
            "application_id applied_at",
            *enumerate(f"2024-{month}-05T09:00:00" for month in ("07", "07", "08")),
            job_id=1,
            candidate_id=1,
        ),
    )


def test_income_statement_by_account_and_summary(spark, company):
    statement = finance.income_statement_by_account(spark, company, **QUARTER_PARAMS)
    fees = statement.filter("entity = 'North' AND account_number = '4000'")
    assert collect_by_key(
        fees, "post_month", "amount", "prior_month_amount", "trailing_3_avg"
    ) == {
        JULY: (200, None, None),
        AUGUST: (0, 200, 200),
        SEPTEMBER: (0, 0, 100),
    }
    consolidated_df = finance.profit_and_loss_summary(
        spark, company, **QUARTER_PARAMS
    ).filter("consolidated")
    assert collect_by_key(
        consolidated_df, "post_month", "revenue", "operating_result", "net_result_ytd"
    ) == {
        JULY: (200, 150, 150),
        AUGUST: (0, 0, 150),
        SEPTEMBER: (60, 60, 206),
    }


def test_monthly_budget_and_variance_to_actuals(spark, company):
    budget = finance.budget_with_accounts(spark, company)
    assert budget.count() == 24
    assert collect_sorted_rows(
        budget.filter("amount > 0"), "budget_month amount functional_line"
    ) == [
        ("2024-07-01", 160, None),
        ("2024-07-01", 40, "Sales Expense"),
        ("2024-10-01", 5, None),
    ]

    def collect_july_variances(**date_overrides) -> dict:
        statement = finance.income_statement_with_budget(
            spark, company, **QUARTER_PARAMS | date_overrides
        )
        july_df = statement.filter(
            (F.col("post_month") == JULY) & F.isnotnull("budget_amount")
        )
        return collect_by_key(
            july_df, "account_number", "amount", "budget_amount", "variance_pct"
        )

    assert collect_july_variances() == {
        "4000": (200, 160, 0.25),
        "5000": (-50, -40, 0.25),
    }
    assert collect_july_variances(first_month=SEPTEMBER) == {
        "4000": (0, 160, -1),
        "5000": (0, -40, -1),
    }


def test_ledger_audits(spark, company):
    counterparties = finance.counterparty_statement(spark, company).filter(
        "account_group = 'Revenue'"
    )
    assert collect_sorted_rows(counterparties, "party_name amount") == [
        ("Elm College", 200),
        ("Elm College", 60),
    ]
    gaps = finance.account_mapping_gaps(spark, company)
    assert collect_sorted_rows(gaps, "account_number matches lines amount") == [
        ("9900", 0, 1, 4)
    ]
    early_postings = finance.fiscal_cutoff_comparison(spark, company).filter(
        "early_lines > 0"
    )
    assert collect_sorted_rows(
        early_postings, "early_amount in_year_amount clamped_amount"
    ) == [(7, 193, 200)]
    restatements = finance.late_posting_restatements(spark, company)
    fees = restatements.filter("entity = 'North' AND account_group = 'Revenue'")
    assert collect_by_key(fees, "report_month", "revision", "reported_amount") == {
        date(2024, 8, 1): (0, 100),
        date(2024, 10, 1): (1, 200),
    }
    duplicates = finance.duplicate_postings(spark, company)
    assert collect_sorted_rows(duplicates, "kind lines excess_amount") == [
        ("exported_again", 2, 25)
    ]


def test_scorecard_and_input_tables(spark, company, tmp_path):
    scorecard_df = scorecard.plan_scorecard(spark, company, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    bookings = collect_by_key(warehouse["bookings_actuals"], "metric", "actual_value")
    assert (
        bookings.pop("Software Bookings") == 1000
        and list(bookings.values()) == [None] * 6
    )
    july_actuals = warehouse["arr_operational_actuals"].filter(
        F.col("plan_month") == PLAN_JULY
    )
    assert collect_sorted_rows(july_actuals, "metric_group actual_value") == [
        ("Satisfaction & Engagement", 10)
    ]
    assert values(warehouse["plan_targets"], "target_value") == [1, 2, 31, 1250]

    expected = [
        ("Software Bookings", PLAN_JULY, -250, "Red"),
        ("Team NPS", PLAN_SEPTEMBER, -1, "Yellow"),
    ]
    for df in (scorecard_df, scorecard.plan_scorecard_consolidated(spark, company)):
        with_status_df = df.filter(F.isnotnull("color_status"))
        assert (
            collect_sorted_rows(
                with_status_df, "metric plan_month variance_amount color_status"
            )
            == expected
        )


def test_scorecard_analyses(spark, company):
    nps_filter = "metric = 'Team NPS'"
    scores = scorecard.scorecard_zscores(spark, company).filter(nps_filter)
    assert values(scores, "z_score", "plan_month") == [-1, 0, 1]
    problems = scorecard.scorecard_input_check(spark, company).filter(nps_filter)
    assert values(problems, "problem", "plan_month") == ["no_target", "conflict"]
    may_bridge = scorecard.arr_bridge(spark, company).filter(
        "plan_month = '2026-05-01'"
    )
    assert collect_sorted_rows(may_bridge, "expansion churn unexplained carry_gap") == [
        (30, -10, 2, 5)
    ]


def test_sales_reports(spark, company):
    ranked_products = sales.product_sales_performance(spark, company).filter(
        "fiscal_year = 2026"
    )
    columns = ("net_sales", "revenues", "prior_year_net_sales", "sales_rank")
    assert collect_by_key(ranked_products, "product_name", *columns) == {
        "Forms": (700, 40, None, 1),
        "Portal": (500, 120, 300, 2),
    }
    win_rates = sales.opportunity_win_rates(spark, company)
    columns = ("win_rate", "won_amount", "median_days_to_win", "top_lost_reason")
    assert collect_by_key(win_rates, "fiscal_year", *columns) == {
        2025: (1, 300, 5, None),
        2026: (0.5, 1200, 25, "Price"),
    }
    overview = sales.customer_overview(spark, company)
    columns = "won_amount ending_arr ledger_revenue service_hours unbilled_value"
    assert collect_sorted_rows(overview, columns) == [(1500, 122, 260, 12, 100)]


def test_timesheet_valuation_and_flat_report(spark, company):
    expected = {
        "1": (100, 16, 200),
        "2": (40, 2, 200),
        "3": (60, 16, 200),
        "4": (30, None, 20),
    }
    columns = ("price_value", "work_item_actual_cost", "revenue_amortized")
    for job in (services.timesheet_valued, services.timesheet_report):
        assert collect_by_key(job(spark, company), "timesheet_id", *columns) == expected


def test_star_schema_and_risk_scores(spark, company, tmp_path):
    output_dir = str(tmp_path)
    flat_df = services.timesheet_star(spark, company, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert collect_by_key(
        flat_df, "timesheet_id", "project_revenue", "manager_name", "customer_name"
    ) == {
        "1": (600, "Bo", " ELM college"),
        "2": (600, None, " ELM college"),
        "3": (600, "Bo", " ELM college"),
        "4": (20, None, None),
    }
    currencies = collect_by_key(
        warehouse["dim_currency"], "currency_symbol", "currency_key"
    )
    assert currencies == {"EUR": md5_hex("EUR"), None: None}
    assert collect_by_key(
        warehouse["dim_customer"], "customer_key", "customer_name"
    ) == {
        md5_hex("c"): " ELM college",
        None: NO_DATA,
    }
    roles = collect_by_key(warehouse["dim_user"], "user_name", "user_role")
    assert roles == {"Al": "ReportedBy", "Bo": "Manager"}
    phases = collect_by_key(
        warehouse["dim_work_item"], "work_item_id", "work_item_phase"
    )
    assert phases == {"build": "Rework 2", "admin": NO_DATA, "other": NO_DATA}
    managers = collect_by_key(
        warehouse["fact_timesheet"], "timesheet_id", "manager_key"
    )
    assert (managers["1"], managers["2"]) == (md5_hex("Bo"), md5_hex(NO_DATA))
    costs = collect_by_key(
        warehouse["fact_work_item"], "work_item_id", "work_item_actual_cost"
    )
    assert costs == {"build": 16, "admin": 2, "other": None}

    totals = services.project_totals(spark, company, output_dir)
    columns = (
        "project_revenue project_remaining_hours work_item_actual_cost work_item_count"
    )
    assert collect_sorted_rows(totals, columns) == [
        (20, None, None, 1),
        (600, 9, 18, 2),
    ]
    project_risks = services.project_risk_scores(spark, company, output_dir).filter(
        "project_id = 'p'"
    )
    hour_columns = "total_hours billable_hours admin_hours rework_hours"
    assert collect_sorted_rows(project_risks, hour_columns) == [(12, 10, 2, 10)]
    other_columns = (
        "unbilled_value work_item_actual_cost comments_present unknown_phase_rows"
    )
    assert collect_sorted_rows(project_risks, other_columns) == [(100, 34, 1, 1)]
    customer_risks = services.customer_risk_scores(spark, company, output_dir)
    columns = ("projects", "revenue", "cost_value", "unbilled_value")
    customer_totals = collect_by_key(customer_risks, "customer_id", *columns)
    assert customer_totals == {"c": (1, 600, 60, 100), None: (1, 20, 20, 30)}


def test_workload_reports(spark, company):
    utilization = services.staff_utilization(spark, company)
    assert collect_by_key(
        utilization, "work_month", "margin", "utilization", "trailing_3_utilization"
    ) == {
        date(2026, 4, 1): (100, 0.75, None),
        date(2026, 5, 1): (40, 1, 0.75),
    }
    aging_report = services.unbilled_work_aging(spark, company)
    assert collect_by_key(
        aging_report, "age_band", "customer_id", "unbilled_value"
    ) == {
        "0-30": ("c", 60),
        "31-60": ("c", 40),
        "undated": (None, 30),
    }
