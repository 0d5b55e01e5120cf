from datetime import date

import pytest

from tallyloom.scorecard import bookings, recurring
from tests.builders import collect_by_key, values

START = date(2025, 7, 1)


def make_opportunity(opportunity_id, record_type, order_type, **overrides) -> dict:
    return {
        "opportunity_id": opportunity_id,
        "record_type_name": record_type,
        "order_type": order_type,
        "stage": "Closed Won",
        "close_date": "2025-07-01",
    } | overrides


def make_opportunity_lines(source, **line_counts):
    rows = (
        {
            "opportunity_id": opportunity_id,
            "line_item_id": f"{opportunity_id}{line_number}",
        }
        for opportunity_id, count in line_counts.items()
        for line_number in range(count)
    )
    return source("opportunity_lines", *rows)


def make_arr_actual_row(period_date, arr_type, amount) -> dict:
    return {
        "sheet": "arr_actual",
        "period_date": period_date,
        "arr_type": arr_type,
        "amount": amount,
        "account_id": "elm",
        "product_group": "Housing",
        "product_type": "Software",
    }


def test_header_totals_are_allocated_to_lines_and_zero_becomes_null(source):
    opportunities = source(
        "opportunities",
        make_opportunity("a", "Renewal", "Renewal", total_amount=90, current_arr=0),
        make_opportunity("b", "Renewal", "Renewal", total_amount=5),
        make_opportunity(
            "c", "Renewal", "Renewal", total_amount=5, close_date="2025-06-30"
        ),
    )
    booked_lines = bookings.build_booked_lines(
        opportunities, make_opportunity_lines(source, a=2, c=1), START
    )
    expected = {"a0": (45, None), "a1": (45, None), None: (5, None)}
    assert (
        collect_by_key(booked_lines, "line_item_id", "total_amount", "current_arr")
        == expected
    )


def test_monthly_bookings_require_software_booking_and_leave_missing_metrics_null(
    source,
):
    opportunities = source(
        "opportunities",
        make_opportunity("a", "New Business", "New", total_software_net=10),
        make_opportunity("b", "Renewal", "Renewal", total_amount=100, current_arr=0),
        make_opportunity("c", "Renewal", "Renewal", total_amount=100, current_arr=70),
        make_opportunity(
            "d",
            "Renewal",
            "Renewal",
            total_amount=100,
            current_arr=70,
            close_date="2025-08-01",
        ),
    )
    monthly = bookings.compute_monthly_bookings(
        opportunities, make_opportunity_lines(source, c=3), START
    )
    metrics = collect_by_key(
        monthly, "plan_month", "software", "renewal", "pmc", "new_logos"
    )
    assert metrics == {START: (10, 30, None, None)}


def test_line_count_affects_only_line_weighted_term(source):
    opportunities = source(
        "opportunities",
        make_opportunity("a", "PMC Listing", "New", subscription_term=12),
        make_opportunity("b", "PMC Listing", "New", subscription_term=36),
        make_opportunity("c", "PMC Listing", "New"),
    )
    terms = bookings.compute_listing_terms(
        opportunities, make_opportunity_lines(source, a=1, b=3, c=2), START
    )
    assert tuple(terms.first()) == (START, 3, 48, 24, 30)


@pytest.fixture(scope="module")
def sheet(source):
    return source(
        "plan_figures",
        make_arr_actual_row("2022-01-15", "Lost", -5),
        make_arr_actual_row("2024-03-31", "Ending ARR", 100),
        make_arr_actual_row("2024-04-30", "Ending ARR", 100),
        make_arr_actual_row("2025-03-01", "Downsell", -10),
        make_arr_actual_row("2025-03-02", "Upsell", 30),
        make_arr_actual_row("2025-03-03", "Ending ARR", 120),
        make_arr_actual_row("2025-04-03", "Ending ARR", 120),
    )


def test_retention_requires_prior_year_and_counts_months_with_arr_movements(sheet):
    metrics = recurring.compute_arr_metrics(sheet, "arr_actual")
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    for metric, expected in (("NRR", 1.15), ("GRR", 0.85)):
        actual = collect_by_key(
            metrics.filter(metrics.metric == metric), "plan_month", "metric_value"
        )
        assert actual == {march: expected, april: None}


def test_account_retention_counts_calendar_months(sheet):
    actual = collect_by_key(
        recurring.compute_account_retention(sheet), "plan_month", "nrr", "grr"
    )
    assert actual == {date(2025, 3, 1): (1.2, 0.9), date(2025, 4, 1): (1.2, 0.9)}


def test_cohort_retention_includes_months_without_balance(source):
    balances = [("a", 1, 60), ("b", 1, 40), ("a", 3, 100), ("a", 3, 20), ("b", 3, 0)]
    balances += [("c", 1, 0), ("c", 2, 10), (None, 1, 999)]
    rows = (
        make_arr_actual_row(f"2025-0{month}-15", "Ending ARR", amount)
        | {"account_id": account}
        for account, month, amount in balances
    )
    actual = recurring.compute_cohort_retention(source("plan_figures", *rows)).collect()
    assert {(row.cohort_month.month, *row[2:]) for row in actual} == {
        (1, 0, 2, 100, 2, 100, 1.0, 1.0),
        (1, 1, 2, 100, 0, 0, 0.0, 0.0),
        (1, 2, 2, 100, 1, 120, 0.5, 1.2),
        (2, 0, 1, 10, 1, 10, 1.0, 1.0),
        (2, 1, 1, 10, 0, 0, 0.0, 0.0),
    }
