from datetime import date

from tallyloom.sales.recognition import compute_deferred_revenue


def make_won_deal(region, close_date, amount, term, **overrides) -> dict:
    return {
        "sales_region": region,
        "close_date": close_date,
        "total_software_net": amount,
        "subscription_term": term,
        "stage": "Closed Won",
        "account_is_test": "false",
    } | overrides


def test_revenue_is_recognized_to_the_cent_over_subscription_term(source):
    opportunities = source(
        "opportunities",
        make_won_deal("east", "2025-01-31", 100, 3.0),
        make_won_deal("east", "2025-01-05", 500, 3.0, stage="Closed Lost"),
        make_won_deal("east", "2025-01-05", 500, 3.0, account_is_test="true"),
        make_won_deal("east", "2025-05-01", 500, 3.0),
        make_won_deal(None, "2024-03-10", 120, None),
        make_won_deal(None, "2025-04-10", -24, 0.0),
    )
    schedule = compute_deferred_revenue(
        opportunities, date(2025, 5, 15), date(2025, 1, 1)
    )
    rows = schedule.orderBy("sales_region", "month_end").collect()
    assert [
        (row.sales_region, row.month_end.month, *map(float, row[2:])) for row in rows
    ] == [
        (None, 1, 20, 0, 10, 10),
        (None, 2, 10, 0, 10, 0),
        (None, 3, 0, 0, 0, 0),
        (None, 4, 0, -24, -2, -22),
        ("east", 1, 0, 100, 33.33, 66.67),
        ("east", 2, 66.67, 0, 33.34, 33.33),
        ("east", 3, 33.33, 0, 33.33, 0),
        ("east", 4, 0, 0, 0, 0),
    ]
