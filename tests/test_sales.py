import pytest

from tallyloom.sales import bundles, jobs, performance
from tests.builders import collect_by_key, create_df, values

CLOSE_DATE = "2025-07-01"


def make_deal(opportunity_id, **overrides) -> dict:
    return {
        "opportunity_id": opportunity_id,
        "close_date": CLOSE_DATE,
        "account_is_test": "false",
    } | overrides


def make_line(line_item_id, **overrides) -> dict:
    return {
        "line_item_id": line_item_id,
        "opportunity_id": line_item_id[0],
        "opportunity_close_date": CLOSE_DATE,
        "product_name": "Portal",
        "product_family": "Software",
    } | overrides


def make_case(case_number, closed_type, **overrides) -> dict:
    return {
        "case_number": case_number,
        "closed_type": closed_type,
        "account_id": "elm",
    } | overrides


def test_reports_most_severe_line_discrepancy_per_opportunity(source):
    opportunities = source(
        "opportunities", *(make_deal(key, total_amount=5) for key in "abcd")
    )
    lines = source(
        "opportunity_lines",
        make_line("a1", total_price_net=5),
        make_line("b1", total_price_net="4.99"),
        make_line("c1", opportunity_close_date=None),
        make_line("x1"),
    )
    assert collect_by_key(
        performance.find_line_discrepancies(opportunities, lines),
        "opportunity_id",
        "problem",
    ) == {
        "b": "amount_mismatch",
        "c": "stale_lines",
        "d": "no_lines",
        "x": "no_header",
    }


def test_opportunities_with_products_scans_opportunities_twice(
    spark, small_extract, as_if_large, written_plans
):
    jobs.opportunities_with_products(spark, small_extract)
    scans = [
        node
        for plan in written_plans
        for node in plan.splitlines()
        if "Relation [" in node
    ]
    assert sum("opportunity_full_id" in scan for scan in scans) == 2


def test_cross_sell_rules_cover_bundles_of_any_size(spark):
    transactions = (
        [["c", "a", "b"]] * 5
        + [["a", "b"]] * 3
        + [["a"]] * 2
        + [["d", "a"]] * 4
        + [["e"]] * 6
    )
    baskets = create_df(spark, "items array<string>", *zip(transactions))
    rules = {
        row[:2]: row[2:] for row in bundles.mine_cross_sell_rules(baskets).collect()
    }
    assert len(rules) == 9
    assert rules["a + b", "c"] == (3, 5, 8, 0.625, 2.5)
    assert rules["b", "a"] == (2, 8, 8, 1, pytest.approx(20 / 14))
    assert bundles.mine_cross_sell_rules(baskets, min_share=0.4).count() == 2
    assert bundles.mine_cross_sell_rules(baskets.limit(4)).isEmpty()
