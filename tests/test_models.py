from datetime import date

import pytest
from tallyloom.models.outcomes import (
    ACCOUNT_CANCELLATION,
    DEAL_WIN,
    build_deal_examples,
)
from tallyloom.sources.tables import Warehouse
from tests.builders import collect_by_key

HOLDOUT_START = date(2025, 7, 1)


def make_deal(opportunity_id, stage, close_date="2025-01-01", **features) -> dict:
    return {
        "opportunity_id": opportunity_id,
        "stage": stage,
        "close_date": close_date,
        "account_is_test": "false",
    } | features


def scores(source, warehouse, *deals, reuse_model=False) -> dict:
    examples_df = build_deal_examples(source("opportunities", *deals), HOLDOUT_START)
    scored_df = DEAL_WIN.publish(examples_df, warehouse, reuse_model)
    return collect_by_key(scored_df, "opportunity_id", "win_probability")


def test_scores_edge_case_rows_without_holdout_label_leakage(spark, source, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    deals = [
        make_deal("won", "Closed Won", deal_grade="A", opportunity_score=90),
        make_deal("lost", "Closed Lost", deal_grade="D", opportunity_score="NaN"),
        make_deal(
            "blank", None, account_health_score="Infinity", opportunity_score=1e300
        ),
        make_deal(
            "unseen", "Proposal", deal_grade="Z", total_amount="-9999999999999999.99"
        ),
    ]
    baseline_scores = scores(
        source, warehouse, *deals, make_deal("later", "Closed Won", "2025-07-01")
    )
    flipped_label_scores = scores(
        source, warehouse, *deals, make_deal("later", "Closed Lost", "2025-07-01")
    )
    assert baseline_scores == flipped_label_scores
    assert (
        all(0 <= score <= 1 for score in baseline_scores.values())
        and baseline_scores["lost"] < baseline_scores["won"]
    )

    rescored_df = DEAL_WIN.score(source("opportunities", *deals), warehouse)
    assert (
        collect_by_key(rescored_df, "opportunity_id", "win_probability").items()
        < baseline_scores.items()
    )
    assert scores(source, warehouse, deals[0], reuse_model=True) == {
        "won": baseline_scores["won"]
    }


def test_single_class_training_data_yields_uniform_probabilities(
    spark, source, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        DEAL_WIN.score(source("opportunities"), warehouse)
    deals = [
        make_deal("won", "Closed Won"),
        make_deal("later", "Closed Lost", "2026-01-01"),
    ]
    assert scores(source, warehouse, *deals) == {"won": 0.5, "later": 0.5}


def test_learns_rare_category_in_high_cardinality_feature(spark, source, tmp_path):
    common_deals = (
        make_deal(f"{n} {stage} {i}", stage, lead_source=f"source {n}")
        for n in range(1500)
        for stage in ("Closed Won", "Closed Lost")
        for i in range(2)
    )
    rare_deals = [
        make_deal(f"rare {i}", "Closed Won", lead_source="rare") for i in range(3)
    ]
    probabilities = scores(
        source, Warehouse(spark, str(tmp_path)), *common_deals, *rare_deals
    )
    assert probabilities["rare 0"] > 0.8 and probabilities[
        "7 Closed Won 0"
    ] == pytest.approx(0.5, abs=0.05)


def test_large_feature_values_stay_distinct(source):
    accounts_df = source(
        "opportunities", *({"account_licensed_products": 10**n} for n in range(10))
    )
    assert (
        accounts_df.select(ACCOUNT_CANCELLATION.numbers()["products"])
        .distinct()
        .count()
        == 10
    )
