import random
from datetime import date

from tallyloom.receivables import jobs, reports, settlement
from tests.builders import collect_by_key
from tests.comparison import assert_matches_reference

AS_OF = date(2025, 3, 15)


def make_entry(entry_id, amount, month_day, **overrides) -> dict:
    return {
        "entry_id": entry_id,
        "amount": amount,
        "entry_date": month_day and f"2025-{month_day}",
        "entry_type": "Receipt" if (amount or 0) < 0 else "Invoice",
        "account_id": "elm",
    } | overrides


LEDGER = [
    make_entry(1, 100, "01-01", terms_days=60, opportunity_id="half"),
    make_entry(2, 50, "01-10", due_date="2025-01-20", opportunity_id="lost"),
    make_entry(3, 40, None, opportunity_id="gone"),
    make_entry(4, -70, "02-01"),
    make_entry(4, -70, "02-01"),
    make_entry(5, -30, "03-01", applies_to_id=2, entry_type="Write-off"),
    make_entry(6, -9, "01-05", applies_to_id=1, account_id="oak"),
    make_entry(7, -500, "03-16"),
    make_entry(8, None, "01-01"),
]


def reference_fifo_matches(entries: list[dict]) -> dict[tuple, int]:
    """Apply one account's credits sequentially. Bills without terms are due on the entry date."""
    sorted_entries = sorted(
        entries, key=lambda e: (e["entry_date"] or "never", e["entry_id"])
    )
    remaining = {e["entry_id"]: abs(e["amount"]) for e in entries}
    applied = {}
    bills = [e["entry_id"] for e in sorted_entries if e["amount"] > 0]
    credits = {
        e["entry_id"]: e["applies_to_id"] for e in sorted_entries if e["amount"] < 0
    }
    explicit_matches = [
        (credit, bill, "named") for credit, bill in credits.items() if bill in bills
    ]
    for credit, bill, basis in explicit_matches + [
        (c, b, "oldest") for c in credits for b in bills
    ]:
        if amount := min(remaining[credit], remaining[bill]):
            applied[credit, bill, basis] = amount
            remaining[credit], remaining[bill] = (
                remaining[credit] - amount,
                remaining[bill] - amount,
            )
    return applied | {
        (credit, None, "unapplied"): remaining[credit]
        for credit in credits
        if remaining[credit]
    }


def test_cash_application_feeds_bookings_and_aging_reports(source):
    entries_df = settlement.get_entries_as_of(
        source("receivable_entries", *LEDGER), AS_OF
    )
    matches_df = settlement.apply_cash(entries_df)
    assert set(map(tuple, matches_df.drop(*settlement.ACCOUNT_KEYS).collect())) == {
        (5, 2, "named", 30, 40),
        (4, 2, "oldest", 20, 12),
        (4, 1, "oldest", 50, -29),
        (6, None, "unapplied", 9, None),
    }

    stages = {
        "half": "Closed Won",
        "unbilled": "Closed Won",
        "lost": "Closed Lost",
        "open": None,
    }
    deals_df = source(
        "opportunities",
        *(
            {
                "opportunity_id": key,
                "stage": stage,
                "close_date": "2025-01-01",
                "total_amount": 200,
            }
            for key, stage in stages.items()
        ),
    )
    bookings_df = reports.build_bookings_to_cash(
        deals_df, entries_df, matches_df, AS_OF
    )
    assert collect_by_key(bookings_df, "opportunity_id", *bookings_df.columns[2:]) == {
        "half": ("underbilled", 200, 100, 100, 50, 50),
        "unbilled": ("never_billed", 200, 0, 200, 0, 0),
        "lost": ("not_won", 0, 50, -50, 20, 0),
        "gone": ("unknown_deal", 0, 40, -40, 0, 40),
    }

    aging_df = reports.build_open_item_aging(entries_df, matches_df, AS_OF)
    aging_cols = (
        "open_bills",
        "open_amount",
        "overdue_1_30",
        "undated",
        "unapplied_credit",
    )
    assert collect_by_key(aging_df, "account_id", *aging_cols) == {
        "elm": (2, 90, 50, 40, 0),
        "oak": (0, 0, 0, 0, 9),
    }


def test_sliced_account_settlement_matches_fifo_reference(source, as_if_large):
    rng = random.Random(0)
    days = [None, *(f"01-{day:02}" for day in range(1, 29))]
    rows = [
        make_entry(entry_id, rng.choice([*range(-5, 5), -300]), rng.choice(days))
        | {"applies_to_id": rng.choice([None, 0, rng.randrange(500)])}
        for entry_id in range(500)
    ]
    rows[0]["amount"] = 2000
    entries_df = settlement.get_entries_as_of(
        source("receivable_entries", *rows), AS_OF
    )
    matches = settlement.apply_cash(entries_df).collect()
    actual = {
        (row.credit_id, row.bill_id, row.basis): row.applied_amount for row in matches
    }
    assert actual == reference_fifo_matches(rows)


def test_roll_forward_opening_balance_includes_undated_and_prior_entries(source):
    ledger_df = source("receivable_entries", *LEDGER[:-2])
    roll_forward_df = reports.build_roll_forward(
        ledger_df, date(2025, 5, 2), date(2025, 2, 1)
    )
    assert collect_by_key(
        roll_forward_df, "month_end", *roll_forward_df.columns[2:]
    ) == {
        date(2025, 2, 28): (181, 0, 70, 0, 111, 111 * 90 / 150),
        date(2025, 3, 31): (111, 0, 0, -30, 81, 81 * 90 / 150),
        date(2025, 4, 30): (81, 0, 0, 0, 81, None),
    }


def test_sliced_cash_application_matches_reference(spark, damaged_extract, as_if_large):
    matches_df = jobs.cash_application(spark, damaged_extract)
    assert_matches_reference(matches_df, "cash_application", damaged_extract)


def test_payment_delay_uses_only_dated_receipts(source):
    ledger_rows = [*LEDGER, make_entry(9, -10, None)]
    entries_df = settlement.get_entries_as_of(
        source("receivable_entries", *ledger_rows), AS_OF
    )
    behavior_df = reports.summarize_payment_behavior(
        entries_df, settlement.apply_cash(entries_df)
    )
    mean_days_late = (20 * 12 - 50 * 29) / 70
    assert list(map(tuple, behavior_df.collect())) == [
        ("elm", None, 110, 80, 20, 30, mean_days_late, 12)
    ]
