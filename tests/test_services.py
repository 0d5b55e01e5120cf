import pytest

from tallyloom.services import integrity, jobs, records, staging, star
from tallyloom.services.columns import NO_DATA, NO_REGION
from tests.builders import collect_by_key, count_shuffles_with_column, values


def make_timesheet_entry(
    timesheet_id, work_item_id, project_id=None, day=1, **overrides
) -> dict:
    return {
        "timesheet_id": timesheet_id,
        "work_item_id": work_item_id,
        "project_id": project_id,
        "loaded_at": f"2025-01-0{day}T03:00:00",
    } | overrides


@pytest.fixture(scope="module")
def work_items(source):
    def make_project(project_id, *customer_ids, **overrides):
        links = [
            {"link_id": f"L{i}", "customer_id": customer_id}
            for i, customer_id in enumerate(customer_ids)
        ]
        return {
            "work_item_id": project_id,
            "item_kind": "Project",
            "customer_links": links,
        } | overrides

    return source(
        "work_items",
        make_project(
            "p1",
            "new",
            "live",
            manager_id="bo",
            conversion_type_id="/C_WorkItemConversionType/Internal",
            services_net_value=300,
            services_net_currency="EUR",
            actual_cost_value=60,
            actual_cost_currency="USD",
        ),
        make_project("p2", "new"),
        make_project("p3", "unknown"),
        {
            "work_item_id": "t1",
            "item_kind": "Task",
            "project_id": "p1",
            "manager_id": "al",
        },
        {"work_item_id": "t2", "item_kind": "Task"},
        {"work_item_id": "t3", "item_kind": "Task", "project_id": "gone"},
    )


@pytest.fixture(scope="module")
def directory(source):
    rates = [("EUR", 1.5), ("EUR", 2), ("EUR", None), ("USD", 1)]
    return source(
        "service_directory",
        {"entry_id": "al", "entry_kind": "User", "display_name": "Al"},
        {"entry_id": "bo", "entry_kind": "User", "display_name": "Bo"},
        {"entry_id": "live", "entry_kind": "Customer", "go_live_date": "2024-01-01"},
        {"entry_id": "new", "entry_kind": "Customer"},
        *(
            {
                "entry_id": f"r{i}",
                "entry_kind": "Rate",
                "currency_symbol": currency,
                "conversion_rate": rate,
            }
            for i, (currency, rate) in enumerate(rates)
        ),
    )


def test_resolve_entries_deduplicates_by_entry_and_work_item(
    source, work_items, directory
):
    timesheets = source(
        "timesheets",
        make_timesheet_entry("item wins", "t1", "p2"),
        make_timesheet_entry("item wins", "t1", "p2"),
        make_timesheet_entry("live wins", "t2", "p1"),
        make_timesheet_entry("live wins", "t2", "p2", day=2),
        make_timesheet_entry("greater id wins", "lost", "p3"),
        make_timesheet_entry("greater id wins", None, "p2", day=2),
        make_timesheet_entry("no project", "t3", "p1"),
    )
    resolved = staging.resolve_entries(timesheets, work_items, directory)
    columns = (
        "work_item_id",
        "project_id",
        "customer_id",
        "link_entity_id",
        "project_rows",
    )
    assert collect_by_key(resolved, "timesheet_id", *columns) == {
        "item wins": ("t1", "p1", "live", "p1", 2),
        "live wins": ("t2", "p1", "live", "p1", 2),
        "greater id wins": (None, "p3", None, "p3", 1),
    }


@pytest.fixture(scope="module")
def timesheets(source):
    return source(
        "timesheets",
        make_timesheet_entry(
            "a", "t1", price_value=10, billing_rate_currency="EUR", duration_value=2
        ),
        make_timesheet_entry(
            "b", "t1", price_value=10, billing_rate_currency="eur", duration_value=3
        ),
        make_timesheet_entry("b", "t2", "p1", day=2, duration_value=4, charged=" YES"),
    )


@pytest.fixture(scope="module")
def staged(timesheets, work_items, directory):
    return staging.staged_entries(timesheets, work_items, directory).checkpoint()


def test_staging_converts_at_max_exchange_rate_and_fills_placeholders(staged):
    columns = (
        "price_value",
        "project_manager_name",
        "implementation_type",
        "user_region",
    )
    assert collect_by_key(
        staged.filter("work_item_id = 't1'"), "timesheet_id", *columns
    ) == {
        "a": (20, "Al", "Internal", NO_REGION),
        "b": (None, "Al", "Internal", NO_REGION),
    }
    assert values(star.project_dimension(staged), "project_manager_name") == [
        "Al",
        NO_DATA,
    ]


def test_allocations_sum_to_project_totals_converted_from_sales_currency(
    staged, work_items, directory
):
    totals = star.project_facts(staged).first()
    assert (totals.project_revenue, totals.project_actual_cost) == (600, 120)
    mismatches = integrity.find_cost_currency_mismatches(work_items, directory)
    assert collect_by_key(
        mismatches, "project_id", "corrected_cost", "overstated_cost"
    ) == {"p1": (60, 60)}


def test_foreign_key_report_includes_checks_for_empty_table(
    source, work_items, directory
):
    report = integrity.check_foreign_keys(source("timesheets"), work_items, directory)
    assert values(report, "row_count") == [0] * 6 + [6] * 6
    assert values(report.filter("broken_rows > 0"), "column_name") == ["project_id"]


def test_staging_resolves_conflicting_entries_using_only_key_columns(
    source, work_items, directory
):
    entries = [
        make_timesheet_entry("copied", "t1", comment_text="kept"),
        make_timesheet_entry("copied", "t1", comment_text="kept"),
        make_timesheet_entry("moved back", "t1", "p2"),
        make_timesheet_entry("moved back", "t1", None, day=2),
        make_timesheet_entry("moved back", "t1", "p2", day=3, comment_text="kept"),
        make_timesheet_entry("live wins", "t2", "p1", comment_text="kept"),
        make_timesheet_entry("live wins", "t2", "p2", day=2),
        make_timesheet_entry("known wins", "t2", "p2", comment_text="kept"),
        make_timesheet_entry("known wins", "t2", "void", day=2),
        make_timesheet_entry("greater id wins", "lost", "p3", comment_text="kept"),
        make_timesheet_entry("greater id wins", None, "p2", day=2),
        make_timesheet_entry("no project", "t3", "p1"),
    ]
    timesheets = source("timesheets", *entries).repartition(2).checkpoint()
    staged = staging.staged_entries(timesheets, work_items, directory)
    assert collect_by_key(
        staged, "timesheet_id", "work_item_id", "project_id", "comment_text"
    ) == {
        "copied": ("t1", "p1", "kept"),
        "moved back": ("t1", "p1", "kept"),
        "live wins": ("t2", "p1", "kept"),
        "known wins": ("t2", "p2", "kept"),
        "greater id wins": (None, "p3", "kept"),
    }
    # One shuffle each by work item, project and currency (even the rates are not broadcast here).
    assert count_shuffles_with_column(staged, "comment_text") == 3


def test_flattening_star_schema_shuffles_entries_once(staged, monkeypatch):
    repartitioned_df = staged.repartition(2).checkpoint()
    *tables, currencies = (
        dataset.build(repartitioned_df) for dataset in jobs.FLAT_STAR.inputs
    )
    flat_df = star.flatten(*tables, currencies)
    # The second shuffle is by currency, since even the currency dimension is not broadcast here.
    assert count_shuffles_with_column(flat_df, "comment_text") == 2
    columns = ("manager_name", "implementation_type", "project_revenue")
    assert collect_by_key(flat_df, "duration_value", *columns) == {
        2: ("Al", "Internal", 600),
        3: ("Al", "Internal", 600),
        4: (None, "Internal", 600),
    }
    monkeypatch.setattr(records, "BROADCAST_PEOPLE", 0)
    shuffle_joined_df = star.flatten(*tables, currencies)
    assert count_shuffles_with_column(shuffle_joined_df, "comment_text") > 2
    assert set(shuffle_joined_df.collect()) == set(flat_df.collect())
