"""Streams reach the batch result whatever the order of files, and wherever they are stopped."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyloom.session import session_settings
from tallyloom.sources.extracts import SourceError, read_table, stream_table
from tallyloom.sources.tables import PartitionedTable, Warehouse
from tallyloom.streaming import batches, jobs, upsert
from tallyloom.streaming.bookings import live_solution_bookings
from tallyloom.streaming.hours import live_project_hours
from tallyloom.streaming.ledger import build_live_income_statement
from tests.builders import collect_by_key, get_executed_plan, values
from tests.comparison import assert_matches_reference

# Each job with its streamed tables, its fixed tables and the table that it commits last.
STREAMS = [
    (
        jobs.stream_income_statement,
        ["ledger_lines"],
        ["account_map"],
        "live_income_statement",
    ),
    (jobs.stream_project_hours, ["timesheets"], ["work_items"], "live_project_hours"),
    (
        jobs.stream_solution_bookings,
        ["opportunities", "opportunity_lines"],
        [],
        "live_solution_bookings",
    ),
]


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_MERGE", 2)


def deliver(
    extract: str, inbox: Path, table: str, part: int = 0, parts: int = 1
) -> None:
    rows = pq.read_table(f"{extract}/{table}.parquet")
    folder = inbox / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows[part::parts], folder / "_arriving")
    (folder / "_arriving").rename(folder / f"part-{part}.parquet")


@contextmanager
def stopping(table: str, after_commit: bool = False):
    """Make the next write of a table fail, either before or right after its commit."""
    original = PartitionedTable.replace_partitions

    def interrupted(self, *arguments):
        if after_commit or not self.path.endswith(table):
            original(self, *arguments)
        if self.path.endswith(table):
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedTable, "replace_partitions", interrupted)
        with pytest.raises(
            (OSError, StreamingQueryException), match="stopped by the test"
        ):
            yield


@pytest.mark.parametrize(
    ("job", "feeds", "fixed", "result"), STREAMS, ids=[s[3] for s in STREAMS]
)
def test_stream_survives_stops(
    spark, damaged_extract, tmp_path, job, feeds, fixed, result
):
    def run_with(part: int):
        for table in feeds:
            deliver(damaged_extract, tmp_path / "in", table, part, parts=3)
        return job(spark, f"{tmp_path}/in", f"{tmp_path}/out", files_per_batch=1)

    for table in fixed:
        deliver(damaged_extract, tmp_path / "in", table)
    with stopping(result, after_commit=True):
        run_with(2)
    with stopping(result):
        run_with(0)
    assert_matches_reference(run_with(1), job.__name__, damaged_extract)
    assert_matches_reference(run_with(1), job.__name__, damaged_extract)


def test_undated_lines_are_set_aside_and_an_empty_feed_gives_no_rows(
    spark, source, tmp_path
):
    source("account_map").write.parquet(f"{tmp_path}/account_map.parquet")
    (tmp_path / "ledger_lines.parquet").mkdir()
    assert jobs.stream_income_statement(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).isEmpty()

    undated = source("ledger_lines", {"line_id": 1, "export_year": 2025, "amount": 5})
    undated.write.mode("append").parquet(f"{tmp_path}/ledger_lines.parquet")
    assert jobs.stream_income_statement(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).isEmpty()
    aside = Warehouse(spark, f"{tmp_path}/out")["undated_ledger_lines"]
    assert collect_by_key(aside, "line_id", "amount") == {1: 5}


def test_a_missing_feed_is_not_taken_for_an_empty_one(spark, tmp_path):
    with pytest.raises(SourceError, match="no feed"):
        jobs.stream_solution_bookings(spark, str(tmp_path))


def test_a_stream_refuses_tables_whose_progress_it_does_not_know(
    spark, small_extract, tmp_path
):
    Warehouse(spark, str(tmp_path)).table("live_project_hours").replace(spark.range(1))
    with pytest.raises(RuntimeError, match="rows are stored in .*live_project_hours"):
        jobs.stream_project_hours(spark, small_extract, str(tmp_path))


def test_batches_run_with_adaptive_execution(spark, small_extract, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table("counts")
    plans = []

    def apply_batch(cases, _):
        counts = cases.groupBy("case_type").count()
        plans.append(get_executed_plan(counts))
        table.replace(counts)

    feed = stream_table(spark, small_extract, "account_cases")
    batches.LiveTable(feed, apply_batch, table, []).run()
    assert "AQEShuffleRead" in plans[0]


def test_a_journal_merges_old_batches_without_losing_rows(spark, tmp_path):
    journal = Warehouse(spark, str(tmp_path)).partitioned("journal", batches.BATCH_ID)
    for number in (0, 1, 2, 2, 3, 4):
        added = batches.append_batch(journal, spark.range(number, number + 1), number)
        assert values(added, "id") == [number]
    assert collect_by_key(journal.read(), "id", batches.BATCH_ID) == {
        0: 1,
        1: 1,
        2: 3,
        3: 3,
        4: 4,
    }


def test_a_polling_stream_picks_up_files_while_it_runs(spark, small_extract, tmp_path):
    deliver(small_extract, tmp_path, "ledger_lines", 0, parts=2)
    live = build_live_income_statement(
        stream_table(spark, str(tmp_path), "ledger_lines"),
        read_table(spark, small_extract, "account_map"),
        Warehouse(spark, f"{tmp_path}/out"),
    )
    query = live.start(poll_seconds=1)
    try:
        query.processAllAvailable()
        deliver(small_extract, tmp_path, "ledger_lines", 1, parts=2)
        # The first wait may end on a poll that began before the file was there.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_reference(
        live.result.read(), "stream_income_statement", small_extract
    )


def make_timesheet_version(day: int, **columns) -> dict:
    return {"timesheet_id": "a", "loaded_at": f"2025-01-0{day}T03:00:00"} | columns


def test_a_correction_withdraws_hours_from_another_project(spark, source, tmp_path):
    projects = (
        {"work_item_id": p, "item_kind": "Project", "service_hours": 4} for p in "pq"
    )
    source("work_items", *projects).write.parquet(f"{tmp_path}/work_items.parquet")

    def after(row: dict) -> dict:
        source("timesheets", row).write.mode("append").parquet(
            f"{tmp_path}/timesheets.parquet"
        )
        hours = jobs.stream_project_hours(spark, str(tmp_path), f"{tmp_path}/out")
        return collect_by_key(hours, "project_id", "logged_hours", "over_budget")

    assert after(make_timesheet_version(2, project_id="p", duration_value=4.1)) == {
        "p": (4.1, True)
    }
    assert after(make_timesheet_version(3, project_id="q", duration_value=4)) == {
        "q": (4, False)
    }
    assert after(make_timesheet_version(1, project_id="p", duration_value=9)) == {
        "q": (4, False)
    }
    assert after(make_timesheet_version(4, project_id="q", duration_value=1e17)) == {
        "q": (1e17, True)
    }
    assert after(make_timesheet_version(5, project_id="q", duration_value=0.1)) == {
        "q": (0.1, False)
    }
    assert after(make_timesheet_version(6, project_id="unknown")) == {}


def get_total_io_bytes(spark) -> int:
    """All bytes that this local session has read from and written to files so far."""
    systems = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(each.getBytesRead() + each.getBytesWritten() for each in systems)


@pytest.mark.parametrize(
    "feeds", [["timesheets"], ["opportunities", "opportunity_lines"]]
)
def test_a_small_batch_costs_the_same_after_ten_times_the_history(
    spark, source, tmp_path, feeds
):
    def arrive(first: int, rows: int) -> None:
        key = F.md5(F.col("id").cast("string"))
        cells = {
            **dict.fromkeys(("timesheet_id", "opportunity_id"), key),
            "project_id": F.lit("p"),
            "stage": F.lit("Closed Won"),
            "close_date": F.lit(date(2025, 7, 1)),
        }
        for feed in feeds:
            numbered = spark.range(first, first + rows, numPartitions=1).withColumns(
                cells
            )
            numbered.write.mode("append").parquet(f"{tmp_path}/{feed}.parquet")

    def caught_up() -> int:
        # The first wait may end on a poll that began before the files were there.
        query.processAllAvailable()
        query.processAllAvailable()
        return get_total_io_bytes(spark)

    def cost_of_small_batch(first: int) -> int:
        before = caught_up()
        arrive(first, 10)
        return caught_up() - before

    arrive(0, 8_000)
    streams = [stream_table(spark, str(tmp_path), feed) for feed in feeds]
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    if feeds == ["timesheets"]:
        projects = source("work_items", {"work_item_id": "p", "item_kind": "Project"})
        live = live_project_hours(*streams, projects, warehouse)
        counter = "entries"
    else:
        live = live_solution_bookings(*streams, warehouse, date(2025, 7, 1))
        counter = "lines"
    # Snapshots of the state are uploaded in the background, apart from any batch.
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.minDeltasForSnapshot": "100"}
    ):
        query = live.start(poll_seconds=0)
    try:
        early = cost_of_small_batch(-10)
        arrive(8_000, 72_000)
        late = min(cost_of_small_batch(-20), cost_of_small_batch(-30))
    finally:
        query.stop()
    assert values(live.result.read(), counter) == [80_030]
    # The two feeds may arrive in one batch or in two.
    assert late < 2.5 * early


def test_upsert_resumes_and_moves_an_entry_between_partitions(spark, source, tmp_path):
    table = Warehouse(spark, str(tmp_path)).partitioned("entries", upsert.CREATED_MONTH)
    deliveries = {
        "first": source("timesheets", make_timesheet_version(2, comment_text="draft")),
        "edit": source(
            "timesheets", make_timesheet_version(3, created_on="2024-12-24T10:00:00")
        ),
        "late": source("timesheets", make_timesheet_version(1, comment_text="stale")),
    }
    with stopping("entries", after_commit=True):
        upsert.upsert_batches(table, deliveries)
    assert table.notes() == {"deliveries": ["first"]}
    assert collect_by_key(table.read(), "timesheet_id", "comment_text") == {
        "a": "draft"
    }

    upsert.upsert_batches(table, deliveries)
    assert table.notes() == {"deliveries": list(deliveries)}
    assert collect_by_key(table.read(), "timesheet_id", "comment_text") == {"a": None}


def test_deliveries_follow_the_chosen_period(source):
    timesheets = source(
        "timesheets",
        make_timesheet_version(1),
        make_timesheet_version(2),
        make_timesheet_version(2),
    )
    sizes = {
        period: [
            rows.count()
            for rows in upsert.split_by_load_period(timesheets, period).values()
        ]
        for period in upsert.PERIOD_FORMATS
    }
    assert sizes == {"year": [3], "month": [3], "day": [1, 2]}
