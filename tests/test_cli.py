from datetime import date

import pytest

from tallyloom import cli
from tallyloom.catalog import JOBS
from tallyloom.sources.tables import Warehouse
from tests.builders import values


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_uses_date_options_and_is_saved_under_job_name(
    spark, small_extract, tmp_path
):
    date_args = ["--as-of", "2025-02-10", "--first-month", "2025-01-01"]
    cli.main(["account_month_scaffold", small_extract, str(tmp_path), *date_args])
    report_df = Warehouse(spark, str(tmp_path))["account_month_scaffold"]
    assert set(values(report_df, "post_month")) == {date(2025, 1, 31)}


def test_tables_option_accepts_list_and_show_prints_rows(
    spark, small_extract, tmp_path, capsys
):
    options = ["--tables", "account_map", "account_cases", "--show", "20"]
    cli.main(["column_profile", small_extract, str(tmp_path), *options])
    assert "closed_type" in capsys.readouterr().out
    assert Warehouse(spark, str(tmp_path))["column_profile"].count() == 12


def test_job_fails_on_missing_source_column(spark, source, tmp_path):
    source("account_cases").drop("closed_type").write.parquet(
        f"{tmp_path}/account_cases.parquet"
    )
    with pytest.raises(SystemExit, match="closed_type should be string but is missing"):
        cli.main(["latest_closed_case", str(tmp_path), f"{tmp_path}/out"])


def test_load_csv_infers_schema(spark, tmp_path):
    (tmp_path / "rates.csv").write_text("Currency Symbol,rate\nEUR,1.09\nGBP,\n")
    cli.main(
        ["load_csv", f"{tmp_path}/rates.csv", f"{tmp_path}/out", "--table", "rates"]
    )
    assert values(Warehouse(spark, f"{tmp_path}/out")["rates"], "rate") == [None, 1.09]
