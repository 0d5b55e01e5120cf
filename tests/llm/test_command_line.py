import runpy

from tallyloom.sources.tables import Warehouse
from tests.builders import collect_by_key


def test_job_runs_from_command_line(spark, documents, tmp_path, monkeypatch):
    files_df = documents(
        ["Released under the MIT License.", ""], path=["a/LICENSE", "a/b"]
    )
    files_df.write.parquet(f"{tmp_path}/sources.parquet")
    args = ["file_licenses", str(tmp_path), f"{tmp_path}/out", "--table", "sources"]
    monkeypatch.setattr("sys.argv", ["tallyloom.llm", *args])
    runpy.run_module("tallyloom.llm", run_name="__main__")
    output_df = Warehouse(spark, f"{tmp_path}/out")["file_licenses"]
    assert collect_by_key(output_df, "path", "license") == {
        "a/LICENSE": "MIT",
        "a/b": "MIT",
    }
