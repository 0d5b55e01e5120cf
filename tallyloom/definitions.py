"""Reference implementations of the jobs in plain DuckDB SQL.

Each subject area has one file per result in its `sql` directory, written for clarity rather than
scale and with the default dates hardcoded. Tests compare the Spark jobs against these queries. A
file may depend on other files' results, which it declares in a line starting with "-- uses:".
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_sql_definitions() -> list[str]:
    return list(_SQL_FILES)


def build_sql_query(query_name: str) -> str:
    """Build a single statement that computes `query_name` from views named after source tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(query_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"


def _read_sql(query_name: str) -> str:
    return _SQL_FILES[query_name].read_text(encoding="utf-8")


def _resolve_dependencies(query_name: str) -> list[str]:
    direct_deps = " ".join(_USES_PATTERN.findall(_read_sql(query_name))).split()
    return list(
        dict.fromkeys(
            [
                *(dep for name in direct_deps for dep in _resolve_dependencies(name)),
                query_name,
            ]
        )
    )
