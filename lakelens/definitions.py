"""Reference DuckDB SQL for the predefined queries, used by the tests to verify results.

Each `sql/<name>.sql` in a package contains a single SELECT, which may reference another file by name as a table.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the paths of the SQL files in this package and `extra_dirs`, keyed by file stem."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in sorted(directory.rglob("*.sql"))
    }


def statement(name: str, sql_files: Mapping[str, Path] | None = None) -> str:
    """Build the SQL statement for the named query, including its dependencies as CTEs."""
    sql_files = sql_files or find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table_name in sql_files and table_name not in ctes:
                add_cte(table_name)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
