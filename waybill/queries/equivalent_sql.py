"""Reference DuckDB SQL for the queries, used to independently verify the Spark results.

Each file in ``sql/`` is one statement. It reads the exports as ``raw_<table>`` and may reference
any other file by name. The statements favour easily verified correctness over performance.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)")


def equivalent_sql(name: str, folders: Sequence[Path] = (SQL_FOLDER,)) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs."""
    files = {file.stem: file for folder in folders for file in folder.glob("*.sql")}
    statements: dict[str, str] = {}

    def add_with_dependencies(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        for dependency in _TABLE_NAME_PATTERN.findall(sql):
            if dependency in files and dependency not in statements:
                add_with_dependencies(dependency)
        statements[statement_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
