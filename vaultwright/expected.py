"""DuckDB SQL reference implementations of the queries, used to compute expected results in tests.

Each package keeps these statements in its ``sql`` directory, named for what they compute. They
prioritize obvious correctness over performance. A ``-- uses: a, b AS c`` directive includes other
statements as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expected_sql(name: str) -> str:
    """Build a reference query with its dependencies as CTEs. It reads views named after the input tables."""
    sql_files = find_sql_files()
    ctes: dict[str, str] = {}

    def load_with_dependencies(statement_name: str) -> str:
        sql = sql_files[statement_name].read_text(encoding="utf-8")
        for directive in _USES.findall(sql):
            for reference in directive.split(", "):
                dependency, _, alias = reference.partition(" AS ")
                if (alias or dependency) not in ctes:
                    ctes[alias or dependency] = load_with_dependencies(dependency)
        return sql

    ctes["result"] = load_with_dependencies(name)
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM result"
