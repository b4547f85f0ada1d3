"""Independent reference implementations of the queries in DuckDB SQL.

Each package keeps its statements in ``sql/``, one file per result, referencing input tables by
name. They are written for clarity rather than scale, and the tests compare the Spark output against
them. A statement may select from another by using its file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every reference statement, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def build_expected_sql(name: str) -> str:
    """Build a self-contained query for a result, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependency_order(name))
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str) -> list[str]:
    referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name])
    dependencies = [table for table in referenced_tables if table in statements()]
    return [
        cte_name
        for table in dependencies
        for cte_name in _resolve_dependency_order(table)
    ] + [name]
