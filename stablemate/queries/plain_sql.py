"""Loader for the queries' companion ``.sql`` files, which are independent reference implementations for DuckDB.

A statement may select from source tables and from other statements, referenced by file name.
"""

import re
from collections.abc import Mapping
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load(*directories: Path) -> dict[str, str]:
    """Recursively load all SQL statements in the given directories, keyed by file stem."""
    return {
        path.stem: path.read_text("utf-8")
        for root in directories
        for path in sorted(root.rglob("*.sql"))
    }


def build_standalone_sql(name: str, statements: Mapping[str, str]) -> str:
    """Build a statement that reads only source tables by inlining its dependencies as CTEs."""
    cte_names: list[str] = []

    def add_with_dependencies(statement_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", statements[statement_name]
        ):
            if dependency in statements and dependency not in cte_names:
                add_with_dependencies(dependency)
        cte_names.append(statement_name)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
