"""Reference DuckDB SQL that defines the expected result of each named query, written for clarity rather than scale."""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Build the named query over the raw tables, inlining the queries it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if has_sql(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
