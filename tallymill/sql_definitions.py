"""Reference DuckDB SQL definitions of the named queries, independent of their Spark implementations.

Each `<package>/sql/<name>.sql` is a single SELECT over the input tables and the dependencies listed
in its `-- Uses:` line. A `-- Reads: a as b` line substitutes input table a wherever those dependencies
read b. The tests compare every query with its definition.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- Uses: (.*)$", re.MULTILINE)
_READS_PATTERN = re.compile(r"^-- Reads: (\w+) as (\w+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Build one SQL statement that computes `name` from the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
            ctes.update(
                {
                    alias: f"FROM main.{table}\n"
                    for table, alias in _READS_PATTERN.findall(sql)
                }
            )
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
