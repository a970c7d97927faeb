"""Reference SQL definitions of the queries, used as documentation and to validate results on small data in DuckDB.

Each ``.sql`` file is stored next to its implementation. A file declares its dependencies on other definitions in a
``-- uses:`` line and references them as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_definitions()[name]), name)
        )
    )


def build_standalone_sql(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs, producing a single statement over the raw tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_definitions()[dep]})" for dep in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_sql_definition(name: str) -> str:
    """Return a single DuckDB statement that computes ``name`` from the raw tables."""
    return build_standalone_sql(_load_definitions()[name])
