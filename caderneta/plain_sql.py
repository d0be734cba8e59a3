"""Reference implementations of each job in plain DuckDB SQL over the input tables.

The statements live in the `sql` folder next to each job's code. They are written for clarity rather than scale,
and the tests validate the Spark jobs against them. Dependencies are declared with a `-- uses: a, b` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_sql_statements() -> list[str]:
    """Return the sorted names of all statements, covering jobs and their shared intermediate tables."""
    return sorted(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    declared_deps = ", ".join(
        re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    )
    direct_deps = declared_deps.split(", ") if declared_deps else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_standalone_sql(name: str) -> str:
    """Build a self-contained statement with all transitive dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
