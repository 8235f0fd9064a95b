"""Independent DuckDB SQL specs of each job's expected output over a snapshot's tables.

Each spec is a file in the ``sql`` folder next to its job's code. A ``-- uses: a, b`` line makes
other specs available as CTEs. ``{{a}}`` inlines a spec instead, so it can reference the tables
defined by the enclosing query. This SQL is run only by the tests, never by the jobs.
"""

from __future__ import annotations

import re
from pathlib import Path


def _read_spec(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of spec ``name`` in topological order."""
    direct_deps = re.findall(
        r"\w+", "".join(re.findall(r"(?m)^-- uses:(.*)", _read_spec(name)))
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def _render_body(name: str) -> str:
    statement = re.sub(r"(?m)^--.*\n", "", _read_spec(name))
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql_spec(match[1]), statement)


def load_sql_spec(name: str) -> str:
    """Return the SQL for spec ``name`` with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_render_body(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_render_body(name)})"
        if ctes
        else _render_body(name)
    )
