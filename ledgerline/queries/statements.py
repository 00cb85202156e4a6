"""Reference implementations of the queries in plain DuckDB SQL.

The statements in ``sql/`` favor readability over performance and share no code with the Spark jobs.
The tests compare their results. Each file is a single SELECT over the input tables and the
dependencies listed in its ``-- uses:`` line; ``{{name}}`` expands to a SQL fragment.
"""

from __future__ import annotations

import re
from importlib.resources import files

# An RE2 character class for Unicode whitespace, the regexp_replace arguments that trim it, and a
# regex for decimal numbers.
SQL_FRAGMENTS = {
    "space": r"[\s\p{Z}\x0b\x{85}]",
    "trim": "'^{{space}}+|{{space}}+$', '', 'g'",
    "decimal": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
}


def build_statement(name: str) -> str:
    """Build a query's self-contained SQL statement over views named after the input tables."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_render_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)", _render_sql(name), re.MULTILINE))
    )
    ordered_deps = [
        cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*ordered_deps, name]))


def _render_sql(name: str) -> str:
    template = SQL_FRAGMENTS.get(name) or (
        files(__package__) / "sql" / f"{name}.sql"
    ).read_text("utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: _render_sql(match[1]), template)
