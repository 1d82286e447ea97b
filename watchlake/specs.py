"""Build DuckDB statements from the SQL specifications stored alongside the queries.

``NAME.sql`` is a simple, unoptimized reference implementation of the result ``NAME``, which gives
tests an independent baseline for the Spark plan. Spark never runs these files.

A ``-- uses: a, b as c`` line declares dependencies on other specifications; ``b`` is then
substituted for ``c`` throughout the statement. The macro ``{counter(column)}`` expands to the
expression in ``functions/counter.sql``, and likewise for the other files in that directory.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_CALL_PATTERN = re.compile(r"\{(\w+)\((\w+)\)\}")


@cache
def _load_sql_sources() -> dict[str, str]:
    files = [
        path for path in _PACKAGE_DIR.rglob("*.sql") if path.parent.name != "functions"
    ]
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def names() -> set[str]:
    """Return the names of all results that have a specification."""
    return set(_load_sql_sources())


def build_query(name: str) -> str:
    """Build a query over the input tables, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str, alias: str) -> None:
        if alias in ctes:
            return
        for line in _USES_PATTERN.findall(_load_sql_sources()[spec_name]):
            for dependency in line.split(", "):
                add_cte(dependency.split(" as ")[0], dependency.split(" as ")[-1])
        ctes[alias] = f"{alias} AS MATERIALIZED (\n{_load_sql_sources()[spec_name]})"

    add_cte(name, name)
    return _MACRO_CALL_PATTERN.sub(
        _expand_macro, "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
    )


def _expand_macro(call: re.Match[str]) -> str:
    template = (_PACKAGE_DIR / "functions" / f"{call[1]}.sql").read_text(
        encoding="utf-8"
    )
    return f"(\n{template.replace('$value', call[2])})"
