"""Reference implementations of the queries in DuckDB SQL over the raw tables.

The statements favour clarity over scalability, and the tests compare the Spark jobs against them.
Each file may select from any other file in this package by name, and use the macros below.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_MACROS = {
    "as_integer": "(CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *') THEN try_cast({0} AS BIGINT) END)",
    "as_decimal": (
        f"(CASE WHEN regexp_full_match({{0}}, {_DECIMAL_PATTERN}) AND isfinite(try_cast({{0}} AS DOUBLE)) "
        "THEN try_cast({0} AS DOUBLE) END)"
    ),
    "haversine": (
        "(2 * 6371 * asin(sqrt(pow(sin(radians({2} - {0}) / 2), 2) "
        "+ cos(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2))))"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]*)\)")


@cache
def definitions() -> dict[str, str]:
    """Return each SQL file's SELECT statement, keyed by name, with macros expanded."""

    def expand_macro(match: re.Match) -> str:
        return _MACROS[match[1]].format(*match[2].split(", "))

    return {
        file.name.removesuffix(".sql"): _MACRO_CALL_PATTERN.sub(
            expand_macro, file.read_text("utf-8")
        )
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", definitions()[name])
        if table in definitions()
    ]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*resolve_dependencies(table), table)
        )
    )


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the raw tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{definitions()[cte_name]})"
        for cte_name in (*resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
