"""Reference SQL definitions of the queries, used to test the Spark implementations.

Each package keeps them in its ``sql`` directory, one DuckDB statement per query over the input
tables. They are written to be easy to verify, not to scale. A ``-- uses: a, b`` line declares the
other definitions that a statement depends on.
"""

import functools
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@functools.cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def build_sql(name: str) -> str:
    """Build a self-contained statement for ``name``, with its dependencies included as CTEs."""
    ctes = (
        f"{dep} AS MATERIALIZED (\n{_load_statements()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dep_lines = (
        line
        for line in _load_statements()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    )
    direct_deps = [
        dep.strip()
        for line in dep_lines
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
