"""Reference SQL implementations of the plans (DuckDB dialect) over views of the input tables.

The queries favour readability over performance. They document the expected results and serve as
the test oracle for the plans. A ``-- uses: a, b`` line declares the definitions a file depends on.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Expand the named definition into a statement that depends only on the input tables."""
    return with_definitions(definitions()[name])


def with_definitions(query: str) -> str:
    """Prepend all of a query's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{definitions()[name]})" for name in resolve_dependencies(query)
    )
    return f"WITH {ctes}\nFROM (\n{query})" if ctes else query


def resolve_dependencies(query: str) -> list[str]:
    """Return the names of a query's transitive dependencies in topological order."""
    header = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    direct_deps = header.group(1).split(", ") if header else []
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*resolve_dependencies(definitions()[name]), name]
        )
    )
