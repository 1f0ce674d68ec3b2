"""Reference SQL implementations of the Spark jobs.

Each ``.sql`` file sits next to the job of the same name and reads a data directory's tables as
views. The queries target DuckDB and favour readability over scalability; the tests validate the
Spark jobs against them. A ``-- uses: a, b`` line declares dependencies on other SQL files.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def names() -> list[str]:
    """Return all definition names, including those used only as dependencies."""
    return sorted(_load_definitions())


def sql(name: str) -> str:
    """Build a standalone query for the definition ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_definitions()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = ",".join(
        re.findall(r"^-- uses:(.*)", _load_definitions()[name], re.MULTILINE)
    )
    all_deps = [
        cte
        for dep in re.findall(r"\w+", direct_deps)
        for cte in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))
