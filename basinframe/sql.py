"""Load the DuckDB reference queries stored alongside the jobs.

Each query is an independent implementation of a result, which the tests compare the job against.
A query can reference the raw tables by name, as well as any queries on its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for the named result."""
    return name in _load_statements()


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses:(.*)$", _load_statements()[name], re.MULTILINE)
    dependencies = re.findall(r"\w+", uses_match.group(1)) if uses_match else []
    return [
        *(
            cte
            for dependency in dependencies
            for cte in _resolve_dependencies(dependency)
        ),
        name,
    ]


def load_sql(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    definitions = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in cte_names
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
