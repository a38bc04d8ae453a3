"""Plain single-machine SQL (DuckDB) that states what each query must return. The tests compare the two.

A statement lies in the ``sql`` folder beside its query. It may read the input tables and other statements
by name; those are put in front of it as common table expressions.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """The names of all statements, including those that only others read."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """One self-contained statement over the input tables."""
    definitions = ",\n".join(
        f"{part} AS (\n{_load_sql_files()[part]})"
        for part in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    read = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
    return [
        part
        for table in dict.fromkeys(read)
        if table in _load_sql_files()
        for part in _resolve_dependencies(table)
    ] + [name]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
