"""Helpers for building Spark SQL expression strings.

The decoders and generic operators build expressions as strings because every ``Column`` operation is
a Py4J call into the JVM, and a few hundred calls take longer than a micro-batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

Sql = str
"""A column name or SQL expression."""


def literal(text: str) -> Sql:
    """Return an escaped SQL string literal. ``$`` is also escaped to prevent ``${...}`` variable substitution."""
    escaped = re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text)
    return f"'{escaped}'"


def comma_separated(expressions: Iterable[Sql]) -> Sql:
    """Join expressions with commas."""
    return ", ".join(expressions)


def alias_expressions(expressions: Mapping[str, Sql]) -> list[Sql]:
    """Build a select list from a mapping of aliases to expressions."""
    return [f"{expr} AS `{alias}`" for alias, expr in expressions.items()]


def all_not_null(expressions: Iterable[Sql]) -> Sql:
    """Build a predicate that is true when every expression is non-null."""
    return " AND ".join(f"{expr} IS NOT NULL" for expr in expressions)
