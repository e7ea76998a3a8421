"""Helpers for building Spark SQL strings.

Projections over hundreds of columns are written as SQL, because each operation in a `Column` expression
is a separate call from Python into the JVM.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: int | float | str) -> str:
    """Format a value as an exact SQL literal."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"CAST('{value}' AS DOUBLE)"
    return str(value)


def array_literal(values: Iterable[int | float], element_type: str) -> str:
    """Build a constant array. Spark constant-folds one long string far faster than it parses thousands of literals."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"
