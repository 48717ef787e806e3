"""Safely embed Python values and column names in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

Scalar = str | bool | int | float | date


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a typed SQL literal. Floats get a ``D`` suffix so they parse as doubles, not decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def is_in(expr: str, values: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(literal(value) for value in values)
    return f"{expr} IN ({in_list})" if in_list else "false"


def case_when(selector: str, cases: Mapping[Scalar, str]) -> str:
    """Build a ``CASE`` expression that maps values of ``selector`` to expressions. Unmatched values yield null."""
    return (
        f"CASE {selector} "
        + " ".join(
            f"WHEN {literal(value)} THEN {expr}" for value, expr in cases.items()
        )
        + " END"
    )


def literal_array(values: Iterable[Scalar]) -> str:
    return "array(" + ", ".join(map(literal, values)) + ")"


def array_of(columns: Iterable[str], element_type: str = "DOUBLE") -> str:
    """Combine columns into an array of ``element_type``, preserving nulls."""
    return (
        "array("
        + ", ".join(f"CAST({quoted(name)} AS {element_type})" for name in columns)
        + ")"
    )


def struct_of(columns: Iterable[str]) -> str:
    """Combine columns into a struct."""
    return "struct(" + ", ".join(map(quoted, columns)) + ")"
