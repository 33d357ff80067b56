"""Spark SQL expression text for wide, generated aggregations.

Reports that aggregate every column build hundreds of expressions. Written as
SQL text they reach the JVM in one call each instead of one call per node of
every expression tree, and the resulting plan is the same.
"""

from __future__ import annotations

from churnlens.functions.text import BLANK_PATTERN, DECIMAL_PATTERN


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """A SQL literal for a Python value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def is_decimal(expr: str, trim: bool = True) -> str:
    text = f"trim({expr})" if trim else expr
    return f"({text} RLIKE {literal(DECIMAL_PATTERN)})"


def double_or_null(expr: str) -> str:
    """Text to double when it is a decimal number once trimmed, else NULL."""
    return f"(CASE WHEN {is_decimal(expr)} THEN try_cast(trim({expr}) AS DOUBLE) END)"


def is_blank(expr: str) -> str:
    return f"({expr} RLIKE {literal(BLANK_PATTERN)})"


def in_list(expr: str, values: list[str]) -> str:
    """Membership in a literal list (FALSE for an empty list)."""
    if not values:
        return "FALSE"
    return f"({expr} IN ({', '.join(literal(v) for v in values)}))"


def rows_from_struct_array(structs: list[str]) -> str:
    """An expression that turns one wide row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"
