"""Column expressions shared by the operators (all JVM-side built-ins)."""

from churnlens.functions.text import (
    decimal_or_null,
    is_decimal_text,
    is_integer_text,
    utc_date,
    utc_month,
)

__all__ = [
    "decimal_or_null",
    "is_decimal_text",
    "is_integer_text",
    "utc_date",
    "utc_month",
]
