"""Text tests and conversions for values that arrive as strings.

Numbers in the extract arrive as text with defects: a single space, padding,
``NA``, empty strings and oversized values. The helpers here decide what
counts as a number with an explicit pattern, so the rule is the same for every
engine and every locale, and convert without ever failing a job (``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The patterns end in \z, not $, which would also match before a final line break.

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. No exponent, no thousands separators, no inner spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A plain integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# One or more space characters and nothing else.
BLANK_PATTERN = r"^ +\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str, trim: bool = True) -> Column:
    """True when the text (spaces around it removed if ``trim``) is a decimal number."""
    text = F.trim(_col(c)) if trim else _col(c)
    return text.rlike(DECIMAL_PATTERN)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an integer that fits in 32 bits."""
    col = _col(c)
    return col.rlike(INTEGER_PATTERN) & col.try_cast(T.IntegerType()).isNotNull()


def decimal_or_null(c: Column | str, precision: int = 6, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)``, rounding half up.

    Spaces around the number are ignored. Anything that is not a decimal
    number, or that rounds outside the type's range, becomes NULL.
    """
    col = _col(c)
    return F.when(is_decimal_text(col), F.trim(col).try_cast(T.DecimalType(precision, scale)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast(T.IntegerType())
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
