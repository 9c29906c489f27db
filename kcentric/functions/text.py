"""Validation of numeric text fields.

Integers are an optional sign followed by decimal digits and must fit in 64
bits. Decimal numbers are an optional sign, digits, an optional fraction and
an optional exponent; ``nan``, ``inf``, ``Infinity`` and ``1_000`` are not
numbers here, and a value that overflows to infinity is rejected as well. The
patterns end at the very end of the text, so a trailing line break is refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, then decimal digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal field: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"


def is_integer_text(field: Column) -> Column:
    """True when ``field`` is integer text that fits a signed 64-bit value.

    Null input gives false, never null, so the result can drive a filter.
    """
    ok = field.rlike(INTEGER_PATTERN) & field.try_cast("bigint").isNotNull()
    return F.coalesce(ok, F.lit(False))


def integer_or_null(field: Column) -> Column:
    """The 64-bit value of integer text (``'012'`` gives 12), else null."""
    return F.when(is_integer_text(field), field.try_cast("bigint"))


def is_decimal_text(field: Column) -> Column:
    """True when ``field`` is a finite decimal number (no surrounding spaces)."""
    value = field.try_cast("double")
    ok = (
        field.rlike(DECIMAL_PATTERN)
        & value.isNotNull()
        & ~F.isnan(value)
        & (F.abs(value) != F.lit(float("inf")))
    )
    return F.coalesce(ok, F.lit(False))
