"""Column expressions shared by the operators."""

from kcentric.functions.distance import (
    checked_coords,
    coords_ok,
    dist_expr,
    nearest_of,
    sq_dist_expr,
    sq_dist_to_literal,
)
from kcentric.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    integer_or_null,
    is_decimal_text,
    is_integer_text,
)

__all__ = [
    "checked_coords",
    "coords_ok",
    "dist_expr",
    "nearest_of",
    "sq_dist_expr",
    "sq_dist_to_literal",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "integer_or_null",
    "is_decimal_text",
    "is_integer_text",
]
