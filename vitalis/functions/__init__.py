"""Column-level rules shared by every job: parsing delivered text and rounding."""

from vitalis.functions.parsing import (
    DECIMAL_LITERAL,
    FINITE_LITERAL,
    WHITESPACE,
    WHOLE_NUMBER,
    is_decimal_literal,
    is_number,
    is_whole_number,
    narrow_float,
    read_float,
    round_decimal,
    to_float,
    to_int,
    trimmed,
)

__all__ = [
    "DECIMAL_LITERAL",
    "FINITE_LITERAL",
    "WHITESPACE",
    "WHOLE_NUMBER",
    "is_decimal_literal",
    "is_number",
    "is_whole_number",
    "narrow_float",
    "read_float",
    "round_decimal",
    "to_float",
    "to_int",
    "trimmed",
]
