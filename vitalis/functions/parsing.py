"""Column expressions that read delivered text as typed values.

Every measure arrives as text exactly as the sender typed it. These rules
decide what counts as a number; anything else becomes NULL instead of an
error, so one bad cell never fails a job. All of them are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# White space removed from both ends of a field before it is read.
WHITESPACE = " \t\n\r\f\u000b"

# The patterns end in \z, as $ would also match before a final line separator.

# A decimal literal such as 78, 78.4, .5 or -1.5e2, or the text NaN.
DECIMAL_LITERAL = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"

# A decimal literal only (NaN excluded).
FINITE_LITERAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# A whole number: an optional sign, then digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with white space removed from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a decimal literal or NaN; false for NULL."""
    return F.coalesce(trimmed(c).rlike(DECIMAL_LITERAL), F.lit(False))


def is_decimal_literal(c: Column | str) -> Column:
    """True when the trimmed text is a decimal literal (NaN is not); false for NULL."""
    return F.coalesce(trimmed(c).rlike(FINITE_LITERAL), F.lit(False))


def is_whole_number(c: Column | str) -> Column:
    """True when the trimmed text is a signed run of digits; false for NULL."""
    return F.coalesce(trimmed(c).rlike(WHOLE_NUMBER), F.lit(False))


def to_float(c: Column | str) -> Column:
    """The text read as a 32-bit float when it is a number, else NULL.

    The pattern check comes first because Spark's own cast also accepts
    forms that are not decimal literals, such as '1.5f' or hexadecimal.
    """
    return F.when(is_number(c), trimmed(c).try_cast("float"))


def read_float(c: Column | str) -> Column:
    """Text already known to be a number, read as a 32-bit float.

    Use after filtering on :func:`is_number`, so the pattern is not checked twice.
    """
    return trimmed(c).try_cast("float")


def to_int(c: Column | str) -> Column:
    """The text read as a whole number, else NULL ('2005.0' and '2O05' are NULL)."""
    return F.when(is_whole_number(c), trimmed(c).try_cast("int"))


def round_decimal(c: Column | str, precision: int, scale: int = 1) -> Column:
    """Round half away from zero to ``scale`` decimals as decimal(precision, scale).

    A value too large for the precision, or NaN, gives NULL rather than an error.
    """
    return _col(c).try_cast(DecimalType(precision, scale))


def narrow_float(c: Column | str) -> Column:
    """Round a double to the nearest 32-bit float."""
    return _col(c).cast("float")
