"""Report number parsing as column expressions.

Numbers arrive as text such as ``1,200``, ``12.5%``, ``(1,234.00)`` or
``（5）``. The cleanup runs entirely in the JVM: delete separators, turn
bracketed amounts negative, require a plain decimal literal, then cast.
A literal guard is needed because Spark's cast also accepts forms like
``1.5d`` or hexadecimal floats that are not report numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdwise.functions.text import WHITESPACE_CHARS, _col

# Optional sign, digits with an optional fraction or a fraction alone, and an
# optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Largest magnitude a double may have and still truncate into a bigint.
BIGINT_LIMIT = 9.223372036854775807e18


def number_text(c: Column | str) -> Column:
    """Cleaned number text before the literal check."""
    t = F.translate(_col(c), f"（）,%％{WHITESPACE_CHARS}", "()")  # what has no counterpart is deleted
    return F.regexp_replace(t, r"^\((.*)\)$", "-$1")


def _decimal(t: Column) -> Column:
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def parse_number(c: Column | str) -> Column:
    """Report text -> double; unreadable text gives null."""
    return _decimal(number_text(c))


def parse_numbers(texts: Column) -> Column:
    """``parse_number`` for every text of an array; plain decimals need no cleanup."""
    return F.transform(F.transform(texts, lambda t: F.when(t.rlike(DECIMAL_LITERAL), t).otherwise(number_text(t))), _decimal)


def to_bigint(c: Column | str) -> Column:
    """Double -> bigint truncated toward zero; null outside the bigint range."""
    v = _col(c)
    return F.when(F.abs(v) < F.lit(BIGINT_LIMIT), v.try_cast("bigint"))


def finite_or_null(c: Column | str) -> Column:
    """NaN and infinities become null; other values unchanged."""
    v = _col(c)
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)
