"""The number check applied to ``pos`` and ``qual`` text, as JVM-side expressions.

``pos`` must be NULL or a signed decimal integer that fits in 64 bits; ``qual`` must
be NULL or a signed decimal with an optional fraction and exponent.  Surrounding
whitespace is allowed and leading zeros are ignored.  Spark's own cast is more
lenient (it takes ``1.5d``, ``NaN`` or ``Infinity`` as doubles), so the text is
matched against a pattern first and only then cast; an integer that matches but
overflows 64 bits fails the check as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns accepted as numbers (Java regex, whole value).
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stripped(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def long_value(c) -> Column:
    """The 64-bit value of integer text; NULL when NULL or not a valid integer."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), _stripped(c).try_cast("bigint"))


def double_value(c) -> Column:
    """The double value of decimal text; NULL when NULL or not a valid decimal."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), _stripped(c).try_cast("double"))


def bad_long(c) -> Column:
    """True where the text is present but is not a 64-bit integer."""
    c = _col(c)
    return c.isNotNull() & long_value(c).isNull()


def bad_double(c) -> Column:
    """True where the text is present but is not a decimal number."""
    c = _col(c)
    return c.isNotNull() & double_value(c).isNull()


_CASTS = {"bigint": long_value, "double": double_value}
_CHECKS = {"bigint": bad_long, "double": bad_double}


def typed_value(c, sql_type: str) -> Column:
    """Value of ``c`` under the strict rule for ``sql_type`` (bigint or double)."""
    return _CASTS[sql_type](c)


def bad_value(c, sql_type: str) -> Column:
    """True where ``c`` holds text that the strict rule for ``sql_type`` rejects."""
    return _CHECKS[sql_type](c)
