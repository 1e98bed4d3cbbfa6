"""Strict number parsing and fit checks.

Every expression here uses ``try_cast`` so the outcome is the same with ANSI
mode on or off: a value that does not convert becomes NULL and the caller
decides whether that is an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import _col

_INT_PATTERN = r"\A-?[0-9]+\z"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
SMALLINT_MIN, SMALLINT_MAX = -(2 ** 15), 2 ** 15 - 1


def int_text(c) -> Column:
    """Text of an optional minus sign and decimal digits to ``int``; NULL when it is not one."""
    c = _col(c)
    return F.when(c.rlike(_INT_PATTERN), c.try_cast("int"))


def int_text_ok(c) -> Column:
    """True when the text is NULL or converts with :func:`int_text`."""
    c = _col(c)
    return c.isNull() | int_text(c).isNotNull()


def parse_decimal_text(c) -> Column:
    """Numeric text (plain or exponent form) to a wide decimal; NULL when it is none."""
    return _col(c).try_cast(T.DecimalType(38, 19))


def parse_integral_text(c, target: str = "int") -> Column:
    """Numeric text whose value is a whole number inside ``target``'s range, else NULL."""
    d = parse_decimal_text(c)
    return F.when(d == F.floor(d), d.try_cast(target))


def half_away_decimal(c, precision: int = 18, scale: int = 0) -> Column:
    """Round a number half away from zero to ``scale`` digits and cast it to decimal.

    NULL when the rounded value does not fit ``decimal(precision, scale)``.
    """
    return F.round(_col(c), scale).try_cast(T.DecimalType(precision, scale))


def decimal_fits(c, precision: int, scale: int) -> Column:
    """True when a non-NULL number fits ``decimal(precision, scale)`` without loss of range."""
    c = _col(c)
    return c.isNull() | c.try_cast(T.DecimalType(precision, scale)).isNotNull()
