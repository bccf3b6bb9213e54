"""Strict number parsing.

Text is accepted only if it is a decimal number with optional sign, fraction and exponent (the
plain form ``Double.parseDouble`` reads), or, where allowed, ``NaN`` / ``Infinity`` with an
optional sign. Spark's own cast is looser (it trims, and takes ``inf``), so the shape is checked
with a regular expression first and the cast is a ``try_cast`` that never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_PATTERN = r"\A[+-]?(NaN|Infinity)\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a plain decimal number (no NaN or Infinity); false for null."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def is_number(text: Column) -> Column:
    """True when ``text`` is a decimal number or a signed NaN / Infinity; false for null."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN) | text.rlike(SPECIAL_PATTERN), F.lit(False))


def parse_decimal(text: Column) -> Column:
    """``text`` as a double if it is a plain decimal number, else null."""
    return F.when(is_decimal(text), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """``text`` as a double if it is a decimal number or a signed NaN / Infinity, else null."""
    return (
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        .when(text.rlike(r"\A[+-]?NaN\z"), F.lit(float("nan")))
        .when(text.rlike(r"\A-Infinity\z"), F.lit(float("-inf")))
        .when(text.rlike(r"\A\+?Infinity\z"), F.lit(float("inf")))
    )


def parse_int32(text: Column) -> Column:
    """``text`` as an int if it is a decimal integer that fits in 32 bits, else null."""
    return F.when(F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("int"))


def is_finite(x: Column) -> Column:
    """True for a double that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
