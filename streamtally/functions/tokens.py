"""Tokenising text the way the JVM's ``String.split`` does.

``String.split(d)`` keeps leading and inner empty tokens and drops trailing ones: ``""`` gives
one empty token, a line made only of delimiters gives none, ``" c flow "`` gives
``["", "c", "flow"]``. Spark's ``split`` keeps trailing empties, so the trailing delimiters are
trimmed first and the two special cases are handled explicitly. Everything stays a built-in
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column, delimiter: str = " ") -> Column:
    """Array of tokens of ``line`` split at every ``delimiter`` (one character), JVM style.

    A null line gives a null array (no tokens after ``explode``).
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be a single character")
    body = F.rtrim(line, F.lit(delimiter))
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, re.escape(delimiter), -1))
    )


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Every field between delimiters, trailing empty fields included (plain split)."""
    return F.split(line, re.escape(delimiter), -1)


def split_lines(text: Column) -> Column:
    """Lines of a text: split at every line feed; a null text gives no lines."""
    return F.split(text, "\n", -1)
