"""Text clean-up and decoding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the JVM's String.trim removes: everything from U+0000 to U+0020.
_JVM_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+$"


def jvm_trim(text: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, control characters)."""
    return F.regexp_replace(text, _JVM_TRIM_PATTERN, "")


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD (maximal subpart).

    Nulls stay null.
    """
    return F.make_valid_utf8(payload.cast("string"))


def clean_fields(line: Column, delimiter: str = ",") -> Column:
    """Split at ``delimiter``, trim every field JVM-style and drop the fields left empty."""
    from .tokens import split_fields

    trimmed = F.transform(split_fields(line, delimiter), jvm_trim)
    return F.filter(trimmed, lambda f: f != "")


def utf8_length(text: Column) -> Column:
    """Number of bytes of ``text`` encoded as UTF-8."""
    return F.octet_length(text)
