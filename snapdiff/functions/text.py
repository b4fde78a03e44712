"""Text and byte helpers for fixed-width records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 code points with the Unicode White_Space property; values are trimmed
# of these at both ends (a plain SQL trim would strip only U+0020).
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Separator between key field values in a composite key (ASCII unit separator).
KEY_SEPARATOR = "\u001f"


def unicode_trim(col: Column) -> Column:
    """Remove Unicode White_Space from both ends of a string column (spaces
    first with the fast byte-level trim, then the full set)."""
    return F.btrim(F.trim(col), F.lit(UNICODE_WHITE_SPACE))


def strip_one_cr(record: Column) -> Column:
    """Drop exactly one trailing carriage return byte from a binary record."""
    n = F.octet_length(record)
    return F.when(
        record.endswith(F.lit(bytearray(b"\r"))), F.substring(record, 1, n - 1)
    ).otherwise(record)


def utf16_length(col: Column) -> Column:
    """Length of a string in UTF-16 code units (a character outside the Basic
    Multilingual Plane counts twice)."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")
