"""Spark SQL text for expressions generated from configuration (layouts, field
names).  A generated projection is handed to the JVM as one expression string,
which keeps planning fast for layouts with many fields."""

from __future__ import annotations


def lit_sql(text: str) -> str:
    """Spark SQL string literal of any Python string (non-ASCII and control
    characters written as \\u escapes, surrogate pairs for astral ones)."""
    out = ["'"]
    for ch in text:
        code = ord(ch)
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif 0x20 <= code < 0x7F:
            out.append(ch)
        elif code > 0xFFFF:
            hi, lo = divmod(code - 0x10000, 0x400)
            out.append("\\u%04x\\u%04x" % (0xD800 + hi, 0xDC00 + lo))
        else:
            out.append("\\u%04x" % code)
    out.append("'")
    return "".join(out)


def ident(name: str) -> str:
    """Quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_sql(items: list[str], element_type: str = "string") -> str:
    if not items:
        return f"cast(array() as array<{element_type}>)"
    return "array(" + ", ".join(items) + ")"
