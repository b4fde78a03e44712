"""JSON text built from columns, with exact control over key order, separators
and escaping (Spark's to_json writes upper-case \\u escapes and follows map order,
so the two JSON dialects used by this library are spelled out here).

Builders return Spark SQL text; wrap with F.expr or embed in a larger
expression."""

from __future__ import annotations

from collections.abc import Sequence

from snapdiff.functions.sqltext import lit_sql

_SHORT_ESCAPES = {"\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r"}


def escape_of(ch: str) -> str:
    """JSON escape of one control character: short form where JSON has one,
    else lower-case \\u00xx."""
    return _SHORT_ESCAPES.get(ch, "\\u%04x" % ord(ch))


def quote_literal(text: str) -> str:
    """JSON string literal of a Python string: quote, backslash and control
    characters escaped; everything else literal."""
    out = ['"']
    for ch in text:
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif ord(ch) < 0x20:
            out.append(escape_of(ch))
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


_CONTROL = "[\\x00-\\x1f]"
_ESCAPE_MAP = "map(" + ", ".join(f"{lit_sql(chr(c))}, {lit_sql(escape_of(chr(c)))}" for c in range(0x20)) + ")"


def quote_sql(x: str) -> str:
    """SQL text: JSON string literal of the string expression x (null stays null).

    Quote and backslash are replaced directly; the rare values holding control
    characters are split into runs and single control characters, and each
    control character is looked up in the escape map."""
    base = f"replace(replace({x}, {lit_sql(chr(92))}, {lit_sql(chr(92) * 2)}), {lit_sql(chr(34))}, {lit_sql(chr(92) + chr(34))})"
    tokens = f"regexp_extract_all({base}, {lit_sql(_CONTROL + '|[^' + _CONTROL[1:] + '+')}, 0)"
    slow = f"array_join(transform({tokens}, _tok -> coalesce(try_element_at({_ESCAPE_MAP}, _tok), _tok)), '')"
    return f"concat('\"', CASE WHEN {x} RLIKE {lit_sql(_CONTROL)} THEN {slow} ELSE {base} END, '\"')"


def quote_or_null_sql(x: str) -> str:
    return f"coalesce({quote_sql(x)}, 'null')"


def stored_key_order(names: Sequence[str]) -> list[str]:
    """Keys by UTF-8 byte length, then bytes (the order of stored delta JSON)."""
    return sorted(names, key=lambda n: (len(n.encode("utf-8")), n.encode("utf-8")))


def json_object_sql(entries: Sequence[tuple[str, str]], compact: bool) -> str:
    """SQL text: JSON object from (name, value-JSON-text SQL) pairs in the given
    order.  An entry whose value text is null is left out.  compact=True uses
    ',' and ':' separators, otherwise ', ' and ': '."""
    sep, colon = (",", ":") if compact else (", ", ": ")
    if not entries:
        return "'{}'"
    parts = ", ".join(f"concat({lit_sql(quote_literal(k) + colon)}, {v})" for k, v in entries)
    return f"concat('{{', concat_ws({lit_sql(sep)}, {parts}), '}}')"
