"""Building Spark SQL text from Python values.

The text steps are written as Spark SQL expression templates so that the same definition serves
DataFrame code (``F.expr``) and the named SQL functions. These helpers quote values safely.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_pattern(pattern: str) -> str:
    """A raw string literal for a Java regular expression (no escape processing)."""
    if "'" in pattern:
        raise ValueError("write apostrophes in patterns as \\x{27}")
    return "r'" + pattern + "'"


def regex_literal(text: str) -> str:
    """A Java regex matching ``text`` literally, one code point at a time."""
    return "".join(f"\\x{{{ord(c):X}}}" for c in text)


def regex_alternation(forms: Iterable[str]) -> str:
    """Alternation of literal forms, longest first, so the longest form wins at a position."""
    ordered = sorted(set(forms), key=lambda f: (-len(f), f))
    return "|".join(regex_literal(f) for f in ordered)


def sql_in_list(words: Iterable[str]) -> str:
    return ", ".join(sql_string(w) for w in words)


def sql_string_map(mapping: Mapping[str, str]) -> str:
    items = sorted(mapping.items())
    return "map(" + ", ".join(f"{sql_string(k)}, {sql_string(v)}" for k, v in items) + ")"


def sql_long_map(mapping: Mapping[str, int]) -> str:
    items = sorted(mapping.items())
    return "map(" + ", ".join(f"{sql_string(k)}, {int(v)}L" for k, v in items) + ")"
