"""Typed access to fields of JSON text, with the JSON type checked.

Values are parsed once into Spark's VARIANT type, which keeps the JSON type of every field, so
``"15"`` (a string) and ``15`` (an integer) are told apart without leaving the JVM. A value that
is not valid JSON, or not a JSON object, decodes to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

from .once import computed_once

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
FLOAT_TYPES = ("DOUBLE", "FLOAT")

# JSON whitespace, then the opening brace of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"


# Escape pairs, then string literals without escapes: two flat patterns, so Java's regex engine
# never recurses per character on long bodies.
_ESCAPE_PAIR = r"(?s)\\."
_PLAIN_STRING = r'"[^"]*"'


def single_value(text: Column) -> Column:
    """True when nothing but whitespace follows the first complete JSON object.

    Spark's JSON readers stop after the first value and ignore the rest (``{"a": 1}}`` parses), so
    this is checked apart: the last non-blank character must be ``}``, and outside string
    literals the brackets must first return to depth zero at the last bracket.
    """
    bare = F.regexp_replace(F.regexp_replace(text, _ESCAPE_PAIR, ""), _PLAIN_STRING, "")
    brackets = F.regexp_extract_all(bare, F.lit(r"[\[\]{}]"), 0)
    start = F.struct(F.lit(0).alias("d"), F.lit(0).alias("zeros"))

    def step(acc, c):
        d = F.when(c.isin("{", "["), acc["d"] + 1).otherwise(acc["d"] - 1)
        return F.struct(d.alias("d"), (acc["zeros"] + F.when(d == 0, 1).otherwise(0)).alias("zeros"))

    balanced_once = F.aggregate(brackets, start, step, lambda acc: (acc["d"] == 0) & (acc["zeros"] == 1))
    return text.rlike(r"\}[ \t\n\r]*$") & balanced_once


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let this session parse JSON objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """VARIANT of a JSON object, or NULL when ``text`` is not exactly one. Parsed once per row,
    also when later filters test decoded fields. Of a repeated key the last value counts."""
    accept_repeated_keys(SparkSession.active())
    return computed_once(F.when(text.rlike(_OBJECT_START) & single_value(text), F.try_parse_json(text)))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def field(v: Column, name: str) -> Column:
    return F.variant_get(v, _path(name), "variant")


def field_type(v: Column, name: str) -> Column:
    """The JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID for a JSON
    null, OBJECT<...> or ARRAY<...>; NULL when the field is absent."""
    return F.schema_of_variant(field(v, name))


def is_integer(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES)


def is_number(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES, *FLOAT_TYPES) | t.startswith("DECIMAL")


def string_field(v: Column, name: str) -> Column:
    """A JSON string, unchanged; NULL for any other type or when absent."""
    return F.when(field_type(v, name) == "STRING", F.try_variant_get(v, _path(name), "string"))


def integer_field(v: Column, name: str) -> Column:
    """A JSON integer; NULL for any other type or when absent."""
    return F.when(is_integer(field_type(v, name)), F.try_variant_get(v, _path(name), "bigint"))


def integer_or_digits_field(v: Column, name: str) -> Column:
    """A JSON integer, or a JSON string of decimal digits read as one."""
    t = field_type(v, name)
    s = F.try_variant_get(v, _path(name), "string")
    return (
        F.when(is_integer(t), F.try_variant_get(v, _path(name), "bigint"))
        .when((t == "STRING") & s.rlike("^[0-9]+$"), s.try_cast("bigint"))
    )


def flag_field(v: Column, name: str) -> Column:
    """true for JSON true or 1, false for false or 0, NULL otherwise."""
    t = field_type(v, name)
    n = F.try_variant_get(v, _path(name), "bigint")
    return (
        F.when(t == "BOOLEAN", F.try_variant_get(v, _path(name), "boolean"))
        .when(is_integer(t) & (n == 1), F.lit(True))
        .when(is_integer(t) & (n == 0), F.lit(False))
    )


def double_field(v: Column, name: str) -> Column:
    """Any JSON number as a double; NULL for other types or when absent."""
    return F.when(is_number(field_type(v, name)), F.try_variant_get(v, _path(name), "double"))
