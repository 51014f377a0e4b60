"""Strict JSON parsing on top of Spark's variant parser.

``try_parse_json`` stops after the first complete value and ignores what follows
it. Parsing the text twice, once wrapped as ``[text]`` and once as ``{"k":text}``,
closes that gap: text that is one JSON value followed only by JSON white space
parses in both wrappers, while trailing text can close at most one of them early.
The parser already rejects duplicate keys, single quotes, comments, a byte-order
mark and non-JSON white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space per RFC 8259: space, tab, line feed, carriage return.
JSON_WHITESPACE = "[ \\t\\n\\r]"


def strict_parse(text: Column) -> Column:
    """Struct ``(ok boolean, value variant)``; ``ok`` only for exactly one JSON text."""
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = as_array.isNotNull() & F.variant_get(as_array, "$[0]", "variant").isNotNull() \
        & F.variant_get(as_array, "$[1]", "variant").isNull()
    # Text after the value can only hide behind a ']' that closes the array wrapper early.
    # For an object root that ']' must follow the object's closing '}', so without a
    # '}' ... ']' pair the array parse is already exact and the second parse is skipped.
    as_object = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    first = F.regexp_extract(text, f"^{JSON_WHITESPACE}*(.)", 1)
    object_exact = (first == "{") & ~text.rlike(f"\\}}{JSON_WHITESPACE}*\\]")
    closed = F.when((F.instr(text, "]") > 0) & ~object_exact, as_object.isNotNull()).otherwise(F.lit(True))
    ok = F.coalesce(single & closed, F.lit(False))
    return F.struct(ok.alias("ok"), F.when(ok, F.variant_get(as_array, "$[0]", "variant")).alias("value"))


def root_type(text: Column) -> Column:
    """JSON type of a well-formed text, read from its first non-blank character."""
    return root_type_of_first(F.regexp_extract(text, f"^{JSON_WHITESPACE}*(.)", 1))


def root_type_of_first(first: Column) -> Column:
    """JSON type named by the first non-blank character of a well-formed text; null for none."""
    return (F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null").when(first.isNotNull(), "number"))


def kind_of_schema(schema: Column) -> Column:
    """Kind named by a ``schema_of_variant`` string; SQL NULL stays NULL."""
    return (F.when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .when(schema.isNotNull(), "number"))


def value_kind(value: Column) -> Column:
    """Kind of a variant value: object, array, string, number, boolean, null; SQL NULL if absent."""
    return kind_of_schema(F.schema_of_variant(value))


def field(value: Column, key: str) -> Column:
    """The variant held under a top-level key, or SQL NULL when the key is absent."""
    return F.variant_get(value, f"$.{key}", "variant")


def is_falsy(value: Column) -> Column:
    """True for JSON values a script treats as false: null, false, 0 and the empty string."""
    kind = value_kind(value)
    return (F.when(value.isNull(), True)
            .when(kind == "null", True)
            .when(kind == "boolean", ~F.try_variant_get(value, "$", "boolean"))
            .when(kind == "number", F.try_variant_get(value, "$", "double") == 0)
            .when(kind == "string", F.try_variant_get(value, "$", "string") == "")
            .otherwise(False))
