"""Reading the JSON payload of transaction lines.

Payloads are parsed once into Spark's VARIANT type (``try_parse_json``), which
yields null for malformed text instead of failing the job; fields are then
read with their JSON type checked, so a number where a string belongs (or the
reverse) gives null instead of a silently coerced value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(col: Column | str) -> Column:
    """Payload text as a VARIANT; null when the text is null or not one valid JSON value.

    The parser ignores whatever follows a complete value. Text that is still
    valid inside an object and inside an array has nothing after its value.
    """
    c = F.col(col) if isinstance(col, str) else col
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    in_array = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


def json_type(v: Column) -> Column:
    """JSON type of a VARIANT value: string, number, object, array, boolean or null.

    A SQL null (missing key) gives SQL null.
    """
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(schema == "STRING", "string")
            .when(schema.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"), "number")
            .when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "BOOLEAN", "boolean")
            .otherwise("null"))


def is_object(v: Column) -> Column:
    """True when the parsed payload is a JSON object (false for null or malformed)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def as_map(v: Column) -> Column:
    """A JSON object as ``map<string, variant>`` of its top-level keys (null otherwise)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def field(v: Column, path: str) -> Column:
    """The VARIANT value at a JSON path such as ``$.geo.lat`` (null when absent)."""
    return F.try_variant_get(v, path, "variant")


def is_integer_type(v: Column) -> Column:
    return F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def string_field(v: Column, path: str) -> Column:
    """A field's value when it is a JSON string, else null."""
    x = field(v, path)
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def code_field(v: Column, path: str) -> Column:
    """A code written either as a JSON string or as an integer, as text."""
    x = field(v, path)
    return F.when((F.schema_of_variant(x) == "STRING") | is_integer_type(x),
                  F.try_variant_get(x, "$", "string"))


def number_field(v: Column, path: str) -> Column:
    """A field's value as double when it is a JSON number, else null."""
    x = field(v, path)
    return F.when(json_type(x) == "number", F.try_variant_get(x, "$", "double"))


def mcc(payload: Column | str) -> Column:
    """Merchant category code of a payload as digit text (string or integer), or null."""
    return code_field(parse(payload), "$.mcc")
