"""Typed access to fields of JSON documents.

Bodies are parsed once into Spark's VARIANT type, which keeps each value's JSON type. A field is read only when its
JSON type fits the requested column type; a missing field, a JSON null or a value of another type is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _field(doc: Column, name: str) -> Column:
    path = "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"
    return F.variant_get(doc, path, "variant")


def parse_body(body: Column | str) -> Column:
    """Parse JSON text into a VARIANT; malformed text gives NULL."""
    body = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(body)


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT value: array, boolean, integer, null, number, object or string (NULL if absent)."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(schema.isin(*_INTEGER_KINDS), F.lit("integer"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lower(schema))
    )


def get_string(doc: Column, name: str) -> Column:
    """A JSON string field as a string."""
    v = _field(doc, name)
    return F.when(json_kind(v) == "string", F.try_variant_get(v, "$", "string"))


def get_integer(doc: Column, name: str, type_name: str = "int", digits_text: bool = False) -> Column:
    """A JSON integer as ``type_name``; with ``digits_text``, also a JSON string of an optional sign and digits."""
    v = _field(doc, name)
    kind = json_kind(v)
    out = F.when(kind == "integer", F.try_variant_get(v, "$", type_name))
    if digits_text:
        text = F.try_variant_get(v, "$", "string")
        out = out.when((kind == "string") & text.rlike(r"^[+-]?\d+\z"), text.try_cast(type_name))
    return out


def get_double(doc: Column, name: str) -> Column:
    """A JSON number (integer or not) as a double."""
    v = _field(doc, name)
    return F.when(json_kind(v).isin("integer", "number"), F.try_variant_get(v, "$", "double"))


def get_typed(doc: Column, name: str, type_name: str, digits_text: bool = False) -> Column:
    """A field read as ``type_name`` (string, int, bigint or double)."""
    if type_name == "string":
        return get_string(doc, name)
    if type_name == "double":
        return get_double(doc, name)
    if type_name in ("int", "bigint"):
        return get_integer(doc, name, type_name, digits_text)
    raise ValueError(f"unsupported document field type {type_name!r}")


def is_number_equal(doc: Column, name: str, value: int) -> Column:
    """True when the field is a JSON number equal to ``value``; a string never matches."""
    v = _field(doc, name)
    return F.coalesce(
        json_kind(v).isin("integer", "number") & (F.try_variant_get(v, "$", "double") == F.lit(float(value))),
        F.lit(False),
    )
