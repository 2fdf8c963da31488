"""Document collections held as JSON bodies: typed projections, counts and schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.catalog import session_conf
from strata.functions.documents import get_typed, json_kind, parse_body

_TYPE_NAMES = {T.StringType: "string", T.IntegerType: "int", T.LongType: "bigint", T.DoubleType: "double"}


def _type_name(dt: T.DataType) -> str:
    for cls, name in _TYPE_NAMES.items():
        if isinstance(dt, cls):
            return name
    raise ValueError(f"unsupported document field type {dt}")


def parsed_bodies(df: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns and ``_doc``, the parsed JSON ``body``: NULL if malformed, the last value of a repeated key."""
    with session_conf(df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return df.select(*[F.col(k) for k in keep or []], parse_body(body).alias("_doc"))


def project_fields(
    df: DataFrame, fields: list[tuple[str, str, T.DataType]], body: str = "body", keep: list[str] | None = None,
    digits_text: bool = False,
) -> DataFrame:
    """Project document fields to typed columns: (output name, field name, type) per column.

    A missing field, a JSON null or a value of another JSON type is NULL; a JSON integer in a double column is that
    double. With ``digits_text`` an integer column also accepts a JSON string of an optional sign and digits.
    """
    keep = keep or []
    # Parse each body once, in its own projection, and read every field from the parsed value.
    parsed = parsed_bodies(df, body, keep)
    doc = F.col("_doc")
    cols = [F.col(k) for k in keep] + [
        get_typed(doc, field, _type_name(dt), digits_text).cast(dt).alias(out) for out, field, dt in fields
    ]
    return parsed.select(cols)


def fields_of(schema: T.StructType) -> list[tuple[str, str, T.DataType]]:
    """(output name, field name, type) for every field of a schema."""
    return [(f.name, f.name, f.dataType) for f in schema.fields]


def document_schema(df: DataFrame, body: str = "body") -> DataFrame:
    """Per top-level field: documents having it, documents where it is null, and the sorted JSON types it holds."""
    docs = parsed_bodies(df, body, [body]).filter(F.col("_doc").isNotNull())
    entries = df.sparkSession.sql(
        f"SELECT `{body}` AS body, e.key AS field, e.value AS value FROM {{docs}}, LATERAL variant_explode(_doc) AS e", docs=docs
    )
    # Integers beyond 64 bits are parsed into decimals and doubles; only the text tells them from numbers with a fraction.
    beyond_long = F.schema_of_variant("value").rlike(r"^(DOUBLE|DECIMAL\((19|[23]\d),0\))\z")
    text = F.from_json("body", "map<string,string>")[F.col("field")]
    is_integer = F.when(beyond_long, text.rlike(r"^-?\d+\z"))
    kinds = entries.select("field", F.when(is_integer, F.lit("integer")).otherwise(json_kind(F.col("value"))).alias("kind"))
    return kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("kind") == "null", F.lit(1))).alias("null_values"),
        F.array_sort(F.collect_set("kind")).alias("json_types"),
    )
