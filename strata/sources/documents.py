"""Reading document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sinks.files import DOCUMENT_ID


def read_documents(
    spark: SparkSession, address: str, schema: T.StructType, fmt: str = "json", options: dict | None = None,
    with_id: bool = True,
) -> DataFrame:
    """A collection as rows with an explicit schema (plus ``_id``); absent fields read as NULL.

    ``fmt="json"`` reads a JSON Lines directory; ``fmt="mongodb"`` reads through the MongoDB Spark connector.
    """
    fields = ([T.StructField(DOCUMENT_ID, T.StringType())] if with_id else []) + list(schema.fields)
    full = T.StructType(fields)
    if fmt == "json":
        return spark.read.schema(full).option("mode", "PERMISSIVE").json(address)
    return spark.read.format(fmt).options(**(options or {})).schema(full).load()
