"""CSV exports and document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.sources.delimited import has_long_records

# Comma-separated export with a header. Whitespace is data; NULL is an empty field and an empty string is "".
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, files: int = 1, stored: bool = False) -> None:
    """Replace the directory ``path`` with ``files`` comma-separated files, each starting with a header line.

    The upstream plan keeps its own parallelism: rows are redistributed into ``files`` partitions just before the
    write instead of collapsing the whole computation into that many tasks. Rows that are ``stored`` in columns need no such
    step for a single file: its task reads them there, where they are smaller than in a shuffle.
    """
    if files < 1:
        raise ValueError("files must be at least 1")
    dealt = df.coalesce(1) if stored and files == 1 else df.repartition(files)
    dealt.write.mode("overwrite").options(**CSV_EXPORT_OPTIONS).csv(path)


# Reading an export back: an unquoted empty field is NULL and a quoted one ("") the empty string. Spark turns a
# value equal to ``nullValue`` into NULL after parsing, so the reader's ``nullValue`` is a character that cannot
# occur in text; only unquoted empty fields are mapped to it.
_NULL_MARK = "\u0000"


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read a CSV export back with its header and a known schema, keeping line breaks, and empty strings apart from NULL.

    Files are split over tasks, unless values hold line breaks.
    """
    reader = spark.read.schema(schema).options(**CSV_EXPORT_OPTIONS).option("nullValue", _NULL_MARK)
    return reader.option("multiLine", has_long_records(spark, path)).csv(path)


DOCUMENT_ID = "_id"


def with_document_ids(df: DataFrame) -> DataFrame:
    """Give each row a new unique 24-hex-digit document id."""
    return df.select(F.substring(F.regexp_replace(F.uuid(), "-", ""), 1, 24).alias(DOCUMENT_ID), "*")


def write_documents(df: DataFrame, address: str, fmt: str = "json", options: dict | None = None) -> None:
    """Replace a collection with one flat document per row, each with a new unique ``_id``.

    ``fmt="json"`` stores the collection as a JSON Lines directory at ``address`` (NULL fields are omitted);
    ``fmt="mongodb"`` hands the rows to the MongoDB Spark connector with ``options`` (connection, database,
    collection), where that connector is deployed.
    """
    docs = with_document_ids(df)
    writer = docs.write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", "true").json(address)
    else:
        writer.format(fmt).options(**(options or {})).save()


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df_observed)`` and return the number of rows it wrote, counted during the write itself."""
    obs = Observation("written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])
