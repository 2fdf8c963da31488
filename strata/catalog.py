"""Layers as catalog databases, and the declaration and maintenance of their tables.

A lake has one database per layer, ``<env>_<layer>`` in lower case, stored under ``<root>/<layer>``. Identifiers
and paths are quoted in every statement.
"""

from __future__ import annotations

import contextlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.functions.delimited import SEPARATOR

# Options of the raw layer's pipe-delimited text tables. Whitespace is data and quoted fields keep embedded separators.
# NULL and the end of a record are noncharacters, which Unicode reserves for such internal use: so line breaks, control
# characters and \N are data too. Files are compressed, which makes them several times smaller but leaves each to one
# reading task, so they are kept short.
TEXT_TABLE_OPTIONS = {
    "sep": SEPARATOR,
    "nullValue": "\ufdd0",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "lineSep": "\ufdd1",
    "encoding": "UTF-8",
    "compression": "lz4",
    "maxRecordsPerFile": "1000000",
}


def quote_ident(name: str) -> str:
    """A backquoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_name(qualified: str) -> str:
    """A backquoted, possibly qualified, table name."""
    return ".".join(quote_ident(p) for p in qualified.split("."))


def quote_str(text: str) -> str:
    """A single-quoted SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Lake:
    """Where a lake's layers live: ``root`` path and environment name."""

    root: str
    env: str

    def database(self, layer: str) -> str:
        return f"{self.env}_{layer}".lower()

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def table(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table.lower()}"

    def table_location(self, layer: str, table: str) -> str:
        return f"{self.location(layer)}/{table.lower()}"


def reset_layer(spark: SparkSession, lake: Lake, layer: str) -> str:
    """Drop the layer's database with all its tables and recreate it, empty, at its location."""
    db = lake.database(layer)
    spark.sql(f"DROP DATABASE IF EXISTS {quote_ident(db)} CASCADE")
    spark.sql(f"CREATE DATABASE {quote_ident(db)} LOCATION {quote_str(lake.location(layer))}")
    return db


def ensure_layer(spark: SparkSession, lake: Lake, layer: str) -> str:
    """Create the layer's database if absent; existing tables and rows are kept."""
    db = lake.database(layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(db)} LOCATION {quote_str(lake.location(layer))}")
    return db


def _options_clause(options: dict[str, str]) -> str:
    return "OPTIONS (" + ", ".join(f"{quote_str(k)} {quote_str(v)}" for k, v in options.items()) + ")"


def _columns_clause(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"{quote_ident(n)} {t.upper()}" for n, t in fields)


def declare_text_table(spark: SparkSession, table: str, columns: list[str], location: str) -> None:
    """Declare an external pipe-delimited text table, every column a string, if it does not exist.

    Every string value survives in tables of two columns or more. In a table of one, a value of white space alone would be
    a blank line, which readers skip.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({_columns_clause([(c, 'string') for c in columns])}) "
        f"USING csv {_options_clause(TEXT_TABLE_OPTIONS)} LOCATION {quote_str(location)}"
    )


def declare_parquet_table(
    spark: SparkSession, table: str, schema: T.StructType, partition_by: list[str], location: str
) -> None:
    """Declare an external Snappy Parquet table if absent; an overwrite replaces only incoming partitions."""
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    ordered = [f for f in fields if f[0] not in partition_by] + [f for f in fields if f[0] in partition_by]
    options = {"compression": "snappy", "partitionOverwriteMode": "dynamic"}
    parts = f"PARTITIONED BY ({', '.join(quote_ident(p) for p in partition_by)}) " if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(table)} ({_columns_clause(ordered)}) USING parquet "
        f"{_options_clause(options)} {parts}LOCATION {quote_str(location)}"
    )


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register the partition directories found under a partitioned table's location."""
    spark.catalog.recoverPartitions(table)


def is_partitioned(spark: SparkSession, table: str) -> bool:
    """Whether the catalog table has partition columns."""
    return any(c.isPartition for c in spark.catalog.listColumns(table))


def declared_columns(spark: SparkSession, table: str) -> DataFrame:
    """The table's declared columns: position, name, type and whether it is a partition column (catalog metadata)."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string, is_partition boolean")


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of ``database``: lower-case name and row count (each counted by a Spark job)."""
    tables = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    schema = "table_name string, rows bigint"
    out = spark.createDataFrame([], schema)
    for t in tables:
        out = out.unionByName(
            spark.table(f"{quote_ident(database)}.{quote_ident(t)}").groupBy().count().selectExpr(
                f"{quote_str(t.lower())} AS table_name", "count AS rows"
            )
        )
    return out


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a SQL setting for the duration of the block and restore it afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def sql_over_view(df: DataFrame, view: str, sql_text: str) -> DataFrame:
    """Name ``df`` as a session view and run SQL text over it; ``{view}`` in the text is replaced by the name."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql_text.replace("{view}", quote_ident(view)))
