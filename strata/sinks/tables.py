"""Writing lake tables: whole-table replacement and partition-only overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.catalog import is_partitioned, quote_name, session_conf

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# A task that holds rows of up to this many partitions writes their files side by side, instead of sorting its rows first.
OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "16")


def _by_table_order(df: DataFrame, table: str) -> DataFrame:
    names = [c.name for c in df.sparkSession.catalog.listColumns(table)]
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"rows lack columns of {table}: {missing}")
    return df.select(*[f"`{n}`" for n in names])


def _by_partition(df: DataFrame, columns: list[str], dealt: bool) -> DataFrame:
    """Rows dealt to the writing tasks by partition and size: small partitions get one file, large ones several.

    Rows read from a table with the same partitions are ``dealt`` already, and are written where they are read.
    """
    return df.hint("rebalance", *columns) if columns and not dealt else df


def replace_rows(df: DataFrame, table: str) -> None:
    """Replace every row of a declared table (columns bound by name); other partitions do not survive."""
    with session_conf(df.sparkSession, OVERWRITE_MODE, "static"):
        _by_table_order(df, table).write.insertInto(table, overwrite=True)


def overwrite_partitions(df: DataFrame, table: str, dealt: bool = False) -> None:
    """Replace only the partitions of a partitioned table that occur in ``df``; all others survive.

    The mode is checked before writing: the table must be partitioned and the write runs with dynamic partition
    overwrite, whatever the session's own setting. Columns are bound by name, partition columns last. ``dealt`` says that
    the rows come from a table with the same partitions.
    """
    spark = df.sparkSession
    if not is_partitioned(spark, table):
        raise ValueError(f"{table} is not partitioned; a partition overwrite would replace the whole table")
    with session_conf(spark, OVERWRITE_MODE, "dynamic"), session_conf(spark, *OPEN_FILES):
        if spark.conf.get(OVERWRITE_MODE).lower() != "dynamic":
            raise RuntimeError("dynamic partition overwrite could not be enabled")
        partitioned_by = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        _by_partition(_by_table_order(df, table), partitioned_by, dealt).write.insertInto(table, overwrite=True)


def replace_table(
    df: DataFrame, table: str, location: str, fmt: str = "parquet", partition_by: list[str] | None = None,
    options: dict[str, str] | None = None, dealt: bool = False,
) -> None:
    """Replace a whole table, definition and rows, with ``df`` stored at ``location`` (Snappy-compressed).

    ``dealt`` says that the rows come from a table with the same partitions.
    """
    partition_by = partition_by or []
    cols = [c for c in df.columns if c not in partition_by] + partition_by
    writer = _by_partition(df.select(*[f"`{c}`" for c in cols]), partition_by, dealt).write.mode("overwrite").format(fmt).option("compression", "snappy")
    writer = writer.options(**(options or {})).option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_conf(df.sparkSession, OVERWRITE_MODE, "static"), session_conf(df.sparkSession, *OPEN_FILES):
        writer.saveAsTable(quote_name(table))
