"""Reading delimited text files: pipe-delimited deliveries line by line, comma-separated ones with Spark's CSV source."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from strata.functions.delimited import record_fields, split_fields, strip_trailing_cr


def _without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops the first line of every file: the first of a part that begins at the file's start."""
    last = pa.nulls(1, pa.string())
    for batch in batches:
        if batch.num_rows:
            parts = pc.binary_join_element_wise(batch["path"], pc.cast(batch["start"], pa.string()), " ")
            before = pa.concat_arrays([last, parts[:-1]])
            first = pc.fill_null(pc.not_equal(parts, before), True)
            last = parts[-1:]
            kept = pc.invert(pc.and_(first, pc.equal(batch["start"], 0)))
            yield batch.select(["line", "file_name"]).filter(kept)


def record_lines(reader: DataFrameReader | DataStreamReader, path: str | list[str]) -> DataFrame:
    """``line`` and ``file_name`` (the base name) of every record in delivery files: each line but a file's first, unless it
    is empty or only a carriage return. Files are split over tasks at line breaks."""
    where = F.col("_metadata")
    lines = reader.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        where["file_name"].alias("file_name"),
        where["file_path"].alias("path"),
        where["file_block_start"].alias("start"),
    )
    return lines.mapInArrow(_without_headers, "line string, file_name string").where(strip_trailing_cr("line") != "")


def parsed_records(lines: DataFrame, schema: T.StructType, file_name_col: str | None = None) -> DataFrame:
    """Record lines bound by position to ``schema`` (all strings); with ``file_name_col`` each row's file in that column."""
    names = [F.col("file_name").alias(file_name_col)] if file_name_col else []
    return lines.select("file_name", split_fields("line").alias("tokens")).select(*record_fields("tokens", schema.names), *names)


def read_delimited(
    spark: SparkSession, path: str | list[str], schema: T.StructType, file_name_col: str | None = None
) -> DataFrame:
    """Pipe-delimited files bound by position to ``schema`` (all strings); each file's first line is skipped.

    Lines are split by the same rules as lines that come in a table. With ``file_name_col`` the base name of each row's
    file is added as that column.
    """
    return parsed_records(record_lines(spark.read, path), schema, file_name_col)


def has_long_records(spark: SparkSession, path: str) -> bool:
    """Whether some value may hold a line break: a line then has an odd number of quotes, with or without those that a
    backslash escapes, or a carriage return before its end."""

    def odd(text: Column) -> Column:
        return (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1

    line = F.col("value")
    quoted = line.contains('"') & (odd(line) | odd(F.regexp_replace(line, r"\\.", "")))
    broken = quoted | (line.contains("\r") & line.rlike(r"\r[^\r]"))
    return not spark.read.option("lineSep", "\n").text(path).where(broken).isEmpty()


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated file with a header; each column typed as the narrowest of int, bigint, double and string.

    Files are split over tasks, unless values hold line breaks.
    """
    reader = (
        spark.read.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", has_long_records(spark, path))
    )
    inferred = reader.option("inferSchema", "true").csv(path).schema
    return reader.schema(T.StructType([T.StructField(f.name, _number_or_text(f.dataType)) for f in inferred])).csv(path)


def _number_or_text(inferred: T.DataType) -> T.DataType:
    if isinstance(inferred, (T.IntegerType, T.LongType, T.DoubleType)):
        return inferred
    return T.DoubleType() if isinstance(inferred, T.DecimalType) else T.StringType()
