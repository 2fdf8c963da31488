"""Data-quality profiles of raw text tables.

Each profile unpivots the profiled columns into (column, value) pairs and aggregates twice: first by (column, value),
which Spark combines map-side so a hot value costs one row per task, then by column over the much smaller result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.casts import cast_to, fill_blank
from strata.spec import TableSpec


def _pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) per input row and column; values cast to string."""
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value"
    )


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, NULLs, empty strings, padded values (space or tab at either end) and distinct values."""
    columns = columns or df.columns
    counted = _pairs(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    padded = (v != "") & v.rlike(r"^[ \t]|[ \t]\z")
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empties"),
        F.coalesce(F.sum(F.when(padded, F.col("n"))), F.lit(0)).cast("bigint").alias("padded"),
        F.count(v).alias("distinct_values"),
    )


def cast_failure_profile(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per numeric source column: non-NULL values, values the curated cast turns into NULL, distinct failing texts.

    Blank-filled columns are filled before casting, as in the curated layer. NaN and infinities are not failures.
    One scan: each row becomes one (column, value, failed) entry per numeric column.
    """
    entries = []
    for c in spec.columns:
        if c.curated_type not in ("int", "double"):
            continue
        text = F.col(f"`{c.source_name}`")
        src = fill_blank(text, c.blank_default) if c.blank_default is not None else text
        entries.append(
            F.struct(
                F.lit(c.source_name).alias("column_name"),
                text.alias("value"),
                cast_to(src, c.curated_type).isNull().alias("failed"),
            )
        )
    pairs = raw.select(F.explode(F.array(*entries)).alias("e")).select("e.*").filter(F.col("value").isNotNull())
    counted = pairs.groupBy("column_name", "value", "failed").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("non_null"),
        F.coalesce(F.sum(F.when(F.col("failed"), F.col("n"))), F.lit(0)).cast("bigint").alias("failed"),
        F.count(F.when(F.col("failed"), F.lit(1))).alias("distinct_failed"),
    )


def flag_variant_audit(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Every raw value of each encoded column with its count, its exact-match flag and a lenient-match flag.

    One scan and one map-side-combined aggregation over (column, value) entries of all encoded columns.
    """
    flagged = [c for c in spec.columns if c.flag_value is not None]
    entries = [
        F.struct(F.lit(c.source_name).alias("column_name"), F.col(f"`{c.source_name}`").alias("raw_value"))
        for c in flagged
    ]
    counted = (
        raw.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.*")
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    target = F.lit(None).cast("string")
    for c in flagged:
        target = F.when(F.col("column_name") == c.source_name, F.lit(c.flag_value)).otherwise(target)
    exact = F.when(F.col("raw_value") == target, F.lit(1)).otherwise(F.lit(0))
    trimmed = F.regexp_replace(F.col("raw_value"), r"^[ \t]+|[ \t]+\z", "")
    lenient = F.when(F.lower(trimmed) == F.lower(target), F.lit(1)).otherwise(F.lit(0))
    return counted.select("column_name", "raw_value", "rows", exact.alias("flag"), lenient.alias("lenient_flag"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys (NULL left out) on two or more rows, with their row count and number of distinct full rows.

    Full rows are first counted as groups of all columns (NULL equal to NULL), then rolled up by key; both steps
    aggregate map-side, so a key holding a large share of rows does not land whole in one task.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    per_row = df.filter(F.col(f"`{key}`").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(F.col(f"`{key}`"))
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") >= 2)
    )
