"""Shared building blocks of the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.churn import CUSTOMERS
from strata.operators.conform import curate, lowercase_columns, stored_partition_value
from strata.operators.features import project_features
from strata.sources.tables import load

RAW_TABLE = "churn_feed"


def raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw layer: 21 all-string columns named as the delivery header."""
    return load(spark, tables_dir, RAW_TABLE)


def with_stored_partitions(df: DataFrame, columns: list[str]) -> DataFrame:
    """Partition columns as they read back from a partitioned table (empty becomes NULL)."""
    return df.select(*[stored_partition_value(c).alias(c) if c in columns else F.col(f"`{c}`") for c in df.columns])


def curated_rows(spark: SparkSession, tables_dir: str, validate: bool = True) -> DataFrame:
    """Curated subscribers as the curated table holds them."""
    cur = curate(lowercase_columns(raw_feed(spark, tables_dir)), CUSTOMERS, validate)
    return with_stored_partitions(cur, CUSTOMERS.partition_names)


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows as the feature table holds them, from validated curated rows."""
    return project_features(curated_rows(spark, tables_dir, True), CUSTOMERS)
