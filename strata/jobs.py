"""The lake's stages, each its own entry point reading only the previous stage's stored table.

    delivery files -> raw (pipe-delimited text) -> landing (Avro or Parquet) -> curated (Snappy Parquet)
                   -> features (Snappy Parquet, partition overwrite) -> CSV export -> document collection

Every stage is idempotent: rerunning it on the same input leaves the same tables, so after a stop the chain resumes
at the stage that failed. Raw and landing are rebuilt from scratch, curated is replaced whole, and features replace
only the partitions present in their input.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import catalog
from strata.catalog import Lake
from strata.churn import CUSTOMERS, FEATURE_TABLE_NAME
from strata.functions.casts import cast_to
from strata.operators.conform import curate, lowercase_columns, split_rejects
from strata.operators.features import project_features
from strata.operators.preview import preview
from strata.sinks.files import export_csv, read_csv_export, write_counted, write_documents
from strata.sinks.tables import overwrite_partitions, replace_rows, replace_table
from strata.sources.delimited import read_csv_inferred, read_delimited
from strata.sources.documents import read_documents
from strata.spec import SPARK_TYPES, TableSpec

RAW, LANDING, CURATED, FEATURES = "raw", "landing", "curated", "features"


log = logging.getLogger("strata.jobs")


# -- raw -----------------------------------------------------------------------------------------------------------


def ingest_raw(
    spark: SparkSession, lake: Lake, source: str | list[str], spec: TableSpec = CUSTOMERS, reset: bool = True
) -> DataFrame:
    """Load delimited delivery files into a freshly reset raw layer; return the raw table read back.

    With ``reset`` off the layer's other tables stay, so several tables can be loaded one after another.
    """
    (catalog.reset_layer if reset else catalog.ensure_layer)(spark, lake, RAW)
    table = lake.table(RAW, spec.name)
    catalog.declare_text_table(spark, table, spec.source_names, lake.table_location(RAW, spec.name))
    replace_rows(read_delimited(spark, source, spec.raw_schema), table)
    preview(spark.table(table), 5, [spec.source_names[0], spec.source_names[1], spec.source_names[-1]]).show()
    return spark.table(table)


def write_text_table(spark: SparkSession, df: DataFrame, table: str, location: str) -> DataFrame:
    """Declare the pipe-delimited text table if absent and replace all its rows with ``df``; return it read back."""
    catalog.declare_text_table(spark, table, df.columns, location)
    replace_rows(df, table)
    return spark.table(table)


# -- landing -------------------------------------------------------------------------------------------------------


def landing_schema(spec: TableSpec, declared_types: bool) -> T.StructType:
    """Landing columns: strings, or the declared Avro types on request; partition columns are strings, last."""
    fields = []
    for c in spec.layered:
        kind = c.avro_type if declared_types and c.avro_type and not c.is_partition else "string"
        fields.append(T.StructField(c.target_name, SPARK_TYPES[kind], True))
    return T.StructType(fields)


def landing_rows(raw: DataFrame, spec: TableSpec, declared_types: bool = False) -> DataFrame:
    """Raw rows with lower-case names, partition columns last, optionally cast to the declared types."""
    low = lowercase_columns(raw)
    schema = landing_schema(spec, declared_types)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append((cast_to(c, f.dataType.simpleString()) if f.dataType != T.StringType() else c).alias(f.name))
    return low.select(cols)


def promote_landing(
    spark: SparkSession,
    lake: Lake,
    spec: TableSpec = CUSTOMERS,
    declared_types: bool = False,
    fmt: str = "avro",
    reset: bool = True,
) -> DataFrame:
    """Copy the raw table into a freshly reset landing layer, Snappy-compressed and split by the spec's partition.

    ``fmt`` names the storage format. ``avro`` needs Spark's Avro module, and fails without it; ``parquet`` is always
    there. With ``reset`` off the layer's other tables stay.
    """
    raw = spark.table(lake.table(RAW, spec.name))
    (catalog.reset_layer if reset else catalog.ensure_layer)(spark, lake, LANDING)
    table, options = lake.table(LANDING, spec.name), {"recordName": spec.name} if fmt == "avro" else {}
    rows = landing_rows(raw, spec, declared_types)
    replace_table(rows, table, lake.table_location(LANDING, spec.name), fmt, spec.partition_names, options)
    preview(spark.table(table), 5).show()
    return spark.table(table)


# -- curated -------------------------------------------------------------------------------------------------------


def promote_curated(
    spark: SparkSession,
    lake: Lake,
    spec: TableSpec = CUSTOMERS,
    validate: bool = True,
    quality: Callable[[DataFrame, TableSpec, bool], DataFrame] = curate,
) -> DataFrame:
    """Apply the table's ``quality`` function to landing rows; replace the curated table (Snappy Parquet, partitioned).

    The default types, blank-fills and validates rows by the spec.
    """
    catalog.ensure_layer(spark, lake, CURATED)
    landing = spark.table(lake.table(LANDING, spec.name))
    table = lake.table(CURATED, spec.name)
    replace_table(quality(landing, spec, validate), table, lake.table_location(CURATED, spec.name), "parquet",
                  spec.partition_names, dealt=quality is curate)
    preview(spark.table(table), 5).show()
    return spark.table(table)


def store_curated_with_quarantine(
    spark: SparkSession, lake: Lake, landing: DataFrame, spec: TableSpec = CUSTOMERS
) -> tuple[DataFrame, DataFrame]:
    """Replace the curated table with the valid rows of ``landing`` and a quarantine table with the others.

    Each rejected row keeps its landing text and carries the first rule it breaks; kept plus rejected rows equal the
    input. Returns both tables read back.
    """
    catalog.ensure_layer(spark, lake, CURATED)
    kept, rejected = split_rejects(landing, spec)
    table, quarantine = lake.table(CURATED, spec.name), lake.table(CURATED, f"{spec.name}_quarantine")
    replace_table(kept, table, lake.table_location(CURATED, spec.name), "parquet", spec.partition_names)
    replace_table(rejected, quarantine, lake.table_location(CURATED, f"{spec.name}_quarantine"), "parquet")
    return spark.table(table), spark.table(quarantine)


# -- features ------------------------------------------------------------------------------------------------------


def build_features(spark: SparkSession, lake: Lake, spec: TableSpec = CUSTOMERS) -> DataFrame:
    """Derive the feature table from curated rows, replacing only the partitions present in them."""
    catalog.ensure_layer(spark, lake, FEATURES)
    table = lake.table(FEATURES, FEATURE_TABLE_NAME)
    catalog.declare_parquet_table(spark, table, spec.feature_schema, spec.partition_names,
                                  lake.table_location(FEATURES, FEATURE_TABLE_NAME))
    features = project_features(spark.table(lake.table(CURATED, spec.name)), spec)
    overwrite_partitions(features, table, dealt=True)
    catalog.recover_partitions(spark, table)
    return spark.table(table)


# -- publishing ----------------------------------------------------------------------------------------------------


def export_features_csv(spark: SparkSession, lake: Lake, target: str, spec: TableSpec = CUSTOMERS, files: int = 1) -> DataFrame:
    """Export the feature table to ``target`` as ``files`` CSV files with a header; return the export read back."""
    features = spark.table(lake.table(FEATURES, FEATURE_TABLE_NAME))
    export_csv(features, target, files, stored=True)
    return read_csv_export(spark, target, spec.feature_schema)


@dataclass(frozen=True)
class Reconciliation:
    source_rows: int
    target_rows: int

    @property
    def counts_match(self) -> bool:
        return self.source_rows == self.target_rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.source_rows, self.target_rows, self.counts_match)],
            "source_rows bigint, target_rows bigint, counts_match boolean",
        )


def load_documents(spark: SparkSession, rows: DataFrame, collection: str, fmt: str = "json",
                   options: dict | None = None) -> Reconciliation:
    """Replace a collection with ``rows`` (counted while written), then count the collection read back."""
    written = write_counted(rows, lambda df: write_documents(df, collection, fmt, options))
    stored = read_documents(spark, collection, rows.schema, fmt, options).count()
    result = Reconciliation(written, stored)
    log.info("documents: %d rows written, %d in the collection, counts match: %s", written, stored, result.counts_match)
    return result


def load_feature_documents(spark: SparkSession, csv_dir: str, collection: str, fmt: str = "json",
                           options: dict | None = None) -> Reconciliation:
    """Load the exported feature CSV (header, inferred types) into the collection and reconcile the counts."""
    return load_documents(spark, read_csv_inferred(spark, csv_dir), collection, fmt, options)


def layer_counts(spark: SparkSession, lake: Lake, csv_dir: str, collection: str, spec: TableSpec = CUSTOMERS) -> DataFrame:
    """Rows per layer, from the stored tables, the CSV export and the collection."""
    parts = [
        ("raw", spark.table(lake.table(RAW, spec.name))),
        ("landing", spark.table(lake.table(LANDING, spec.name))),
        ("curated", spark.table(lake.table(CURATED, spec.name))),
        ("features", spark.table(lake.table(FEATURES, FEATURE_TABLE_NAME))),
        ("csv", read_csv_export(spark, csv_dir, spec.feature_schema)),
        ("collection", read_documents(spark, collection, T.StructType([]), with_id=True)),
    ]
    out = None
    for name, df in parts:
        counted = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out
