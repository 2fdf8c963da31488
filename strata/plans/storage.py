"""Queries that store lake tables and read them back: sinks, sources, catalog declarations and the layer jobs.

Each call builds a fresh lake (its own databases under a new folder of the session's shared root), so calls never
see each other's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import catalog, jobs
from strata.catalog import Lake
from strata.churn import CUSTOMERS, FEATURE_TABLE_NAME
from strata.operators.conform import curate, lowercase_columns
from strata.plans import oracle_sql as _sql
from strata.plans.common import curated_rows, raw_feed
from strata.session import new_scratch_dir, unique_suffix
from strata.sinks.files import export_csv, read_csv_export, write_documents
from strata.sinks.tables import overwrite_partitions, replace_table
from strata.sources.documents import read_documents
from strata.sources.tables import load
from strata.spec import ColumnSpec, TableSpec, spec_from_table

BATCHES_TABLE = "feature_batches"
LOAD_ORDER = ["loaded_at", "batch_id"]


def new_lake(spark: SparkSession) -> Lake:
    """A lake in a new folder under the shared root, with database names no other call uses."""
    return Lake(new_scratch_dir(spark, "lake"), f"lake_{unique_suffix()}")


def lake_with_raw(spark: SparkSession, tables_dir: str) -> Lake:
    """A fresh lake whose raw layer holds the raw subscriber table."""
    lake = new_lake(spark)
    catalog.reset_layer(spark, lake, jobs.RAW)
    jobs.write_text_table(spark, raw_feed(spark, tables_dir), lake.table(jobs.RAW, CUSTOMERS.name),
                          lake.table_location(jobs.RAW, CUSTOMERS.name))
    return lake


def lake_through(spark: SparkSession, tables_dir: str, last_stage: str) -> Lake:
    """A fresh lake with every stage up to ``last_stage`` run on the raw subscriber table."""
    lake = lake_with_raw(spark, tables_dir)
    order = [jobs.LANDING, jobs.CURATED, jobs.FEATURES]
    for stage in order[: order.index(last_stage) + 1]:
        if stage == jobs.LANDING:
            jobs.promote_landing(spark, lake, fmt="parquet")
        elif stage == jobs.CURATED:
            jobs.promote_curated(spark, lake, validate=True)
        else:
            jobs.build_features(spark, lake)
    return lake


def _batches(spark, tables_dir):
    return load(spark, tables_dir, BATCHES_TABLE)


def _feature_columns(df: DataFrame) -> DataFrame:
    return df.select(*CUSTOMERS.feature_names)


# -- raw text table ------------------------------------------------------------------------------------------------


def text_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table written into a pipe-delimited text table, replacing its rows, and read back."""
    lake = new_lake(spark)
    catalog.reset_layer(spark, lake, jobs.RAW)
    table = lake.table(jobs.RAW, CUSTOMERS.name)
    return jobs.write_text_table(spark, raw_feed(spark, tables_dir), table, lake.table_location(jobs.RAW, CUSTOMERS.name))


def scanned_text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw layer's text table scanned by name."""
    lake = lake_with_raw(spark, tables_dir)
    return spark.table(lake.table(jobs.RAW, CUSTOMERS.name))


# -- landing ------------------------------------------------------------------------------------------------


def promoted_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table after promoting the raw subscriber table: lower-case names, contract last."""
    lake = lake_through(spark, tables_dir, jobs.LANDING)
    return spark.table(lake.table(jobs.LANDING, CUSTOMERS.name))


def landing_with_declared_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing promotion with the declared Avro types of the column-spec table applied."""
    spec = spec_from_table(load(spark, tables_dir, "column_specs"), CUSTOMERS.name)
    lake = lake_with_raw(spark, tables_dir)
    return jobs.promote_landing(spark, lake, spec, declared_types=True, fmt="parquet")


def _distinct_deliveries(landing: DataFrame, types: dict[str, str]) -> DataFrame:
    return landing.select(*[F.col(c).cast(types[c]).alias(c) for c in landing.columns]).distinct()


def all_tables_promoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and partitions of two tables per layer, after both went twice through raw, landing and curated together.

    Subscribers are split by contract and held to the subscriber rules; deliveries are split by sender system, get the
    types of the manifest, and are stored once each.
    """
    manifest = load(spark, tables_dir, "feed_files")
    types = dict(manifest.dtypes)
    deliveries = TableSpec(
        "deliveries",
        tuple(
            ColumnSpec(i + 1, c, c, "string", "string", c == "sender_system", False, None, None, None, None)
            for i, c in enumerate(manifest.columns)
        ),
    )
    lake = new_lake(spark)
    tables = [
        (CUSTOMERS, raw_feed(spark, tables_dir), curate),
        (deliveries, manifest.select(*[F.col(c).cast("string").alias(c) for c in manifest.columns]),
         lambda landing, spec, validate: _distinct_deliveries(landing, types)),
    ]
    for _ in range(2):
        catalog.reset_layer(spark, lake, jobs.RAW)
        for spec, rows, _ in tables:
            jobs.write_text_table(spark, rows, lake.table(jobs.RAW, spec.name), lake.table_location(jobs.RAW, spec.name))
        for number, (spec, _, quality) in enumerate(tables):
            jobs.promote_landing(spark, lake, spec, fmt="parquet", reset=number == 0)
            jobs.promote_curated(spark, lake, spec, quality=quality)
    counts = None
    for layer in (jobs.RAW, jobs.LANDING, jobs.CURATED):
        for spec, _, _ in tables:
            part = F.coalesce(F.col(spec.partition_names[0]), F.lit("")) if layer != jobs.RAW else F.lit(None)
            distinct = F.count_distinct(part) if layer != jobs.RAW else F.lit(None).cast("bigint")
            one = spark.table(lake.table(layer, spec.name)).agg(F.count(F.lit(1)).alias("rows"), distinct.alias("partitions"))
            one = one.select(F.lit(layer).alias("layer"), F.lit(spec.name).alias("table_name"), "rows", "partitions")
            counts = one if counts is None else counts.unionByName(one)
    return counts


def layer_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows present only in the raw or only in the landing layer, compared as multisets by lower-cased name."""
    lake = lake_through(spark, tables_dir, jobs.LANDING)
    raw = lowercase_columns(spark.table(lake.table(jobs.RAW, CUSTOMERS.name)))
    raw = raw.withColumn("contract", F.when(F.col("contract") != "", F.col("contract")))
    landing = spark.table(lake.table(jobs.LANDING, CUSTOMERS.name))
    return multiset_difference(raw, landing, CUSTOMERS.target_names)


def multiset_difference(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Row counts of both sides and the rows left over on each after pairing equal rows (NULL equals NULL).

    Both sides are tagged and unioned, then grouped once by the row's text, in the form in which text tables keep every
    value apart from NULL and from others. The map-side combine collapses repeated rows before the single shuffle, with no
    join, and one text is far smaller there than many columns.
    """
    row = F.to_csv(F.struct(*columns), catalog.TEXT_TABLE_OPTIONS).alias("_row")
    tagged = left.select(row, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(row, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy("_row").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    return per_row.agg(
        F.sum("_l").cast("bigint").alias("raw_rows"),
        F.sum("_r").cast("bigint").alias("landing_rows"),
        F.sum(F.greatest(F.col("_l") - F.col("_r"), F.lit(0))).cast("bigint").alias("only_raw"),
        F.sum(F.greatest(F.col("_r") - F.col("_l"), F.lit(0))).cast("bigint").alias("only_landing"),
    )


# -- curated (Parquet) -----------------------------------------------------------------------------------------------


def parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated curated rows stored as a Snappy Parquet table partitioned by contract, read back by name."""
    lake = new_lake(spark)
    catalog.ensure_layer(spark, lake, jobs.CURATED)
    table = lake.table(jobs.CURATED, CUSTOMERS.name)
    rows = curated_rows(spark, tables_dir, True)
    replace_table(rows, table, lake.table_location(jobs.CURATED, CUSTOMERS.name), "parquet", CUSTOMERS.partition_names)
    return spark.table(table)


def promoted_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table after the raw, landing and curated stages: typed, blank-filled and validated rows."""
    lake = lake_through(spark, tables_dir, jobs.CURATED)
    return spark.table(lake.table(jobs.CURATED, CUSTOMERS.name))


def scanned_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated Parquet table, written by the curated stage, scanned by name."""
    return promoted_curated(spark, tables_dir)


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected subscriber rows with the first rule each breaks; kept rows go to the curated table."""
    landing = jobs.landing_rows(raw_feed(spark, tables_dir), CUSTOMERS)
    _, quarantine = jobs.store_curated_with_quarantine(spark, new_lake(spark), landing)
    return quarantine


# -- features and publishing -----------------------------------------------------------------------------------------


def built_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table after every stage up to features, read back by name."""
    lake = lake_through(spark, tables_dir, jobs.FEATURES)
    return spark.table(lake.table(jobs.FEATURES, FEATURE_TABLE_NAME))


def exported_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table exported as one CSV file with a header, read back."""
    lake = lake_through(spark, tables_dir, jobs.FEATURES)
    return jobs.export_features_csv(spark, lake, new_scratch_dir(spark, "export"))


def loaded_feature_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported feature CSV loaded into a JSON Lines collection, with the reconciled counts."""
    lake = lake_through(spark, tables_dir, jobs.FEATURES)
    csv_dir = new_scratch_dir(spark, "export")
    jobs.export_features_csv(spark, lake, csv_dir)
    return jobs.load_feature_documents(spark, csv_dir, new_scratch_dir(spark, "collection")).to_frame(spark)


def batch_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of the incoming batches exported as one CSV file with a header, read back."""
    rows = _feature_columns(_batches(spark, tables_dir))
    path = new_scratch_dir(spark, "export")
    export_csv(rows, path, 1)
    return read_csv_export(spark, path, rows.schema)


def documents_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows written as a JSON Lines collection (one document per row, new ids), read back without ids."""
    rows = _feature_columns(_batches(spark, tables_dir))
    path = new_scratch_dir(spark, "collection")
    write_documents(rows, path)
    return read_documents(spark, path, rows.schema).drop("_id")


def reconciled_document_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows loaded into a collection, counted while written and again read back."""
    rows = _feature_columns(_batches(spark, tables_dir))
    return jobs.load_documents(spark, rows, new_scratch_dir(spark, "collection")).to_frame(spark)


def first_then_last_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A partitioned feature table after writing the first batch, then the last, each replacing its partitions."""
    batches = _batches(spark, tables_dir)
    lake = new_lake(spark)
    catalog.ensure_layer(spark, lake, jobs.FEATURES)
    table = lake.table(jobs.FEATURES, FEATURE_TABLE_NAME)
    catalog.declare_parquet_table(spark, table, CUSTOMERS.feature_schema, CUSTOMERS.partition_names,
                                  lake.table_location(jobs.FEATURES, FEATURE_TABLE_NAME))
    ordering = F.struct(*[F.col(c) for c in LOAD_ORDER])
    ends = batches.agg(F.min(ordering).alias("first"), F.max(ordering).alias("last")).first()
    for end in (ends["first"], ends["last"]):
        one = batches.filter((F.col("loaded_at") == F.lit(end["loaded_at"])) & (F.col("batch_id") == F.lit(end["batch_id"])))
        overwrite_partitions(_feature_columns(one), table)
    return spark.table(table)


# -- catalog declarations --------------------------------------------------------------------------------------------


def declared_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared columns of the raw text table built from the column-spec table."""
    spec = spec_from_table(load(spark, tables_dir, "column_specs"), CUSTOMERS.name)
    lake = new_lake(spark)
    catalog.reset_layer(spark, lake, jobs.RAW)
    table = lake.table(jobs.RAW, spec.name)
    catalog.declare_text_table(spark, table, spec.source_names, lake.table_location(jobs.RAW, spec.name))
    return catalog.declared_columns(spark, table)


def declared_parquet_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table declared twice (the second declaration changes nothing), with its declared columns."""
    spec = spec_from_table(load(spark, tables_dir, "column_specs"), CUSTOMERS.name)
    lake = new_lake(spark)
    catalog.ensure_layer(spark, lake, jobs.FEATURES)
    table = lake.table(jobs.FEATURES, FEATURE_TABLE_NAME)
    for _ in range(2):
        catalog.declare_parquet_table(spark, table, spec.feature_schema, spec.partition_names,
                                      lake.table_location(jobs.FEATURES, FEATURE_TABLE_NAME))
    return catalog.declared_columns(spark, table)


# Reference SQL (DuckDB dialect): what each stored table must hold when read back.

RAW_ROWS_SQL = "SELECT * FROM churn_feed"

_LOWER_LAYERED = ", ".join(
    f'"{c.source_name}" AS {c.target_name}' for c in CUSTOMERS.layered if not c.is_partition
)

LANDING_ROWS_SQL = f"SELECT {_LOWER_LAYERED}, NULLIF(Contract, '') AS contract FROM churn_feed"

LANDING_WITH_DECLARED_TYPES_SQL = (
    "SELECT "
    + ", ".join(
        (
            f"{_sql.sql_cast_int(chr(34) + c.source_name + chr(34))} AS {c.target_name}" if c.avro_type == "int"
            else f"{_sql.sql_cast_double(chr(34) + c.source_name + chr(34))} AS {c.target_name}" if c.avro_type == "double"
            else f'"{c.source_name}" AS {c.target_name}'
        )
        for c in CUSTOMERS.layered if not c.is_partition
    )
    + ", NULLIF(Contract, '') AS contract FROM churn_feed"
)

LAYER_DIFFERENCES_SQL = (
    "SELECT count(*) AS raw_rows, count(*) AS landing_rows, CAST(0 AS BIGINT) AS only_raw, "
    "CAST(0 AS BIGINT) AS only_landing FROM churn_feed"
)

CURATED_ROWS_SQL = f"SELECT * REPLACE (NULLIF(contract, '') AS contract) FROM ({_sql.VALIDATED_SQL})"

ALL_TABLES_PROMOTED_SQL = (
    "WITH deliveries AS (SELECT DISTINCT * FROM feed_files), "
    f"curated AS ({CURATED_ROWS_SQL}) "
    "SELECT 'raw' AS layer, 'customers' AS table_name, count(*) AS rows, CAST(NULL AS BIGINT) AS partitions FROM churn_feed "
    "UNION ALL SELECT 'raw', 'deliveries', count(*), NULL FROM feed_files "
    "UNION ALL SELECT 'landing', 'customers', count(*), count(DISTINCT coalesce(Contract, '')) FROM churn_feed "
    "UNION ALL SELECT 'landing', 'deliveries', count(*), count(DISTINCT coalesce(sender_system, '')) FROM feed_files "
    "UNION ALL SELECT 'curated', 'customers', count(*), count(DISTINCT coalesce(contract, '')) FROM curated "
    "UNION ALL SELECT 'curated', 'deliveries', count(*), count(DISTINCT coalesce(sender_system, '')) FROM deliveries"
)

FEATURE_TABLE_SQL = _sql.FEATURE_ROWS_SQL

LOADED_FEATURE_DOCUMENTS_SQL = (
    f"SELECT count(*) AS source_rows, count(*) AS target_rows, true AS counts_match FROM ({_sql.FEATURE_ROWS_SQL})"
)

_REASON = (
    "CASE WHEN customerID IS NULL THEN 'customerid_null' WHEN tenure IS NULL THEN 'tenure_missing' "
    f"WHEN {_sql.sql_cast_int('tenure')} IS NULL THEN 'tenure_unparseable' "
    f"WHEN {_sql.sql_cast_int('tenure')} < 0 THEN 'tenure_negative' END"
)

QUARANTINED_ROWS_SQL = (
    f"SELECT * FROM (SELECT {_LOWER_LAYERED}, Contract AS contract, {_REASON} AS reason FROM churn_feed) "
    "WHERE reason IS NOT NULL"
)

BATCH_FEATURE_ROWS_SQL = (
    "SELECT customerid, gender_bin, seniorcitizen, partner_bin, dependents_bin, tenure, monthlycharges, "
    "totalcharges, label, contract FROM feature_batches"
)

RECONCILED_DOCUMENT_LOAD_SQL = (
    "SELECT count(*) AS source_rows, count(*) AS target_rows, true AS counts_match FROM feature_batches"
)

DECLARED_TEXT_COLUMNS_SQL = (
    "SELECT position, source_name AS col_name, 'string' AS data_type, false AS is_partition "
    "FROM column_specs WHERE table_name = 'customers'"
)

DECLARED_PARQUET_COLUMNS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY is_partition, position) AS INTEGER) AS position, "
    "feature_name AS col_name, CASE WHEN flag_value IS NOT NULL THEN 'int' ELSE curated_type END AS data_type, "
    "is_partition FROM column_specs WHERE table_name = 'customers' AND feature_name IS NOT NULL"
)
