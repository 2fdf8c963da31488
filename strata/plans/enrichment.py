"""Churn features joined with what a customer's delivery history tells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import catalog, jobs
from strata.churn import CUSTOMERS, FEATURE_TABLE_NAME, HEADER_NAMES
from strata.operators.conform import conform_schema, lowercase_columns, validate_rows
from strata.operators.feed import parse_records
from strata.operators.features import project_features
from strata.operators.timeline import summed_up
from strata.plans.common import with_stored_partitions
from strata.plans.feed import PARSED_LINES_SQL
from strata.plans.oracle_sql import CONFORMED_COLUMNS, sql_features
from strata.plans.storage import new_lake
from strata.sinks.tables import replace_table
from strata.sources.tables import load

POSITION = ["extract_date", "file_name", "line_no"]


def dated_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of all valid delivered records, with the extract date, file and line of each.

    Only files in the manifest count, each once, with the extract date of its latest delivery.
    """
    files = load(spark, tables_dir, "feed_files").groupBy("file_name").agg(F.max_by("extract_date", "delivered_at").alias("extract_date"))
    records = parse_records(load(spark, tables_dir, "feed_lines"), HEADER_NAMES, ["file_name", "line_no"]).join(files, "file_name")
    curated = validate_rows(conform_schema(lowercase_columns(records), CUSTOMERS, POSITION), CUSTOMERS)
    return project_features(with_stored_partitions(curated, CUSTOMERS.partition_names), CUSTOMERS, POSITION)


def features_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest features, with how often and how long they were seen, contract changes and change in charges.

    The result is stored as a table of the features layer, partitioned by contract, and read back.
    """
    found = summed_up(dated_features(spark, tables_dir), "customerid", *POSITION, "contract", "monthlycharges")
    names = {"first_day": "first_extract_date", "last_day": "last_extract_date", "changes": "contract_changes", "amount_change": "charge_change"}
    found = found.withColumnsRenamed(names)
    lake, name = new_lake(spark), f"{FEATURE_TABLE_NAME}_history"
    catalog.ensure_layer(spark, lake, jobs.FEATURES)
    table = lake.table(jobs.FEATURES, name)
    replace_table(found, table, lake.table_location(jobs.FEATURES, name), "parquet", CUSTOMERS.partition_names)
    return spark.table(table).select(*found.columns)


DATED_RECORDS_SQL = f"""
SELECT * REPLACE (NULLIF(contract, '') AS contract) FROM (
  SELECT {CONFORMED_COLUMNS}, f.extract_date, p.file_name, p.line_no FROM ({PARSED_LINES_SQL}) p
  JOIN (SELECT file_name, arg_max(extract_date, delivered_at) AS extract_date FROM feed_files GROUP BY file_name) f
    ON p.file_name = f.file_name
) WHERE customerid IS NOT NULL AND tenure >= 0
"""

FEATURES_WITH_HISTORY_SQL = f"""
WITH placed AS (
  SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY customerid) AS records,
         lag(contract) OVER w IS DISTINCT FROM contract AND row_number() OVER w > 1 AS changed
  FROM ({DATED_RECORDS_SQL}) WINDOW w AS (PARTITION BY customerid ORDER BY extract_date, file_name, line_no)
), history AS (
  SELECT customerid AS id, count(*) AS records, min(extract_date) AS first_extract_date, max(extract_date) AS last_extract_date,
         count(*) FILTER (WHERE changed) AS contract_changes,
         max(monthlycharges) FILTER (WHERE n = records) - max(monthlycharges) FILTER (WHERE n = 1) AS charge_change
  FROM placed GROUP BY customerid
)
SELECT f.*, history.* EXCLUDE (id) FROM ({sql_features('SELECT * FROM placed WHERE n = records')}) f JOIN history ON f.customerid = history.id
"""
