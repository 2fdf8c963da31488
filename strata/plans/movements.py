"""Monthly movements of the subscriber base, from delivery files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.churn import HEADER_NAMES
from strata.functions.casts import cast_double
from strata.operators.feed import parse_records
from strata.operators.movements import monthly_movements
from strata.plans.feed import PARSED_LINES_SQL
from strata.plans.oracle_sql import sql_cast_double
from strata.sources.tables import load


def subscriber_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active subscribers at every month's end, who joined, churned and returned since the last, and their charges.

    Only files in the manifest count, each once, with the extract date of its latest delivery.
    """
    files = load(spark, tables_dir, "feed_files").groupBy("file_name").agg(F.max_by("extract_date", "delivered_at").alias("extract_date"))
    records = parse_records(load(spark, tables_dir, "feed_lines"), HEADER_NAMES, ["file_name", "line_no"]).join(files, "file_name")
    active = ~F.col("Churn").eqNullSafe("Yes")
    found = monthly_movements(records, "customerID", "extract_date", ["file_name", "line_no"], active, cast_double("MonthlyCharges"))
    return found.withColumnRenamed("amount", "monthlycharges")


SUBSCRIBER_MOVEMENTS_SQL = f"""
WITH r AS (
  SELECT p."customerID" AS id, f.extract_date, p.file_name, p.line_no, p."Churn" IS DISTINCT FROM 'Yes' AS active,
         {sql_cast_double('p."MonthlyCharges"')} AS charge
  FROM ({PARSED_LINES_SQL}) p
  JOIN (SELECT file_name, arg_max(extract_date, delivered_at) AS extract_date FROM feed_files GROUP BY file_name) f
    ON p.file_name = f.file_name
  WHERE p."customerID" IS NOT NULL
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(extract_date)), date_trunc('month', max(extract_date)), INTERVAL 1 MONTH)) AS DATE) AS month FROM r
), ends AS (
  SELECT m.month, r.id, arg_max({{'active': active, 'charge': charge}}, (extract_date, file_name, line_no)) AS s
  FROM months m JOIN r ON r.extract_date < m.month + INTERVAL 1 MONTH GROUP BY ALL
), moved AS (
  SELECT a.month, a.s.active AS active, a.s.charge AS charge, b.s.active AS before
  FROM ends a LEFT JOIN ends b ON a.id = b.id AND b.month = a.month - INTERVAL 1 MONTH
)
SELECT month, count(*) FILTER (WHERE active) AS subscribers, count(*) FILTER (WHERE active AND before IS NULL) AS joined,
       count(*) FILTER (WHERE NOT active AND before) AS churned, count(*) FILTER (WHERE active AND NOT before) AS returned,
       coalesce(sum(charge) FILTER (WHERE active AND isfinite(charge)), 0) AS monthlycharges
FROM moved GROUP BY month
"""
