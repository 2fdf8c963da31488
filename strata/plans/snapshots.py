"""A churn training set of monthly snapshots, from delivery files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import catalog, jobs
from strata.churn import FEATURE_TABLE_NAME
from strata.operators.snapshots import monthly_snapshots
from strata.plans.enrichment import DATED_RECORDS_SQL, POSITION, dated_features
from strata.plans.oracle_sql import sql_features
from strata.plans.storage import new_lake
from strata.sinks.tables import replace_table

#: Months after a snapshot in which a subscriber's churn counts.
HORIZON = 3


def churn_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of all current subscribers at every month's end, labelled by whether they churned in the three months after.

    The training set is stored as a table of the features layer, partitioned by snapshot, and read back.
    """
    day, *order = POSITION
    found = monthly_snapshots(dated_features(spark, tables_dir), "customerid", day, order, "label", HORIZON)
    lake, name = new_lake(spark), f"{FEATURE_TABLE_NAME}_snapshots"
    catalog.ensure_layer(spark, lake, jobs.FEATURES)
    table = lake.table(jobs.FEATURES, name)
    replace_table(found, table, lake.table_location(jobs.FEATURES, name), "parquet", ["snapshot_date"])
    return spark.table(table).select(*found.columns)


CHURN_SNAPSHOTS_SQL = f"""
WITH r AS ({DATED_RECORDS_SQL}), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(extract_date)), date_trunc('month', max(extract_date)) - INTERVAL {HORIZON} MONTH,
                                INTERVAL 1 MONTH)) AS month FROM r
), known AS (
  SELECT CAST(m.month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS snapshot_date, r.*
  FROM months m JOIN r ON r.extract_date < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, customerid ORDER BY extract_date DESC, file_name DESC, line_no DESC) = 1
), labelled AS (
  SELECT k.* REPLACE (CASE WHEN EXISTS (
    SELECT 1 FROM r WHERE r.customerid = k.customerid AND r.churn = 'Yes' AND r.extract_date > k.snapshot_date
      AND r.extract_date < date_trunc('month', k.snapshot_date) + INTERVAL {HORIZON + 1} MONTH
  ) THEN 'Yes' ELSE 'No' END AS churn)
  FROM known k WHERE churn IS DISTINCT FROM 'Yes'
)
SELECT snapshot_date, f.* FROM (SELECT DISTINCT snapshot_date FROM labelled) s,
  LATERAL ({sql_features('SELECT * FROM labelled l WHERE l.snapshot_date = s.snapshot_date')}) f
"""
