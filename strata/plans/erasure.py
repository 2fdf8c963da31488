"""Erasure of customers from a whole lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import jobs
from strata.erasure import erase_customers
from strata.plans.oracle_sql import FEATURE_ROWS_SQL
from strata.plans.storage import lake_through
from strata.session import new_scratch_dir

HOUSE_ACCOUNT = "KA-HOUSE-0001"


def house_account_erased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per layer before and after erasing the house account, from the raw table to the document collection."""
    lake = lake_through(spark, tables_dir, jobs.FEATURES)
    csv_dir, collection = new_scratch_dir(spark, "export"), new_scratch_dir(spark, "collection")
    jobs.export_features_csv(spark, lake, csv_dir)
    jobs.load_feature_documents(spark, csv_dir, collection)
    return erase_customers(spark, lake, csv_dir, collection, spark.createDataFrame([(HOUSE_ACCOUNT,)], "id string"))


HOUSE_ACCOUNT_ERASED_SQL = f"""
WITH counts AS (
  SELECT ['raw', 'landing'] AS layers, count(*) AS n, count(*) FILTER (WHERE "customerID" = '{HOUSE_ACCOUNT}') AS erased FROM churn_feed
  UNION ALL
  SELECT ['curated', 'features', 'csv', 'collection'], count(*), count(*) FILTER (WHERE customerid = '{HOUSE_ACCOUNT}')
  FROM ({FEATURE_ROWS_SQL})
)
SELECT unnest(layers) AS layer, n AS rows_before, erased AS rows_erased, n - erased AS rows_after FROM counts
"""
