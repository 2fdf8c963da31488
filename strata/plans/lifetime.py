"""Lifetime values of subscribers, published with their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import jobs
from strata.operators.lifetime import with_lifetime_value
from strata.plans.common import feature_rows
from strata.plans.oracle_sql import FEATURE_ROWS_SQL, SURVIVAL_BY_CONTRACT_SQL
from strata.session import new_scratch_dir
from strata.sources.documents import read_documents


def published_lifetime_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document collection with each subscriber's features, expected further months and lifetime value, read back."""
    rows = with_lifetime_value(feature_rows(spark, tables_dir))
    collection = new_scratch_dir(spark, "collection")
    jobs.load_documents(spark, rows, collection)
    return read_documents(spark, collection, rows.schema, with_id=False)


PUBLISHED_LIFETIME_VALUES_SQL = f"""
WITH steps AS (
  SELECT contract, tenure, survival, coalesce(lead(tenure) OVER (PARTITION BY contract ORDER BY tenure), tenure + 1) AS until
  FROM ({SURVIVAL_BY_CONTRACT_SQL})
), ahead AS (
  SELECT a.contract, a.tenure, sum(b.survival * (b.until - greatest(b.tenure, a.tenure + 1))) / nullif(any_value(a.survival), 0) AS months
  FROM steps a JOIN steps b ON a.contract IS NOT DISTINCT FROM b.contract AND b.tenure >= a.tenure GROUP BY a.contract, a.tenure
)
SELECT f.*, CASE WHEN label = 1 THEN 0 ELSE months END AS expected_months, monthlycharges * CASE WHEN label = 1 THEN 0 ELSE months END AS CLTV
FROM ({FEATURE_ROWS_SQL}) f JOIN ahead ON f.contract IS NOT DISTINCT FROM ahead.contract AND f.tenure = ahead.tenure
"""
