"""How subscriber attributes are distributed: drift of the model's features, and the attributes that drive churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.churn import CUSTOMERS
from strata.operators.bins import drift, information
from strata.plans.common import curated_rows
from strata.plans.oracle_sql import VALIDATED_SQL
from strata.sources.tables import load

NUMBERS = ["tenure", "monthlycharges", "totalcharges"]
OTHER_FEATURES = [n for n in CUSTOMERS.feature_names if n not in ("customerid", *NUMBERS)]
OTHER_ATTRIBUTES = [n for n in CUSTOMERS.target_names if n not in ("customerid", "churn", *NUMBERS)]


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each churn feature has moved from the first loaded month, for every later month (UTC)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    return drift(load(spark, tables_dir, "feature_batches"), F.trunc(day, "month"), NUMBERS, OTHER_FEATURES)


def churn_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bits of information that each curated attribute holds about churn."""
    return information(curated_rows(spark, tables_dir), F.col("churn").eqNullSafe("Yes"), NUMBERS, OTHER_ATTRIBUTES)


# Reference SQL (DuckDB dialect). A column is unpivoted to text; numbers also as doubles.


def _unpivoted(source: str, part: str, others: list[str]) -> str:
    numbers = [f"SELECT {part} AS part, '{c}' AS feature, CAST({c} AS DOUBLE) AS number, NULL AS text FROM {source}" for c in NUMBERS]
    texts = [f"SELECT {part}, '{c}', NULL, 'text ' || CAST({c} AS VARCHAR) FROM {source}" for c in others]
    return " UNION ALL ".join(numbers + texts)


def _binned(reference: str) -> str:
    return f"""
ranked AS (
  SELECT feature, number, count(*) OVER (PARTITION BY feature ORDER BY number) AS upto, count(*) OVER (PARTITION BY feature) AS total
  FROM long WHERE number IS NOT NULL AND NOT isnan(number) AND {reference}
), limits AS (
  SELECT DISTINCT feature, min(number) AS decile FROM ranked, range(1, 10) AS tenths(k) WHERE 10 * upto >= k * total GROUP BY feature, k
), valued AS (
  SELECT feature, number, CASE WHEN isnan(number) THEN 'NaN' ELSE CAST(
    (SELECT count(*) FROM limits l WHERE l.feature = v.feature AND l.decile < v.number) AS VARCHAR) END AS bin
  FROM (SELECT DISTINCT feature, number FROM long WHERE number IS NOT NULL) v
), binned AS (
  SELECT part, long.feature, coalesce(text, bin, 'none') AS bin, count(*) AS n
  FROM long LEFT JOIN valued ON long.feature = valued.feature AND long.number = valued.number GROUP BY ALL
)"""


FEATURE_DRIFT_SQL = f"""
WITH loads AS (SELECT *, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS month FROM feature_batches),
long AS ({_unpivoted('loads', 'month', OTHER_FEATURES)}),
{_binned('part = (SELECT min(month) FROM loads)')},
months AS (SELECT month, count(*) AS size FROM loads GROUP BY month),
first AS (SELECT * FROM months ORDER BY month LIMIT 1),
shares AS (
  SELECT m.month, m.size, b.feature, greatest(coalesce(now.n, 0) / m.size, 0.0001) AS p, greatest(coalesce(was.n, 0) / first.size, 0.0001) AS q
  FROM months m CROSS JOIN first CROSS JOIN (SELECT DISTINCT feature, bin FROM binned) b
  LEFT JOIN binned now ON now.part = m.month AND now.feature = b.feature AND now.bin = b.bin
  LEFT JOIN binned was ON was.part = first.month AND was.feature = b.feature AND was.bin = b.bin
  WHERE m.month > first.month
)
SELECT month, feature, size AS rows, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY month, feature, size
"""

CHURN_DRIVERS_SQL = f"""
WITH curated AS (SELECT * REPLACE (NULLIF(contract, '') AS contract) FROM ({VALIDATED_SQL})),
long AS ({_unpivoted('curated', "churn IS NOT DISTINCT FROM 'Yes'", OTHER_ATTRIBUTES)}),
{_binned('true')},
cells AS (
  SELECT feature, bin, n, sum(n) OVER (PARTITION BY feature, bin) AS in_bin, sum(n) OVER (PARTITION BY feature, part) AS of_part,
         sum(n) OVER (PARTITION BY feature) AS total
  FROM binned
)
SELECT feature AS attribute, count(DISTINCT bin) AS bins, sum(n / total * log2(n * total / (in_bin * of_part))) AS information
FROM cells GROUP BY feature
"""
