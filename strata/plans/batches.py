"""Queries over incoming loads of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.churn import CUSTOMERS
from strata.incremental import apply_batches
from strata.session import new_scratch_dir
from strata.sources.tables import load

BATCHES_TABLE = "feature_batches"
LOAD_ORDER = ["loaded_at", "batch_id"]


def _batches(spark, tables_dir):
    return load(spark, tables_dir, BATCHES_TABLE)


def replayed_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table after replaying every batch in load order, each replacing the partitions it contains.

    The replay runs twice, as after a stop: first the batches loaded up to the median load time, then all of them;
    the ledger makes the second run skip what the first applied.
    """
    batches = _batches(spark, tables_dir)
    root = new_scratch_dir(spark, "feature-replay")
    cols = CUSTOMERS.feature_names
    midpoint = batches.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    args = dict(columns=cols, partition="contract", order=LOAD_ORDER, batch_key="batch_id",
                table_path=f"{root}/table", ledger_path=f"{root}/ledger", schema=CUSTOMERS.feature_schema)
    apply_batches(spark, batches.filter(F.col("loaded_at") <= F.lit(midpoint)), **args)
    return apply_batches(spark, batches, **args).select(*cols)


# Reference SQL (DuckDB dialect): for each partition (empty and NULL together), the rows of the last batch in load
# order that contains it.
_FEATURE_COLS = "customerid, gender_bin, seniorcitizen, partner_bin, dependents_bin, tenure, monthlycharges, totalcharges, label"

REPLAYED_FEATURE_TABLE_SQL = f"""
WITH b AS (SELECT *, NULLIF(contract, '') AS part FROM feature_batches),
w AS (
  SELECT part, loaded_at, batch_id,
         row_number() OVER (PARTITION BY part ORDER BY loaded_at DESC, batch_id DESC) AS rn
  FROM (SELECT DISTINCT part, loaded_at, batch_id FROM b)
)
SELECT {_FEATURE_COLS}, b.part AS contract FROM b
JOIN w ON b.part IS NOT DISTINCT FROM w.part AND b.loaded_at = w.loaded_at AND b.batch_id = w.batch_id
WHERE w.rn = 1
"""

FIRST_THEN_LAST_BATCH_SQL = f"""
WITH b AS (SELECT *, NULLIF(contract, '') AS part FROM feature_batches),
o AS (SELECT loaded_at, batch_id, row_number() OVER (ORDER BY loaded_at, batch_id) AS seq,
             count(*) OVER () AS n FROM (SELECT DISTINCT loaded_at, batch_id FROM b)),
first_b AS (SELECT b.* FROM b JOIN o USING (loaded_at, batch_id) WHERE o.seq = 1),
last_b AS (SELECT b.* FROM b JOIN o USING (loaded_at, batch_id) WHERE o.seq = o.n)
SELECT {_FEATURE_COLS}, part AS contract FROM last_b
UNION ALL
SELECT {_FEATURE_COLS}, part AS contract FROM first_b
WHERE NOT EXISTS (SELECT 1 FROM last_b WHERE last_b.part IS NOT DISTINCT FROM first_b.part)
"""
