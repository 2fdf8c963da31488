"""Queries over delivery files (their lines) and the delivery manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.churn import HEADER_NAMES
from strata.incremental import upsert_files
from strata.operators import feed
from strata.operators.history import versions
from strata.session import new_scratch_dir, shared_root
from strata.sources.tables import load

LINES_TABLE = "feed_lines"
FILES_TABLE = "feed_files"
RECORD_ORDER = ["extract_date", "file_name", "line_no"]
# Fields whose change opens a new version of a customer; tenure and total charges grow every month and are not tracked.
UNTRACKED = {"customerID", "tenure", "TotalCharges"}


def _lines(spark, tables_dir):
    return load(spark, tables_dir, LINES_TABLE)


def _files(spark, tables_dir):
    return load(spark, tables_dir, FILES_TABLE)


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery file's header line checked against the expected column names."""
    return feed.check_headers(_lines(spark, tables_dir), HEADER_NAMES)


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines without exactly one field per header name, written to a quarantine dataset and read back."""
    out = new_scratch_dir(spark, "quarantine-lines")
    feed.malformed_lines(_lines(spark, tables_dir), len(HEADER_NAMES)).write.parquet(out)
    return spark.read.parquet(out)


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest against received files: missing and unlisted files, declared against parsed record counts."""
    return feed.reconcile_manifest(_files(spark, tables_dir), _lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once under the same name, with first and last arrival."""
    return feed.redeliveries(_files(spark, tables_dir))


def latest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer table keyed by id holding each customer's latest record, merged file by file with a ledger.

    Files that arrived first are merged in a first run; a second run over all files skips them and merges the rest.
    """
    files = _files(spark, tables_dir)
    records = feed.listed_records(_lines(spark, tables_dir), files, HEADER_NAMES)
    # Both merge rounds read the records: parse the lines once into the shared checkpoint folder.
    shared_root(spark)
    records = records.select(*HEADER_NAMES, "extract_date", "file_name", "line_no").checkpoint(eager=True)
    root = new_scratch_dir(spark, "customers-latest")
    arrivals = feed.listed_files(files)
    midpoint = arrivals.agg(F.percentile_approx("first_delivered_at", 0.5)).first()[0]
    early = arrivals.filter(F.col("first_delivered_at") <= F.lit(midpoint))
    args = dict(key="customerID", order=RECORD_ORDER, state_root=f"{root}/state", ledger_path=f"{root}/ledger")
    upsert_files(spark, records, early, **args)
    state = upsert_files(spark, records, arrivals, **args)
    return state.select(*HEADER_NAMES, "extract_date", "file_name")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history per customer: a new version whenever a tracked field changes."""
    records = feed.listed_records(_lines(spark, tables_dir), _files(spark, tables_dir), HEADER_NAMES)
    tracked = [n for n in HEADER_NAMES if n not in UNTRACKED]
    return versions(records, "customerID", "file_name", "extract_date", "line_no", tracked)


# Reference SQL (DuckDB dialect). Quoted fields are protected by swapping an inner separator for \x01 before
# splitting, which holds for quoted values with one separator, as the delivery files have.
_EXPECTED_LIST = "[" + ", ".join(f"'{n}'" for n in HEADER_NAMES) + "]"
_EXPECTED_LOWER = "[" + ", ".join(f"'{n.lower()}'" for n in HEADER_NAMES) + "]"

HEADER_CHECK_SQL = f"""
WITH h AS (SELECT file_name, line, starts_with(line, chr(65279)) AS has_bom FROM feed_lines WHERE line_no = 1),
s AS (
  SELECT file_name, has_bom,
         string_split(regexp_replace(CASE WHEN has_bom THEN substr(line, 2) ELSE line END, '\\r$', ''), '|') AS names
  FROM h
)
SELECT file_name, has_bom, CAST(len(names) AS INTEGER) AS field_count,
       list_transform(names, lambda x: lower(regexp_replace(x, '^ +| +$', '', 'g'))) = {_EXPECTED_LOWER} AS names_match,
       list_transform(names, lambda x: regexp_replace(x, '^ +| +$', '', 'g')) = {_EXPECTED_LIST} AS exact_case
FROM s
"""

_RECORD_LINES = """
SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS l FROM feed_lines
WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''
"""

MALFORMED_LINES_SQL = f"""
WITH r AS ({_RECORD_LINES}),
c AS (SELECT file_name, line_no, line, regexp_replace(l, '"[^"]*"', '', 'g') AS u FROM r)
SELECT file_name, line_no, CAST(length(u) - length(replace(u, '|', '')) + 1 AS INTEGER) AS field_count, line
FROM c WHERE length(u) - length(replace(u, '|', '')) + 1 <> {len(HEADER_NAMES)}
"""

MANIFEST_RECONCILIATION_SQL = """
WITH latest AS (
  SELECT file_name, declared_rows,
         row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC) AS rn
  FROM feed_files
), listed AS (SELECT file_name, declared_rows FROM latest WHERE rn = 1),
received AS (
  SELECT file_name,
         count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS data_rows
  FROM feed_lines GROUP BY file_name
)
SELECT coalesce(l.file_name, r.file_name) AS file_name, l.file_name IS NOT NULL AS in_manifest,
       r.file_name IS NOT NULL AS has_lines, l.declared_rows, coalesce(r.data_rows, 0) AS data_rows,
       CASE WHEN r.file_name IS NULL THEN 'missing_file' WHEN l.file_name IS NULL THEN 'unlisted_file'
            WHEN l.declared_rows IS NULL THEN 'no_declared_count'
            WHEN l.declared_rows <> coalesce(r.data_rows, 0) THEN 'mismatch' ELSE 'ok' END AS status
FROM listed l FULL OUTER JOIN received r ON l.file_name = r.file_name
"""

REDELIVERED_FILES_SQL = """
SELECT file_name, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at, min(extract_date) AS extract_date
FROM (SELECT DISTINCT file_name, delivered_at, extract_date FROM feed_files)
GROUP BY file_name HAVING count(*) >= 2
"""


def _sql_field(i: int) -> str:
    x = f"t[{i}]"
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = '' OR {x} = '\\N' THEN NULL "
        f"WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
        f"THEN replace({x}[2:-2], chr(1), '|') ELSE replace({x}, chr(1), '|') END)"
    )


PARSED_LINES_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(f'{_sql_field(i + 1)} AS "{n}"' for i, n in enumerate(HEADER_NAMES))
    + " FROM (SELECT file_name, line_no, string_split(regexp_replace(l, '(^|\\|)\"([^\"|]*)\\|([^\"|]*)\"', "
    "'\\1\"\\2' || chr(1) || '\\3\"', 'g'), '|') AS t FROM (" + _RECORD_LINES + "))"
)

LISTED_RECORDS_SQL = f"""
SELECT p.*, f.extract_date FROM ({PARSED_LINES_SQL}) p
JOIN (SELECT file_name, min(extract_date) AS extract_date FROM feed_files GROUP BY file_name) f
  ON p.file_name = f.file_name
"""

_FIELDS = ", ".join(f'"{n}"' for n in HEADER_NAMES)

LATEST_CUSTOMERS_SQL = f"""
SELECT {_FIELDS}, extract_date, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY "customerID" ORDER BY extract_date DESC, file_name DESC, line_no DESC) AS rn
  FROM ({LISTED_RECORDS_SQL}) WHERE "customerID" IS NOT NULL
) WHERE rn = 1
"""

_TRACKED = [n for n in HEADER_NAMES if n not in UNTRACKED]
_CHANGED = " OR ".join(
    f'"{n}" IS DISTINCT FROM lag("{n}") OVER w' for n in _TRACKED
)
_TRACKED_COLS = ", ".join(f'"{n}"' for n in _TRACKED)

CUSTOMER_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM ({LISTED_RECORDS_SQL}) WHERE "customerID" IS NOT NULL),
flagged AS (
  SELECT *, (row_number() OVER w = 1) OR {_CHANGED} AS is_start FROM r
  WINDOW w AS (PARTITION BY "customerID" ORDER BY extract_date, file_name, line_no)
),
starts AS (
  SELECT "customerID", extract_date, file_name, line_no, {_TRACKED_COLS},
         row_number() OVER (PARTITION BY "customerID" ORDER BY extract_date, file_name, line_no) AS version,
         lead(extract_date) OVER (PARTITION BY "customerID" ORDER BY extract_date, file_name, line_no) AS valid_to
  FROM flagged WHERE is_start
)
SELECT "customerID", CAST(version AS INTEGER) AS version, extract_date AS valid_from, valid_to,
       valid_to IS NULL AS is_current, {_TRACKED_COLS}
FROM starts
"""


def delivery_delays_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each sender system delivers relative to its extract days."""
    return feed.delivery_delays(_files(spark, tables_dir))


DELIVERY_DELAYS_SQL = """
WITH d AS (
  SELECT DISTINCT file_name, delivered_at, extract_date, sender_system FROM feed_files
), h AS (
  SELECT sender_system,
         (epoch_us(delivered_at) - epoch_us(CAST(extract_date + INTERVAL 1 DAY AS TIMESTAMP))) / 3600000000.0 AS delay
  FROM d
)
SELECT sender_system, count(*) AS deliveries, count(*) FILTER (WHERE delay > 48.0) AS late_deliveries,
       max(delay) AS max_delay_hours
FROM h GROUP BY sender_system
"""
