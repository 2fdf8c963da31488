"""Reference SQL (DuckDB dialect) stating what subscriber queries return, over tables registered as views.

Tests run each statement over the same input tables and compare it with the Spark query. The fragments below spell
out the lenient casts in SQL; the whole statements are the constants named for what they compute.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20\\x7F]+|[\\x00-\\x20\\x7F]+$', '', 'g')"


def sql_cast_int(x: str) -> str:
    """The lenient integer cast of a SQL expression, in DuckDB SQL."""
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]*)') "
        f"THEN TRY_CAST(regexp_replace(regexp_replace({s}, '\\.[0-9]*$', ''), '^([+-]?)$', '\\10') AS INTEGER) END)"
    )


def sql_cast_double(x: str) -> str:
    """The double cast of a SQL expression, in DuckDB SQL."""
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') "
        f"THEN TRY_CAST(regexp_replace({s}, '[dDfF]$', '') AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '[+-]?nan') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match(lower({s}), '\\+?inf(inity)?') THEN 'Infinity'::DOUBLE "
        f"WHEN regexp_full_match(lower({s}), '-inf(inity)?') THEN '-Infinity'::DOUBLE END)"
    )


def sql_fill_blank(x: str) -> str:
    """Blank filling of a SQL expression with '0', in DuckDB SQL."""
    return f"(CASE WHEN regexp_full_match({x}, '[ \\t\\r\\n\\x0B\\f]*') THEN '0' ELSE {x} END)"


def _flag(x: str, v: str) -> str:
    return f"(CASE WHEN {x} = '{v}' THEN 1 ELSE 0 END)"


_TEXT = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "PaperlessBilling",
    "PaymentMethod",
]

CONFORMED_COLUMNS = ",\n  ".join(
    [
        "customerID AS customerid",
        "gender",
        f"{sql_cast_int('SeniorCitizen')} AS seniorcitizen",
        "Partner AS partner",
        "Dependents AS dependents",
        f"{sql_cast_int('tenure')} AS tenure",
        *[f"{c} AS {c.lower()}" for c in _TEXT[3:]],
        f"{sql_cast_double('MonthlyCharges')} AS monthlycharges",
        f"{sql_cast_double(sql_fill_blank('TotalCharges'))} AS totalcharges",
        "Churn AS churn",
        "Contract AS contract",
    ]
)

CONFORMED_SQL = f"SELECT\n  {CONFORMED_COLUMNS}\nFROM churn_feed"

VALIDATED_SQL = f"SELECT * FROM ({CONFORMED_SQL}) WHERE customerid IS NOT NULL AND tenure IS NOT NULL AND tenure >= 0"

# Curated rows as stored: an empty partition value reads back as NULL.
_CURATED_STORED = f"SELECT * REPLACE (NULLIF(contract, '') AS contract) FROM ({VALIDATED_SQL})"

_FEATURES_OF = (
    "SELECT customerid, {g} AS gender_bin, seniorcitizen, {p} AS partner_bin, {d} AS dependents_bin, tenure, "
    "monthlycharges, totalcharges, {c} AS label, contract FROM ({src})"
)


def sql_features(src: str) -> str:
    """The feature columns of a query over curated rows, in DuckDB SQL."""
    return _FEATURES_OF.format(
        g=_flag("gender", "Female"), p=_flag("partner", "Yes"), d=_flag("dependents", "Yes"),
        c=_flag("churn", "Yes"), src=src,
    )


FEATURE_ROWS_SQL = sql_features(_CURATED_STORED)
PROJECTED_FEATURES_SQL = sql_features(CONFORMED_SQL)

LOWERCASED_SQL = "SELECT " + ", ".join(
    f'"{c}" AS {c.lower()}'
    for c in [
        "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService", "MultipleLines",
        "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
        "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
    ]
) + " FROM churn_feed"

TENURE_AND_SENIOR_AS_INT_SQL = (
    f"SELECT tenure AS tenure_text, {sql_cast_int('tenure')} AS tenure, SeniorCitizen AS seniorcitizen_text, "
    f"{sql_cast_int('SeniorCitizen')} AS seniorcitizen FROM churn_feed"
)

CHARGES_AS_DOUBLE_SQL = (
    f"SELECT MonthlyCharges AS monthlycharges_text, {sql_cast_double('MonthlyCharges')} AS monthlycharges, "
    f"TotalCharges AS totalcharges_text, {sql_cast_double('TotalCharges')} AS totalcharges FROM churn_feed"
)

BLANK_FILLED_TOTAL_CHARGES_SQL = (
    f"SELECT TotalCharges AS totalcharges_text, {sql_fill_blank('TotalCharges')} AS filled FROM churn_feed"
)

ENCODED_FLAGS_SQL = (
    "SELECT gender, Partner, Dependents, Churn, "
    f"{_flag('gender', 'Female')} AS gender_bin, {_flag('Partner', 'Yes')} AS partner_bin, "
    f"{_flag('Dependents', 'Yes')} AS dependents_bin, {_flag('Churn', 'Yes')} AS label FROM churn_feed"
)

RAW_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM churn_feed"

CHURNED_FEATURE_ROWS_SQL = f"SELECT count(*) AS matching FROM ({FEATURE_ROWS_SQL}) WHERE label = 1"

CHURNED_SELECTION_ORACLE_SQL = "SELECT customerID, Contract, Churn FROM churn_feed WHERE Churn = 'Yes'"

_ALL_RAW = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
]

RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE \"{c}\" = '') AS empties, "
    f"count(*) FILTER (WHERE \"{c}\" <> '' AND regexp_matches(\"{c}\", '^[ \\t]|[ \\t]$')) AS padded, "
    f"count(DISTINCT \"{c}\") AS distinct_values FROM churn_feed"
    for c in _ALL_RAW
)

DUPLICATE_CUSTOMER_IDS_SQL = (
    "SELECT customerID, count(*) AS rows, count(DISTINCT (" + ", ".join(f'"{c}"' for c in _ALL_RAW) + ")) "
    "AS distinct_rows FROM churn_feed WHERE customerID IS NOT NULL GROUP BY customerID HAVING count(*) >= 2"
)

FLAG_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, \"{c}\" AS raw_value, count(*) AS rows, {_flag(chr(34) + c + chr(34), v)} AS flag, "
    f"(CASE WHEN lower(regexp_replace(\"{c}\", '^[ \\t]+|[ \\t]+$', '', 'g')) = '{v.lower()}' THEN 1 ELSE 0 END) "
    f"AS lenient_flag FROM churn_feed GROUP BY \"{c}\""
    for c, v in [("gender", "Female"), ("Partner", "Yes"), ("Dependents", "Yes"), ("Churn", "Yes")]
)

CAST_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) FILTER (WHERE {c} IS NOT NULL AND {e} IS NULL) "
    f"AS failed, count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {e} IS NULL) AS distinct_failed FROM churn_feed"
    for c, e in [
        ("SeniorCitizen", sql_cast_int("SeniorCitizen")),
        ("tenure", sql_cast_int("tenure")),
        ("MonthlyCharges", sql_cast_double("MonthlyCharges")),
        ("TotalCharges", sql_cast_double(sql_fill_blank("TotalCharges"))),
    ]
)

FEATURE_SUMMARY_BY_CONTRACT_SQL = (
    "SELECT contract, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS churned, "
    "count(*) FILTER (WHERE gender_bin = 1) AS female, count(*) FILTER (WHERE totalcharges IS NULL) AS null_totalcharges, "
    "count(*) FILTER (WHERE totalcharges = 0.0) AS zero_totalcharges, sum(totalcharges) AS sum_totalcharges "
    f"FROM ({FEATURE_ROWS_SQL}) GROUP BY contract"
)

CHURN_RATE_BY_SEGMENT_SQL = (
    "SELECT contract, internetservice, count(*) AS subscribers, count(*) FILTER (WHERE churn = 'Yes') AS churned, "
    "count(*) FILTER (WHERE churn = 'Yes') / count(*) AS churn_rate "
    f"FROM ({_CURATED_STORED}) GROUP BY contract, internetservice"
)

CHURN_RATE_BY_TENURE_BAND_SQL = (
    "SELECT CAST(floor(tenure / 12) * 12 AS INTEGER) AS band_start, count(*) AS subscribers, "
    "count(*) FILTER (WHERE label = 1) AS churned, count(*) FILTER (WHERE label = 1) / count(*) AS churn_rate, "
    "avg(monthlycharges) FILTER (WHERE NOT isnan(monthlycharges)) AS avg_monthlycharges "
    f"FROM ({FEATURE_ROWS_SQL}) GROUP BY 1"
)

SURVIVAL_BY_CONTRACT_SQL = (
    "SELECT contract, tenure, at_risk, churned, product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) "
    "AS survival FROM (SELECT contract, tenure, CAST(sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC) AS BIGINT) "
    "AS at_risk, count(*) FILTER (WHERE label = 1) AS churned "
    f"FROM ({FEATURE_ROWS_SQL}) GROUP BY contract, tenure)"
)

QUARANTINE_SUMMARY_SQL = (
    "SELECT reason, contract, count(*) AS rows FROM ("
    "SELECT Contract AS contract, CASE WHEN customerID IS NULL THEN 'customerid_null' "
    "WHEN tenure IS NULL THEN 'tenure_missing' "
    f"WHEN {sql_cast_int('tenure')} IS NULL THEN 'tenure_unparseable' "
    f"WHEN {sql_cast_int('tenure')} < 0 THEN 'tenure_negative' END AS reason FROM churn_feed"
    ") WHERE reason IS NOT NULL GROUP BY reason, contract"
)
