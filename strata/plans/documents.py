"""Queries over the dumped document collection (one JSON body per document)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.churn import CUSTOMERS
from strata.functions.documents import get_typed, is_number_equal
from strata.operators.documents import document_schema, fields_of, parsed_bodies, project_fields
from strata.sources.tables import load

DOCUMENTS_TABLE = "churn_documents"
# Lifetime value: an optional integer field some documents carry.
CLTV_FIELD = ("cltv", "CLTV", T.LongType())
SAMPLE_FIELDS = [("customerid", "customerid", T.StringType()), ("monthlycharges", "monthlycharges", T.DoubleType()), CLTV_FIELD]


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, DOCUMENTS_TABLE)


def documents_as_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feature rows from the documents; integer fields also accept digit strings."""
    fields = fields_of(CUSTOMERS.feature_schema) + [CLTV_FIELD]
    return project_fields(_docs(spark, tables_dir), fields, keep=["doc_id"], digits_text=True)


def documents_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents read with the explicit feature schema; a value of another JSON type is NULL."""
    docs = _docs(spark, tables_dir).withColumnRenamed("doc_id", "_id")
    return project_fields(docs, fields_of(CUSTOMERS.feature_schema), keep=["_id"])


def projected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer id, monthly charges and lifetime value of every document, without the document id."""
    return project_fields(_docs(spark, tables_dir), SAMPLE_FIELDS)


def one_churned_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document whose label is the number 1, projected to the sample fields; none if no document matches."""
    docs = parsed_bodies(_docs(spark, tables_dir), keep=["body"])
    matching = docs.filter(is_number_equal(F.col("_doc"), "label", 1))
    return project_fields(matching.limit(1), SAMPLE_FIELDS)


def document_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total documents, churned documents (label is the number 1) and one sample document, in one pass."""
    docs = parsed_bodies(_docs(spark, tables_dir), keep=["doc_id"])
    doc = F.col("_doc")
    sample = F.struct(*[get_typed(doc, f, t.simpleString()).cast(t).alias(n) for n, f, t in SAMPLE_FIELDS])
    agg = docs.agg(
        F.count(F.lit(1)).alias("total_documents"),
        F.count(F.when(is_number_equal(doc, "label", 1), F.lit(1))).alias("churned_documents"),
        F.min_by(sample, F.col("doc_id")).alias("_s"),
    )
    return agg.select(
        "total_documents",
        "churned_documents",
        F.col("_s.customerid").alias("sample_customerid"),
        F.col("_s.monthlycharges").alias("sample_monthlycharges"),
        F.col("_s.cltv").alias("sample_cltv"),
    )


def inferred_document_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields of the document dump with how many documents have them and their JSON types."""
    return document_schema(_docs(spark, tables_dir))


# Reference SQL (DuckDB dialect): the same projections with DuckDB's JSON functions.
def _sql_field(name: str, kind: str, digits_text: bool = False) -> str:
    path = f"'$.\"{name}\"'"
    t = f"json_type(body, {path})"
    if kind == "string":
        return f"(CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(body, {path}) END)"
    if kind == "double":
        return f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(body, {path}) AS DOUBLE) END)"
    sql_type = {"int": "INTEGER", "bigint": "BIGINT"}[kind]
    out = f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, {path}) AS {sql_type}) "
    if digits_text:
        out += (
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match(json_extract_string(body, {path}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(body, {path}) AS {sql_type}) "
        )
    return f"(CASE {out}END)"


_FEATURE_KINDS = [
    ("customerid", "string"), ("gender_bin", "int"), ("seniorcitizen", "int"), ("partner_bin", "int"),
    ("dependents_bin", "int"), ("tenure", "int"), ("monthlycharges", "double"), ("totalcharges", "double"),
    ("label", "int"), ("contract", "string"),
]

DOCUMENTS_AS_FEATURES_SQL = (
    "SELECT doc_id, "
    + ", ".join(f"{_sql_field(n, k, True)} AS {n}" for n, k in _FEATURE_KINDS)
    + f", {_sql_field('CLTV', 'bigint', True)} AS cltv FROM churn_documents"
)

DOCUMENTS_WITH_SCHEMA_SQL = (
    "SELECT doc_id AS _id, " + ", ".join(f"{_sql_field(n, k)} AS {n}" for n, k in _FEATURE_KINDS) + " FROM churn_documents"
)

PROJECTED_DOCUMENTS_SQL = (
    f"SELECT {_sql_field('customerid', 'string')} AS customerid, {_sql_field('monthlycharges', 'double')} "
    f"AS monthlycharges, {_sql_field('CLTV', 'bigint')} AS cltv FROM churn_documents"
)

_LABEL_IS_ONE = (
    "(json_type(body, '$.\"label\"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "AND CAST(json_extract(body, '$.\"label\"') AS DOUBLE) = 1)"
)

DOCUMENT_REPORT_SQL = (
    "WITH sample AS (SELECT body FROM churn_documents ORDER BY doc_id LIMIT 1), "
    f"counts AS (SELECT count(*) AS total_documents, count(*) FILTER (WHERE {_LABEL_IS_ONE}) AS churned_documents "
    "FROM churn_documents) "
    f"SELECT total_documents, churned_documents, {_sql_field('customerid', 'string')} AS sample_customerid, "
    f"{_sql_field('monthlycharges', 'double')} AS sample_monthlycharges, {_sql_field('CLTV', 'bigint')} AS sample_cltv "
    "FROM counts LEFT JOIN sample ON TRUE"
)

INFERRED_DOCUMENT_SCHEMA_SQL = """
WITH kv AS (
  SELECT unnest(json_keys(body)) AS field, body FROM churn_documents
), typed AS (
  SELECT field,
         CASE json_type(body, '$."' || field || '"')
           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS kind
  FROM kv
)
SELECT field, count(*) AS documents, count(*) FILTER (WHERE kind = 'null') AS null_values,
       list_sort(list_distinct(list(kind))) AS json_types
FROM typed GROUP BY field
"""
