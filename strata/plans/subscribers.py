"""Queries over the raw subscriber table and the curated and feature rows derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.churn import CUSTOMERS
from strata.functions.casts import cast_double, cast_int, fill_blank
from strata.functions.flags import encode_binary
from strata.functions.identifiers import common_identifier
from strata.operators import aggregates, profile
from strata.operators.conform import conform_raw, conform_schema, lowercase_columns, validate_rows
from strata.operators.features import project_features
from strata.operators.preview import preview
from strata.operators.skew import heavy_keys
from strata.plans.common import curated_rows, feature_rows, raw_feed
from strata.sources.tables import load
from strata.spec import spec_from_table


def lowercased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table with every column name lower-cased."""
    return lowercase_columns(raw_feed(spark, tables_dir))


def tenure_and_senior_as_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient integer cast of tenure and SeniorCitizen, beside their text."""
    raw = raw_feed(spark, tables_dir)
    return raw.select(
        F.col("tenure").alias("tenure_text"),
        cast_int("tenure").alias("tenure"),
        F.col("SeniorCitizen").alias("seniorcitizen_text"),
        cast_int("SeniorCitizen").alias("seniorcitizen"),
    )


def charges_as_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The double cast of both charge columns, beside their text, without blank filling."""
    raw = raw_feed(spark, tables_dir)
    return raw.select(
        F.col("MonthlyCharges").alias("monthlycharges_text"),
        cast_double("MonthlyCharges").alias("monthlycharges"),
        F.col("TotalCharges").alias("totalcharges_text"),
        cast_double("TotalCharges").alias("totalcharges"),
    )


def blank_filled_total_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalCharges with blank values replaced by '0'."""
    raw = raw_feed(spark, tables_dir)
    return raw.select(F.col("TotalCharges").alias("totalcharges_text"), fill_blank("TotalCharges", "0").alias("filled"))


def encoded_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four encoded columns beside their exact-match 0/1 flags."""
    raw = raw_feed(spark, tables_dir)
    cols = [c for c in CUSTOMERS.columns if c.flag_value is not None]
    return raw.select(
        *[F.col(c.source_name) for c in cols],
        *[encode_binary(c.source_name, c.flag_value).alias(c.feature_name) for c in cols],
    )


def conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows conformed to the curated schema, nothing filtered."""
    return conform_schema(lowercased(spark, tables_dir), CUSTOMERS)


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows that pass validation."""
    return validate_rows(conformed(spark, tables_dir), CUSTOMERS, True)


def projected_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature projection of conformed, unvalidated rows (an empty contract stays empty)."""
    return project_features(conformed(spark, tables_dir), CUSTOMERS)


def conformed_from_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated curated rows, driven by the column-spec table rather than the built-in spec."""
    spec = spec_from_table(load(spark, tables_dir, "column_specs"), CUSTOMERS.name)
    return conform_raw(raw_feed(spark, tables_dir), spec, validate=True)


def raw_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows in the raw subscriber table."""
    return aggregates.count_rows(raw_feed(spark, tables_dir))


def churned_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of feature rows with label 1: the churned customers."""
    return aggregates.count_matching(feature_rows(spark, tables_dir), "label", 1)


def raw_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five arbitrary rows of the raw subscriber table."""
    return preview(raw_feed(spark, tables_dir), 5)


CHURNED_SELECTION_SQL = "SELECT customerID, Contract, Churn FROM {view} WHERE Churn = 'Yes'"


def churned_via_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL text over the raw table named as a session view."""
    from strata.catalog import sql_over_view

    return sql_over_view(raw_feed(spark, tables_dir), "raw_customers", CHURNED_SELECTION_SQL)


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empty strings, padded values and distinct values of every raw column."""
    return profile.column_profile(raw_feed(spark, tables_dir))


def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids on two or more raw rows, with row and distinct-content counts."""
    return profile.duplicate_keys(raw_feed(spark, tables_dir), "customerID")


def flag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value of the encoded columns with its count, exact flag and lenient flag."""
    return profile.flag_variant_audit(raw_feed(spark, tables_dir), CUSTOMERS)


def cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric raw column, values present as text that the curated cast turns into NULL."""
    return profile.cast_failure_profile(raw_feed(spark, tables_dir), CUSTOMERS)


def feature_summary_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows summarised by contract: rows, churned, female, NULL and zero total charges, their sum."""
    return aggregates.feature_summary(feature_rows(spark, tables_dir), "contract")


def churn_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of curated subscribers per contract and internet service."""
    cur = curated_rows(spark, tables_dir, True)
    return aggregates.churn_rate(cur, ["contract", "internetservice"], F.col("churn") == "Yes")


def survival_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of subscribers who stay beyond each month of tenure, per contract."""
    return aggregates.survival(feature_rows(spark, tables_dir), "contract")


def churn_rate_by_tenure_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate and mean monthly charge of feature rows per twelve-month tenure band."""
    return aggregates.tenure_band_churn(feature_rows(spark, tables_dir), 12)


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and an estimate of distinct customer ids per raw contract value."""
    return aggregates.approx_distinct(raw_feed(spark, tables_dir), "Contract", "customerID", rsd=0.01)


def approx_charge_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly charges per contract."""
    return aggregates.approx_quantiles(
        feature_rows(spark, tables_dir), "contract", "monthlycharges", [0.25, 0.5, 0.75, 0.9], ["q25", "q50", "q75", "q90"]
    )


def heavy_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids holding at least 1% of raw rows, with their share."""
    return heavy_keys(raw_feed(spark, tables_dir), "customerID", min_share=0.01)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected subscriber rows per rule and contract value: how much each delivery problem costs."""
    from strata.jobs import landing_rows
    from strata.operators.conform import split_rejects

    _, rejected = split_rejects(landing_rows(raw_feed(spark, tables_dir), CUSTOMERS), CUSTOMERS)
    return rejected.groupBy("reason", "contract").agg(F.count(F.lit(1)).alias("rows"))


def resolved_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a customer id with the id it stands for and its number of rows; NULL and blank ids are left out.

    Rows are counted per spelling first, so each spelling is resolved once however many rows it has.
    """
    spellings = raw_feed(spark, tables_dir).groupBy("customerID").agg(F.count(F.lit(1)).alias("rows"))
    resolved = spellings.select("customerID", common_identifier("customerID").alias("resolved_id"), "rows")
    return resolved.where(F.col("resolved_id") != "")
