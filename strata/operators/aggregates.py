"""Counts, summaries and approximate statistics over lake tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``rows``, the number of input rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_matching(df: DataFrame, field: str, value) -> DataFrame:
    """One row: ``matching``, the number of rows whose ``field`` equals ``value``."""
    return df.agg(F.count(F.when(F.col(field) == F.lit(value), F.lit(1))).alias("matching"))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def feature_summary(features: DataFrame, by: str = "contract") -> DataFrame:
    """Per group of the feature table: rows, churned, female, NULL and zero total charges, summed total charges."""
    tc = F.col("totalcharges")
    return features.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("label") == 1).alias("churned"),
        _count_if(F.col("gender_bin") == 1).alias("female"),
        _count_if(tc.isNull()).alias("null_totalcharges"),
        _count_if(tc == 0.0).alias("zero_totalcharges"),
        F.sum(tc).alias("sum_totalcharges"),
    )


def churn_rate(df: DataFrame, by: list[str] | list[Column], churned: Column, subscribers: str = "subscribers") -> DataFrame:
    """Per group: subscribers (rows), churned (rows meeting ``churned``) and their ratio."""
    return (
        df.groupBy(*by)
        .agg(F.count(F.lit(1)).alias(subscribers), _count_if(churned).alias("churned"))
        .withColumn("churn_rate", F.col("churned") / F.col(subscribers))
    )


def tenure_band_churn(features: DataFrame, band_months: int = 12) -> DataFrame:
    """Churn rate and mean monthly charge per tenure band (tenure rounded down to a multiple of ``band_months``)."""
    mc = F.col("monthlycharges")
    band = (F.floor(F.col("tenure") / band_months) * band_months).cast("int").alias("band_start")
    return (
        features.groupBy(band)
        .agg(
            F.count(F.lit(1)).alias("subscribers"),
            _count_if(F.col("label") == 1).alias("churned"),
            F.avg(F.when(~F.isnan(mc), mc)).alias("avg_monthlycharges"),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("subscribers"))
        .select("band_start", "subscribers", "churned", "churn_rate", "avg_monthlycharges")
    )


def survival(features: DataFrame, by: str = "contract") -> DataFrame:
    """Kaplan-Meier estimate, per ``by``, of the share of subscribers who stay beyond each month of tenure.

    Rows are summed up by tenure first, so a window holds one row per month however many subscribers there are.
    """
    months = features.groupBy(by, "tenure").agg(F.count(F.lit(1)).alias("_rows"), _count_if(F.col("label") == 1).alias("churned"))
    group = Window.partitionBy(by)
    at_risk = F.sum("_rows").over(group.orderBy(F.col("tenure").desc())).alias("at_risk")
    stayed = F.product(1 - F.col("churned") / F.col("at_risk")).over(group.orderBy("tenure"))
    return months.select(by, "tenure", at_risk, "churned").withColumn("survival", stayed)


def approx_distinct(df: DataFrame, by: str, key: str, rsd: float = 0.01) -> DataFrame:
    """Per group: exact row count and a HyperLogLog++ estimate of distinct non-NULL ``key`` values."""
    return df.groupBy(F.col(f"`{by}`")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col(f"`{key}`"), rsd).cast("double").alias("distinct_customers"),
    )


def approx_quantiles(
    df: DataFrame, by: str, value: str, probabilities: list[float], names: list[str], accuracy: int = 10_000
) -> DataFrame:
    """Per group: count of non-NULL, non-NaN values and their approximate quantiles (non-decreasing).

    The sketch's rank error is 1/``accuracy`` of each group's count; its memory per group and task grows with
    ``accuracy``, not with the data.
    """
    v = F.col(value)
    considered = F.when(~F.isnan(v), v)
    q = F.percentile_approx(considered, probabilities, accuracy)
    return df.groupBy(by).agg(F.count(considered).alias("count"), q.alias("_q")).select(
        by, "count", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )
