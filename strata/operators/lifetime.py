"""What subscribers are still worth: the months they are likely to stay and the charges of those months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.aggregates import survival


def remaining_months(features: DataFrame, by: str = "contract") -> DataFrame:
    """Per ``by`` and tenure, how many more months a subscriber is likely to stay, up to the longest tenure of its ``by``.

    That is the sum of survival(m) / survival(tenure) over the later months m. Survival only changes at tenures that occur, so
    the months between two of them are one product, however far apart they are.
    """
    later = Window.partitionBy(by).orderBy("tenure")
    span = F.coalesce(F.lead("tenure").over(later).cast("bigint") - F.col("tenure"), F.lit(1))
    steps = survival(features, by).withColumn("span", span)
    after = F.coalesce(F.sum(F.col("survival") * F.col("span")).over(later.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    months = F.try_divide(after, "survival") + F.col("span") - 1
    return steps.select(by, "tenure", months.alias("expected_months"))


def with_lifetime_value(features: DataFrame, by: str = "contract") -> DataFrame:
    """Feature rows with ``expected_months`` (0 for those who churned) and ``CLTV``, the charges still to expect."""
    ahead = remaining_months(features, by).toDF("_by", "_tenure", "_months")
    joined = features.join(ahead, F.col(by).eqNullSafe(F.col("_by")) & (F.col("tenure") == F.col("_tenure")))
    months = F.when(F.col("label") == 1, 0.0).otherwise(F.col("_months"))
    return joined.select(*features.columns, months.alias("expected_months"), (F.col("monthlycharges") * months).alias("CLTV"))
