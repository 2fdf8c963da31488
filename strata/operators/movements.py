"""How a base of subscribers changes from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def monthly_movements(records: DataFrame, customer: str, day: str, order: list[str], active: Column, amount: Column) -> DataFrame:
    """One row per calendar month from the first record's to the last's, with the state at its end.

    A customer has the state of their last record so far, by ``day`` and ``order``. ``subscribers`` counts those ``active``
    and ``amount`` sums theirs, without NULL, NaN and infinities. ``joined`` are active and had no record a month before;
    ``churned`` and ``returned`` changed state since. Records without a customer are left out.

    Customers contribute a row only for months in which they have records. Months between are covered by adding up spans
    of months, of which there are few different ones, so neither gaps nor long histories multiply rows.
    """
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    last = F.max(F.struct(day, *order, active.alias("active"), amount.alias("amount"))).alias("last")
    ends = records.where(F.col(customer).isNotNull()).groupBy(customer, month).agg(last)
    by_month = Window.partitionBy(customer).orderBy("month")
    spans = ends.select(
        "month",
        F.lead("month").over(by_month).alias("until"),
        F.col("last.active").alias("active"),
        F.lag("last.active").over(by_month).alias("before"),
        _finite(F.col("last.amount")).alias("amount"),
    )
    changes = spans.groupBy("month", "until").agg(
        F.count_if("active").alias("subscribers"),
        F.count_if(F.col("active") & F.col("before").isNull()).alias("joined"),
        F.count_if(~F.col("active") & F.col("before")).alias("churned"),
        F.count_if(F.col("active") & ~F.col("before")).alias("returned"),
        F.sum(F.when(F.col("active"), F.col("amount"))).alias("amount"),
    )
    final = changes.agg(F.max("month").alias("final"))
    covered = changes.crossJoin(F.broadcast(final)).select(  # with one row
        "*", F.explode(F.expr("sequence(month, coalesce(until - 1, final))")).alias("at")
    )
    begins = F.col("at") == F.col("month")
    sums = [F.sum(F.when(begins, F.col(name)).otherwise(0)).alias(name) for name in ("joined", "churned", "returned")]
    found = covered.groupBy("at").agg(F.sum("subscribers").alias("subscribers"), *sums, F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    first_day = F.make_date(F.expr("at div 12").cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1))
    return found.select(first_day.alias("month"), "subscribers", "joined", "churned", "returned", "amount")
