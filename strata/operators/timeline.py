"""Summing up each key's dated records in order, without one task ever holding all records of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _joined(parts: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Consecutive summaries made one per ``within``; a change between two neighbours counts like one inside them."""
    in_order = Window.partitionBy(*within).orderBy(*order)
    before = F.lag(F.struct("last.state")).over(in_order)
    parts = parts.withColumn("turn", (before.isNotNull() & ~before["state"].eqNullSafe(F.col("first.state"))).cast("bigint"))
    position = F.struct(*order)
    return parts.groupBy(*within).agg(
        F.sum("records").alias("records"),
        F.sum(F.col("changes") + F.col("turn")).alias("changes"),
        F.min_by("first", position).alias("first"),
        F.max_by("last", position).alias("last"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def summed_up(records: DataFrame, key: str, day: str, unit: str, seq: str, state: str, amount: str) -> DataFrame:
    """One row per non-NULL ``key``: its latest record and what its records in order tell.

    Records are ordered by (``day``, ``unit``, ``seq``), where a unit (a delivery file) has one day. The result has all
    columns of the latest record but those three, then ``records``, ``first_day``, ``last_day``, ``changes`` (records whose
    ``state`` differs from the previous one's, NULL equal to NULL) and ``amount_change`` (latest ``amount`` less the first).

    Records are summed up per unit, units per month, and months per key. So a key with very many records or units is worked on
    in many tasks, and the last step sees one row per month of it.
    """
    payload = F.struct(*[F.col(f"`{c}`") for c in records.columns if c not in (day, unit, seq)]).alias("record")
    one = F.struct(F.col(state).alias("state"), F.col(amount).alias("amount"), payload)
    rows = records.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(day).alias("day"), F.col(unit).alias("unit"), F.col(seq).alias("seq"), one.alias("one")
    )
    before = F.lag(F.struct("one.state")).over(Window.partitionBy("key", "unit").orderBy("seq"))
    rows = rows.withColumn("turn", (before.isNotNull() & ~before["state"].eqNullSafe(F.col("one.state"))).cast("bigint"))
    units = rows.groupBy("key", "unit", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("turn").alias("changes"),
        F.min_by(F.struct("one.state", "one.amount"), "seq").alias("first"),
        F.max_by("one", "seq").alias("last"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    months = _joined(units.withColumn("month", F.trunc("day", "month")), ["key", "month"], ["day", "unit"])
    return _joined(months, ["key"], ["month"]).select(
        "last.record.*", "records", "first_day", "last_day", "changes", (F.col("last.amount") - F.col("first.amount")).alias("amount_change")
    )
