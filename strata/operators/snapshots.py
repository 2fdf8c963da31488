"""Training rows without hindsight: what was known of each customer at every month's end, and what came after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_root


def monthly_snapshots(records: DataFrame, key: str, day: str, order: list[str], label: str, horizon: int) -> DataFrame:
    """One row per month's end and ``key`` with a record by then, unless the latest of these has ``label`` 1.

    A row has ``snapshot_date`` and the columns of that latest record (by ``day`` and ``order``, which are left out). Its
    ``label`` becomes 1 if any record of the ``horizon`` months that follow has label 1, else 0. Snapshots run from the first
    record's month to ``horizon`` months before the last one's, so later records never change them. Records with a NULL key
    or day are left out.

    Records are summed up per key and month before anything is ordered by key, so a key with very many records costs one
    row a month. Months without records are filled in at the end.
    """
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    names = [c for c in records.columns if c not in (day, *order)]
    payload = F.struct(*[F.col(f"`{c}`") for c in names])
    months = records.groupBy(F.col(key).alias("key"), month)
    months = months.agg(F.max_by(payload, F.struct(day, *order)).alias("record"), F.max(label).alias("lost"))
    # Read twice below: stored once, so that the records are not derived again. NULL keys are dropped after that, since a test
    # before it would repeat the derivation of the key.
    shared_root(records.sparkSession)
    months = months.checkpoint(eager=True).where("key IS NOT NULL AND month IS NOT NULL")

    newest_first = Window.partitionBy("key").orderBy(F.desc("month"))
    lost_month = F.when(F.col("lost") == 1, F.col("month"))
    kept = [f"kept_{i}" for i in range(len(names))]  # flat, and apart from the columns made here
    known = months.select(
        *[F.col(f"record.`{c}`").alias(k) for k, c in zip(kept, names, strict=True)],
        "month",
        F.lag("month").over(newest_first).alias("until"),
        F.min(lost_month).over(newest_first.rowsBetween(Window.unboundedPreceding, -1)).alias("next_lost"),
    ).where(F.col(kept[names.index(label)]) != 1)
    final = months.agg((F.max("month") - horizon).alias("final"))
    at_ends = (
        known.crossJoin(F.broadcast(final))  # with one row
        .where("month <= final")
        .select(*kept, "next_lost", F.explode(F.expr("sequence(month, least(until - 1, final))")).alias("at"))
    )
    last_day = F.last_day(F.make_date(F.expr("at div 12").cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1)))
    will_leave = F.coalesce(F.col("next_lost") <= F.col("at") + horizon, F.lit(False)).cast("int")
    columns = [(will_leave if c == label else F.col(k)).alias(c) for k, c in zip(kept, names, strict=True)]
    return at_ends.select(last_day.alias("snapshot_date"), *columns)
