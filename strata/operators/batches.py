"""Replaying loads that each replace the partitions they contain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.conform import stored_partition_value


def loads_per_partition(batches: DataFrame, partition: str, order: list[str]) -> DataFrame:
    """The last load, by ``order``, of every partition in ``batches``. Empty and NULL are one partition, NULL."""
    last = F.max(F.struct(*[F.col(c) for c in order])).alias("_last")
    return batches.groupBy(stored_partition_value(F.col(partition)).alias(partition)).agg(last).select(partition, "_last.*")


def last_load_per_partition(
    batches: DataFrame, partition: str, order: list[str], columns: list[str], applied: DataFrame | None = None
) -> DataFrame:
    """Rows that ``batches`` leave in the table when applied in ``order``, each replacing the partitions it contains.

    For every partition value (empty and NULL are one partition, read back as NULL) the result is exactly the rows
    of the last batch that contains it, repeats kept. ``applied`` holds loads applied earlier (the partition and the
    columns of ``order``): where one of them is later than all of ``batches``, the partition is left alone.
    """
    loads = loads_per_partition(batches, partition, order)
    if applied is not None:
        loads = loads_per_partition(loads.unionByName(applied.select(partition, *order)), partition, order)
    winners = loads.select(F.col(partition).alias("_wpart"), *[F.col(c).alias(f"_w_{c}") for c in order])
    rows = batches.withColumn("_part", stored_partition_value(F.col(partition)))
    cond = [F.col("_part").eqNullSafe(F.col("_wpart"))] + [F.col(c) == F.col(f"_w_{c}") for c in order]
    return rows.join(winners, cond).select(*[F.col(c) for c in columns if c != partition], F.col("_part").alias(partition))
