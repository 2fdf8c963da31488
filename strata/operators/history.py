"""Keyed merges of dated records: latest record per key, and versioned (type 2) history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_root


def latest_per_key(records: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-NULL key: the record that is last in ``order``.

    ``max_by`` is a declarative aggregate, so each task keeps one candidate per key before the shuffle and a hot key
    costs one row per task.
    """
    payload = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    ordering = F.struct(*[F.col(f"`{c}`") for c in order])
    # NULL keys form one group that is dropped after aggregating. Testing the aggregated record rather than the key
    # keeps the optimizer from pushing the test below the aggregate into the (possibly costly) derivation of the key.
    return (
        records.groupBy(F.col(f"`{key}`").alias("_key"))
        .agg(F.max_by(payload, ordering).alias("_rec"))
        .filter(F.col(f"_rec.`{key}`").isNotNull())
        .select("_rec.*")
    )


def merge_latest(state: DataFrame | None, incoming: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Upsert ``incoming`` into ``state``: a record replaces the stored one only if it is later in ``order``.

    The result does not depend on arrival order, and merging the same records again changes nothing.
    """
    both = incoming if state is None else state.unionByName(incoming)
    return latest_per_key(both, key, order)


def versions(records: DataFrame, key: str, unit: str, unit_date: str, seq: str, tracked: list[str]) -> DataFrame:
    """Type 2 history: one row per run of records whose ``tracked`` fields stay the same.

    Records are ordered per key by (``unit_date``, ``unit``, ``seq``), where a unit (a delivery file) has a single
    date. Comparison is exact with NULL equal to NULL. Work is split in two levels so that a key with a huge number
    of records is never processed in one task: record-level windows run per (key, unit), and only one summary row
    per (key, unit) meets the per-key window.

    Output: key, version (1, 2, ...), valid_from, valid_to (next version's valid_from, NULL for the last),
    is_current, and the tracked fields of the version's first record.
    """
    k, u = F.col(f"`{key}`"), F.col(unit)
    state = F.struct(*[F.col(f"`{c}`") for c in tracked])
    recs = records.select(
        k.alias("_k"), u.alias("_u"), F.col(unit_date).alias("_d"), F.col(seq).alias("_s"), state.alias("_t")
    )
    in_unit = Window.partitionBy("_k", "_u").orderBy("_s")
    recs = recs.withColumn("_prev", F.lag("_t").over(in_unit)).withColumn("_first", F.row_number().over(in_unit) == 1)
    # Several branches below read the records; materialise them once in the shared checkpoint folder instead of
    # re-deriving (re-parsing) them per branch, which also cuts the lineage a lost executor would replay.
    # NULL keys are dropped only after the checkpoint, so the test is not pushed into the derivation of the records.
    shared_root(records.sparkSession)
    recs = recs.checkpoint(eager=True).filter(F.col("_k").isNotNull())

    units = recs.groupBy("_k", "_u", "_d").agg(
        F.min_by("_t", "_s").alias("_first_t"), F.max_by("_t", "_s").alias("_last_t")
    )
    per_key = Window.partitionBy("_k").orderBy("_d", "_u")
    units = units.withColumn("_prev_last", F.lag("_last_t").over(per_key)).withColumn(
        "_unit_idx", F.row_number().over(per_key)
    )

    boundary = units.select("_k", "_u", "_prev_last", "_unit_idx")
    starts = (
        recs.join(boundary, ["_k", "_u"])
        .withColumn("_before", F.when(F.col("_first"), F.col("_prev_last")).otherwise(F.col("_prev")))
        .withColumn(
            "_is_start",
            (F.col("_first") & (F.col("_unit_idx") == 1)) | ~F.coalesce(F.col("_t").eqNullSafe(F.col("_before")), F.lit(False)),
        )
        .filter("_is_start")
    )
    starts = starts.withColumn("_rank", F.row_number().over(in_unit)).withColumn(
        "_last_in_unit", F.col("_rank") == F.count(F.lit(1)).over(Window.partitionBy("_k", "_u"))
    )

    per_unit = starts.groupBy("_k", "_u", "_d").agg(F.count(F.lit(1)).alias("_n"))
    unit_order = per_key.rowsBetween(Window.unboundedPreceding, -1)
    per_unit = per_unit.withColumn("_before_n", F.coalesce(F.sum("_n").over(unit_order), F.lit(0))).withColumn(
        "_next_d", F.lead("_d").over(per_key)
    )

    out = starts.join(per_unit.select("_k", "_u", "_before_n", "_next_d"), ["_k", "_u"])
    valid_to = F.when(~F.col("_last_in_unit"), F.col("_d")).otherwise(F.col("_next_d"))
    return out.select(
        F.col("_k").alias(key),
        (F.col("_before_n") + F.col("_rank")).cast("int").alias("version"),
        F.col("_d").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *[F.col(f"_t.`{c}`").alias(c) for c in tracked],
    )
