"""Comparing distributions of many columns by bins: drift between months, and what a column tells about an outcome.

Rows are counted once per part (a month, an outcome), column and value; all later work is on these counts, so its size
depends on how many different values there are, not on how many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_root

# Values are ranked within this many ranges side by side, so no task sorts all values of a column.
RANGES = 256
SMALLEST_SHARE = 0.0001


def count_values(rows: DataFrame, part: Column, numbers: list[str], others: list[str]) -> DataFrame:
    """Rows per ``part``, column (``feature``) and value, stored: ``number`` for ``numbers``, ``text`` for ``others``."""
    no_number, no_text = F.lit(None).cast("double").alias("number"), F.lit(None).cast("string").alias("text")
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), no_text) for c in numbers]
    entries += [F.struct(F.lit(c).alias("feature"), no_number, F.col(c).cast("string").alias("text")) for c in others]
    counted = rows.select(part.alias("part"), F.inline(F.array(*entries))).groupBy("part", "feature", "number", "text").count()
    shared_root(rows.sparkSession)
    return counted.withColumnRenamed("count", "rows").checkpoint()


def deciles(counts: DataFrame) -> DataFrame:
    """Per ``feature`` its distinct deciles: for k from 1 to 9, the smallest value with k tenths of the rows at or below it.

    ``counts`` are those of :func:`count_values`; NULL and NaN don't count. The deciles are exact: approximate quantiles only
    cut the values into ranges, in which they are then ranked.
    """
    values = counts.where(F.col("number").isNotNull() & ~F.isnan("number")).groupBy("feature", "number").agg(F.sum("rows").alias("rows"))
    cuts = values.groupBy("feature").agg(F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("cuts"))
    ranged = values.join(F.broadcast(cuts), "feature").select(  # one row per feature
        "feature", "number", "rows", F.size(F.filter("cuts", lambda cut: cut < F.col("number"))).alias("range")
    )
    sizes = ranged.groupBy("feature", "range").agg(F.sum("rows").alias("size"))
    whole = Window.partitionBy("feature")
    before = F.sum("size").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("feature", "range", F.coalesce(before, F.lit(0)).alias("before"), F.sum("size").over(whole).alias("total"))
    upto = F.col("before") + F.sum("rows").over(Window.partitionBy("feature", "range").orderBy("number"))
    ranked = ranged.join(F.broadcast(sizes), ["feature", "range"]).withColumn("upto", upto)  # at most RANGES rows per feature
    tenth = F.exists(
        F.array(*map(F.lit, range(1, 10))),
        lambda k: (10 * (F.col("upto") - F.col("rows")) < k * F.col("total")) & (k * F.col("total") <= 10 * F.col("upto")),
    )
    return ranked.where(tenth).groupBy("feature").agg(F.collect_list("number").alias("deciles"))


def bin_counts(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """Rows per ``part``, ``feature`` and ``bin``.

    A number's bin is how many of its feature's ``limits`` (from :func:`deciles`) lie below it; NULL and NaN have their own.
    Every text is a bin of its own, NULL included.
    """
    below = F.size(F.filter(F.coalesce("deciles", F.array().cast("array<double>")), lambda d: d < F.col("number")))
    number = F.when(F.isnan("number"), "NaN").when(F.col("number").isNotNull(), below.cast("string"))
    bins = counts.join(F.broadcast(limits), "feature", "left").withColumn("bin", F.coalesce("text", number))  # one row per feature
    return bins.groupBy("part", "feature", "bin").agg(F.sum("rows").alias("rows"))


def drift(rows: DataFrame, month: Column, numbers: list[str], others: list[str]) -> DataFrame:
    """Population stability index of each column in each month after the first, against the first.

    Returns ``month``, ``feature``, ``rows`` (of the month) and ``psi``: the sum over bins of (p - q) * ln(p / q), where p and
    q are the bin's shares of the month and of the first month, at least 0.0001 each. No rows give no months.
    """
    counts = count_values(rows, month, numbers, others)
    months = counts.where(F.col("feature") == (numbers + others)[0]).groupBy("part").agg(F.sum("rows").alias("rows"))
    span = F.broadcast(months.agg(F.min(F.struct("part", "rows")).alias("first"), F.collect_list(F.struct("part", "rows")).alias("months")))
    first = counts.join(span.select(F.col("first.part").alias("part")), "part", "left_semi")
    per_bin = bin_counts(counts, deciles(first)).groupBy("feature", "bin").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "rows"))).alias("by_month")
    )
    # Every bin meets every later month: a bin in neither month adds nothing.
    paired = per_bin.crossJoin(span).select("feature", "by_month", "first", F.explode("months").alias("month")).where("month.part > first.part")

    def share(of: str) -> Column:
        return F.greatest(F.coalesce(F.try_element_at("by_month", F.col(f"{of}.part")), F.lit(0)) / F.col(f"{of}.rows"), F.lit(SMALLEST_SHARE))

    p, q = share("month"), share("first")
    return (
        paired.groupBy(F.col("month.part").alias("month"), "feature", F.col("month.rows").alias("rows"))
        .agg(F.sum((p - q) * F.ln(p / q)).alias("psi"))
        .select("month", "feature", "rows", "psi")
    )


def information(rows: DataFrame, outcome: Column, numbers: list[str], others: list[str]) -> DataFrame:
    """How many bits each column tells about ``outcome``: the mutual information of its bins and the outcome.

    Returns ``attribute``, ``bins`` (those that hold rows) and ``information``.
    """
    counts = count_values(rows, outcome, numbers, others)
    cells = bin_counts(counts, deciles(counts))
    by_bin = cells.groupBy("feature", "bin").agg(F.sum("rows").alias("in_bin"), F.collect_list(F.struct("part", "rows")).alias("cells"))
    sizes = counts.groupBy("feature", "part").agg(F.sum("rows").alias("of_part"))
    sizes = sizes.groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "of_part"))).alias("of_part"), F.sum("of_part").alias("total")
    )
    joint = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda sum_, cell: sum_ + cell["rows"] / F.col("total")
        * F.log2(cell["rows"].cast("double") * F.col("total") / (F.col("in_bin").cast("double") * F.col("of_part")[cell["part"]])),
    )
    return (
        by_bin.join(F.broadcast(sizes), "feature")  # one row per feature
        .groupBy(F.col("feature").alias("attribute"))
        .agg(F.count(F.lit(1)).alias("bins"), F.sum(joint).alias("information"))
    )
