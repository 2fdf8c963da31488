"""Mix sources to target weights by Efraimidis-Spirakis sampling with word budgets.

Every source gets a target of words. Whole epochs come first; the rest of the budget goes to the documents with the
smallest exponential keys, each key divided by its document's quality weight. Finding where the budget ends needs no
global sort: keys are dealt into buckets, bucket sums are added up, and only the bucket where the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import saved
from strata.llm.words import split_words, whole_text

WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
KEY_BUCKETS = 4096


def quality_weight(text: Column) -> Column:
    """Share of letters and white space in the text, at least 0.05: symbol-heavy text is drawn later."""
    plain = F.length(F.regexp_replace(text, r"[!-@\[-`{-~]+", ""))
    return F.greatest(plain / F.greatest(F.length(text), F.lit(1)), F.lit(0.05))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: ``source_size`` and the ``target`` in words.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share all words. A target stops at ``most``
    times its source's size, and the excess is shared by weight among the others until none is above. That is one
    level L with target = min(most * size, L * weight); sorting sources by their cap per weight gives L from running sums.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weigh = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    weighed = sources.select("source", "source_size", weigh.alias("weight"), (F.col("source_size") * float(most)).alias("cap"))
    by_cap = Window.orderBy((F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rest_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.when(F.col("cap") / F.col("weight") >= rest_words / rest_weight, rest_words / rest_weight)
    levelled = weighed.select("*", level.alias("level")).select("*", F.max("level").over(everything).alias("all_level"))
    target = F.least(F.col("cap"), F.coalesce(F.col("all_level"), F.lit(float("inf"))) * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 11,
) -> DataFrame:
    """One row per document: id, ``source``, ``size`` in words, ``source_size``, ``target``, ``epochs`` and ``taken``.

    ``epochs`` says how often the mix takes the document, ``taken`` is that times its size. The draw depends on id and
    text alone, so reruns agree; exact copies of a row are drawn together with their neighbours in a fixed order. NULL
    texts have size 0. NULL is a source of its own.
    """
    text = F.col("text")
    uniform = (F.pmod(F.xxhash64("id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = saved(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            whole_text(F.col(text_column)).alias("text"),
        )
        .select(
            "id",
            "source",
            F.size(split_words(text)).cast("long").alias("size"),
            (-F.log(uniform) / quality_weight(text)).alias("key"),
        )
        .withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * KEY_BUCKETS))
    )
    full_epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = source_targets(sized).select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        full_epochs.alias("epochs"),
        (F.col("target") - full_epochs * F.col("source_size")).alias("budget"),
    )
    running = Window.partitionBy("source").orderBy("bucket")
    buckets = (
        sized.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("source", "bucket", (F.sum("words").over(running) - F.col("words")).alias("before"))
    )
    ends = (
        buckets.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("of", "source_size", "target", "epochs", "budget")
        .agg(F.max(F.when(F.col("before") <= F.col("budget"), F.struct("bucket", "before"))).alias("end"))
    )
    drawn = sized.join(ends, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    in_order = Window.partitionBy("source").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("end.before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    last = drawn.where(F.col("bucket") == F.col("end.bucket")).select(
        "*", (before + F.col("size") / 2 < F.col("budget")).cast("int").alias("extra")
    )
    rest = drawn.where(F.col("bucket") != F.col("end.bucket")).select(
        "*", (F.col("bucket") < F.col("end.bucket")).cast("int").alias("extra")
    )
    epochs = (F.col("epochs") + F.col("extra")).cast("long")
    return last.union(rest).select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        epochs.alias("epochs"),
        (epochs * F.col("size")).alias("taken"),
    )
