"""Fixed folds of documents, and bounded samples of labelled ones to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT = 2
SAMPLE_TASKS = 24


def is_held_out(id_column: str, folds: int) -> Column:
    """True for the documents whose checksum of the id, as text, leaves remainder 2 by ``folds``. A NULL id is not."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == HELD_OUT, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int = 4) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents outside the held-out fold, drawn by a hash of the id.

    An id on several rows or with several labels counts once, with the first text in order and the largest label.
    """
    chosen = (
        labels.where(~is_held_out("doc_id", folds) & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(SAMPLE_TASKS, "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")
