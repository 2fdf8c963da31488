"""From raw documents to a training mix: each stage takes (spark, docs, tables_dir) and returns a DataFrame.

Every stage is stored before the next one reads it, so a lost executor costs no more than its own tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, mixing, personal_data, quality_classifier, simhash
from strata.llm.arrays import free_name
from strata.llm.queries import quality_model, table
from strata.session import new_scratch_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier takes for good. A NULL text is judged like an empty one."""
    quality = free_name(docs, "quality")
    scored = quality_classifier.score(docs, quality_model(spark, tables_dir), quality)
    return scored.where(F.col(quality) >= quality_classifier.GOOD_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.one_of_each(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark. Ids can be NULL or repeat, so id and text tell documents apart."""
    row = free_name(docs, "row")
    rows = docs.withColumn(row, F.struct("doc_id", F.xxhash64("text").alias("version")))
    found = decontaminate.find_overlap(rows, table(spark, tables_dir, "benchmark"), id_column=row).where("n_hit > 0")
    return rows.join(found.select(row).distinct(), row, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind. NULL texts stay NULL."""
    weights = personal_data.train(personal_data.training_texts(docs))
    return personal_data.redact(docs, weights).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How often the training mix takes each document that is left. NULL and empty texts have no words to take."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the table of documents; what each returns is kept in the checkpoint folder."""
    docs, folder = table(spark, tables_dir, "documents"), new_scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
