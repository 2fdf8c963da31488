"""Ready-made corpus queries: functions of (spark, folder of input tables) with the library's production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    context_tree,
    decontaminate,
    lexical_search,
    licenses,
    main_text,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    toxicity,
    warc,
)
from strata.llm.folds import is_held_out, labelled_sample
from strata.session import new_scratch_dir

TRAINING_FOLDS = 7
LABEL_FOLDS = 4


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The input table ``name``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract(table(spark, tables_dir, "pages"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact patterns' spans, and the list of all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(personal_data.training_texts(docs)))
    counts = [_number_of(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("exact")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, ratios and verdict of the quality rules for every document."""
    return quality_rules.judge(quality_rules.count_text(table(spark, tables_dir, "documents")))


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, by a model of labelled documents outside the held-out fold."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, table(spark, tables_dir, "labels"), "toxic", toxicity.SAMPLE_ROWS, LABEL_FOLDS)
    return (
        toxicity.score(docs, toxicity.train(sample))
        .drop("text")
        .select("*", (F.col("toxic_probability") >= 0.5).alias("toxic"), is_held_out("doc_id", LABEL_FOLDS).alias("held_out"))
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside ten-word windows of benchmark items, and which items those are."""
    found = decontaminate.find_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by models of the documents outside the held-out fold."""
    docs = table(spark, tables_dir, "documents")
    held_out = is_held_out("doc_id", TRAINING_FOLDS)
    return context_tree.score(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.scan(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, and the words that gives."""
    return mixing.mix(table(spark, tables_dir, "documents"))


def quality_model(spark: SparkSession, tables_dir: str) -> tuple:
    """The quality classifier, fitted on a bounded sample of labelled documents outside the held-out fold."""
    labels = table(spark, tables_dir, "labels")
    sample = labelled_sample(table(spark, tables_dir, "documents"), labels, "quality", quality_classifier.SAMPLE_ROWS, LABEL_FOLDS)
    return quality_classifier.train(sample)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, and the verdict from it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.score(docs, quality_model(spark, tables_dir))
    good = (F.col("score") >= quality_classifier.GOOD_FROM).cast("int")
    return scored.select("doc_id", is_held_out("doc_id", LABEL_FOLDS).alias("held_out"), "score", good.alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record as read back from the WARC archives that the pages are written to."""
    files = warc.write(warc.records(table(spark, tables_dir, "pages")), new_scratch_dir(spark, "warc"))
    found = warc.summary(warc.read(files))
    return found.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, by their words."""
    index = lexical_search.build_index(table(spark, tables_dir, "documents"), new_scratch_dir(spark, "search-index"))
    return lexical_search.search(index, table(spark, tables_dir, "benchmark"), 20)
