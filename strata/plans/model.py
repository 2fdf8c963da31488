"""Training and scoring the churn classifier on the feature rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import model as m
from strata.plans.common import feature_rows
from strata.session import new_scratch_dir


def _eligible_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible feature rows, kept in memory (spilling to disk) while the pipeline stages and the model pass over
    them; a lost block is recomputed from its lineage."""
    return m.eligible(feature_rows(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def _split(rows: DataFrame):
    test = m.is_test_row(F.col("customerid"))
    return rows.filter(~test), rows.filter(test)


def train_and_store(spark: SparkSession, rows: DataFrame) -> tuple[PipelineModel, str]:
    """Fit the model on the training rows of ``rows`` and store it; return it with its path."""
    train, _ = _split(rows)
    model = m.fit(train)
    path = new_scratch_dir(spark, "churn-model")
    model.write().overwrite().save(path)
    return model, path


def trained_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test row counts and the test rows' area under the ROC curve."""
    rows = _eligible_rows(spark, tables_dir)
    train, test = _split(rows)
    # Score with the stored model: it is what later scoring uses, and unlike the freshly fitted one it carries no
    # training summary tied to this session.
    _, path = train_and_store(spark, rows)
    auc = m.area_under_roc(m.score(PipelineModel.load(path), test))
    counts = rows.agg(
        F.count(F.when(~m.is_test_row(F.col("customerid")), F.lit(1))).alias("train"),
        F.count(F.when(m.is_test_row(F.col("customerid")), F.lit(1))).alias("test"),
    ).first()
    rows.unpersist()
    return spark.createDataFrame([(counts["train"], counts["test"], auc)], "train_rows bigint, test_rows bigint, test_auc double")


def churn_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible feature row with its churn risk from the model trained on the training rows.

    The scores are stored and read back, so that the rows kept for training are released.
    """
    rows = _eligible_rows(spark, tables_dir)
    _, model_path = train_and_store(spark, rows)
    path = new_scratch_dir(spark, "churn-risk")
    m.score(PipelineModel.load(model_path), rows).select("customerid", "contract", "label", "score").write.parquet(path)
    rows.unpersist()
    return spark.read.parquet(path)
