"""A churn classifier over the feature table, trained and scored with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_INPUTS = ["gender_bin", "seniorcitizen", "partner_bin", "dependents_bin", "tenure", "monthlycharges", "totalcharges"]
REQUIRED = ["seniorcitizen", "tenure", "monthlycharges", "totalcharges"]
CATEGORY = "contract"
LABEL = "label"
# Infinite inputs count as the largest double.
LARGEST = 1.7976931348623157e308


def eligible(features: DataFrame) -> DataFrame:
    """Rows with no NULL or NaN among the required numeric inputs."""
    cond = F.lit(True)
    for c in REQUIRED:
        # Named once, so that what computes the column is not repeated in the filter.
        cond = cond & ~F.isnan(F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))))
    return features.filter(cond)


def is_test_row(customerid: Column) -> Column:
    """Held-out rows: customer ids ending in the character 7 or 8."""
    return F.coalesce(customerid.rlike(r"[78]\z"), F.lit(False))


def model_inputs(df: DataFrame) -> DataFrame:
    """Numeric inputs on a signed log scale, where no value dominates, and the category with NULL as its own value."""
    values = {c: F.col(c).cast("double") for c in NUMERIC_INPUTS}
    scaled = [(F.signum(x) * F.log1p(F.least(F.abs(x), F.lit(LARGEST)))).alias(f"_x_{c}") for c, x in values.items()]
    return df.select("*", *scaled, F.coalesce(F.col(CATEGORY), F.lit("\u0000null")).alias("_category"))


def churn_pipeline() -> Pipeline:
    """Category index and one-hot encoding, feature assembly and a logistic regression on the label."""
    indexer = StringIndexer(inputCol="_category", outputCol="_category_idx", handleInvalid="keep",
                            stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=["_category_idx"], outputCols=["_category_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in NUMERIC_INPUTS] + ["_category_vec"], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol=LABEL, maxIter=100, regParam=0.001, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit(train_rows: DataFrame) -> PipelineModel:
    """Fit the churn pipeline on training rows."""
    return churn_pipeline().fit(model_inputs(train_rows).withColumn(LABEL, F.col(LABEL).cast("double")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``score``, the predicted probability of churn."""
    scored = model.transform(model_inputs(rows))
    return scored.withColumn("score", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label`` (tied scores count as half)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol=LABEL, metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.withColumn(LABEL, F.col(LABEL).cast("double"))))
