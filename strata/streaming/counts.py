"""Running counts per contract while feature rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.streaming.ingest import file_stream


def running_churn_counts(rows: DataFrame, by: str = "contract") -> DataFrame:
    """Streaming aggregate: rows and churned rows (label 1) per group; NULL and empty are separate groups."""
    return rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("label") == 1, F.lit(1))).alias("churned")
    )


def start_churn_counts(spark: SparkSession, folder: str, schema, totals_path: str, checkpoint: str) -> StreamingQuery:
    """Keep running totals in the checkpointed state store and publish them to ``totals_path`` after each batch.

    The aggregate has one group per contract value, so the complete result stays small; each micro-batch replaces
    the published totals with the current ones. A restart resumes from the state in the checkpoint.
    """

    def publish(totals: DataFrame, micro_batch: int) -> None:
        totals.write.mode("overwrite").parquet(totals_path)

    return (
        running_churn_counts(file_stream(spark).schema(schema).parquet(folder))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
