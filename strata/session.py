"""Session helpers: where scratch and checkpoint data may be written."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints, scratch tables and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir``, or the checkpoint folder set on the Spark
    context. A session that names neither uses a folder in its warehouse, which then becomes its checkpoint folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getConf().get(CHECKPOINT_CONF, None)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return (root or context.getCheckpointDir()).rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def unique_suffix() -> str:
    """A short random suffix for names that must not collide."""
    return uuid.uuid4().hex[:10]
