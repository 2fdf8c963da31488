"""Results that later steps read more than once, kept where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import new_scratch_dir, shared_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's checkpoint folder, so lost executors lose nothing of it."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``saved``, but in compressed columns, which take a fraction of the disk where texts or keys repeat."""
    path = new_scratch_dir(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
