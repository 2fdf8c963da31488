"""Finding the hot keys that break even partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows (NULL keys count in the total), with their share.

    A one-pass frequent-items sketch (``DataFrame.stat.freqItems``, run on the executors) proposes candidates: every
    key above its support is guaranteed to be among them, and there are at most ``1 / support`` of them, so the list
    brought to the driver has a proven bound. A second pass counts the candidates exactly over the whole table.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    support = min_share / 2
    col = F.col(f"`{key}`")
    sketch = df.select(col).stat.freqItems([key], support).first()
    candidates = [k for k in (sketch[0] or []) if k is not None]
    bound = int(1 / support) + 1
    if len(candidates) > bound:
        raise RuntimeError(f"frequent-items sketch returned {len(candidates)} candidates, above its bound {bound}")
    # One more pass counts every candidate exactly; all other rows (NULL keys included) fall into one NULL group,
    # so the result has at most len(candidates) + 1 rows and also yields the total.
    grouped = df.groupBy(F.when(col.isin(candidates), col).alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        grouped.select("_key", (F.col("n") / total).alias("share"))
        .filter(F.col("_key").isNotNull() & (F.col("share") >= F.lit(min_share)))
        .select(F.col("_key").alias(key), "share")
    )
