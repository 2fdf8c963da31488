"""Joins on keys of which some hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with at least this share of all rows is frequent, so no more than so many keys are.
FREQUENT = 1000


def join_uneven(rows: DataFrame, values: DataFrame, key: str, n: str, total: int) -> DataFrame:
    """``rows`` joined with the one row of ``values`` that has the same ``key``; ``n`` there counts its rows.

    Frequent keys, FREQUENT at most, are joined by broadcast and the others by a shuffle, where none of them is large.
    ``total`` is the number of ``rows``. Rows without a match or with a NULL key are left out.
    """
    frequent = values.where(F.col(n) * FREQUENT >= total)
    others = values.where(F.col(n) * FREQUENT < total)
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(rest.join(others, key))
