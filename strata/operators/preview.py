"""Previews and single-document lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 5, columns: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows with all or some columns; arbitrary rows unless ``order_by`` fixes them (top-n, not a sort)."""
    out = df.select(*[F.col(f"`{c}`") for c in columns]) if columns else df
    if order_by:
        out = out.orderBy(*[F.col(f"`{c}`") for c in order_by])
    return out.limit(n)


