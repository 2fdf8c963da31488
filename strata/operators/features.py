"""Feature encoding: curated rows to the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.flags import encode_binary
from strata.spec import TableSpec


def project_features(curated: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Keep the spec's feature columns, encode flag columns as exact-match 0/1 ints, drop the rest but ``keep``."""
    cols = [F.col(f"`{name}`") for name in keep or []]
    for c in spec.feature_columns:
        src = F.col(c.target_name)
        if c.flag_value is not None:
            cols.append(encode_binary(src, c.flag_value).alias(c.feature_name))
        else:
            cols.append(src.cast(c.curated_type).alias(c.feature_name))
    return curated.select(cols)
