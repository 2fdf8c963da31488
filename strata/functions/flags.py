"""Binary encodings of category columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_binary(c: Column | str, value: str) -> Column:
    """1 when the text equals ``value`` exactly (case, spaces and Unicode matter), else 0; never NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def lenient_flag(c: Column | str, value: str) -> Column:
    """1 when the text, without surrounding spaces and tabs, equals ``value`` ignoring case, else 0."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, r"^[ \t]+|[ \t]+\z", "")
    return F.when(F.lower(trimmed) == F.lit(value.lower()), F.lit(1)).otherwise(F.lit(0))
