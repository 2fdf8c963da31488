"""Column expressions shared by the text operators: words split at ASCII white space, and ASCII lower-casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"


def whole_text(text: Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Maximal runs of characters outside the ``separators`` class, in order."""
    return F.array_remove(F.split(text, separators), "")


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only. Texts of ASCII alone take Spark's faster ``lower``, which does the same there."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )
