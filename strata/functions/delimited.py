"""Splitting pipe-delimited delivery lines into fields, as JVM-side expressions.

A field that starts with a double quote runs to its closing quote, which is removed, so a quoted ``|`` stays in the
value and ``""`` is the empty string. An unquoted empty field and ``\\N`` are NULL. One trailing carriage return is
never part of a field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"
NULL_TEXT = "\\N"
# One field: a complete quoted field, or the text up to the next separator. The look-behind anchors every match
# at the start of the line or just after a separator, so empty fields are kept.
_FIELD = r'(?<=^|\|)("[^"]*"(?=\||\z)|[^|]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: Column | str) -> Column:
    """The text without one trailing carriage return."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column | str) -> Column:
    """Raw field tokens of a line (quotes still on), as ``array<string>``; an empty line has a single empty one.

    Only lines with a quote need the pattern of fields; others are split at every separator, which is much faster.
    """
    text = strip_trailing_cr(line)
    return F.when(text.contains('"'), F.regexp_extract_all(text, F.lit(_FIELD), 1)).otherwise(F.split(text, r"\|", -1))


def field_value(token: Column) -> Column:
    """Value of one raw token: quotes removed, unquoted empty or ``\\N`` as NULL."""
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    return (
        F.when(quoted, token.substr(F.lit(2), F.length(token) - 2))
        .when((token == F.lit("")) | (token == F.lit(NULL_TEXT)), F.lit(None).cast("string"))
        .otherwise(token)
    )


def record_fields(tokens: Column | str, names: list[str]) -> list[Column]:
    """Bind split tokens (see :func:`split_fields`) by position to ``names``.

    Missing trailing fields are NULL and extra ones dropped. Split each line once, in its own projection, and bind
    from that column, so the split is not repeated per field.
    """
    tokens = _col(tokens)
    return [field_value(F.get(tokens, i)).alias(n) for i, n in enumerate(names)]
