"""Lenient text-to-number casts.

Delivery files carry numbers as text. The curated layer converts them the way a non-ANSI Spark cast does: surrounding
whitespace and control characters are ignored, an integer cast truncates a fraction, and anything malformed or out of
range becomes NULL instead of failing the job. Spark 4 runs in ANSI mode, where a plain cast throws and ``try_cast``
rejects fractions, so the rules are spelled out here as regular expressions plus ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes 0x00-0x20 and 0x7F: space, tab, line breaks and other ASCII controls. A no-break space is kept.
_EDGE = r"[\x00-\x20\x7F]"
# Each pattern keeps in groups what Spark's own cast reads: a value then takes two matches and a cast, and the generated code
# stays short enough to be compiled.
# Optional sign, digits with at most one '.'; '5.', '.5' and '.' are accepted.
_INT_TEXT = rf"^{_EDGE}*([+-]?)(?=[\d.])(\d*)(?:\.\d*)?{_EDGE}*\z"
_WHOLE_PART = "$10$2"  # group 1, a zero, group 2
# Decimal with optional fraction and exponent, optionally followed by a d/f type suffix; or NaN, Inf or Infinity.
_DOUBLE_TEXT = (
    rf"(?i)^{_EDGE}*(?:([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)[df]?|[+-]?(nan)|([+-]?inf(?:inity)?)){_EDGE}*\z"
)
_DOUBLE_PART = "$1$2$3"
# Blank: empty, or only spaces, tabs, carriage returns, line feeds, vertical tabs and form feeds.
_BLANK_TEXT = r"^[ \t\r\n\x0B\f]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove leading and trailing whitespace and ASCII control characters."""
    return F.regexp_replace(_col(c), rf"^{_EDGE}+|{_EDGE}+\z", "")


def cast_int(c: Column | str) -> Column:
    """Text to a 32-bit int: the integer part, truncated toward zero; NULL if malformed or out of range."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), F.regexp_replace(c, _INT_TEXT, _WHOLE_PART).try_cast("int"))


def cast_double(c: Column | str) -> Column:
    """Text to the nearest double; NaN and (signed) Inf/Infinity in any case; NULL if malformed."""
    c = _col(c)
    return F.when(c.rlike(_DOUBLE_TEXT), F.regexp_replace(c, _DOUBLE_TEXT, _DOUBLE_PART).try_cast("double"))


def fill_blank(c: Column | str, default: str = "0") -> Column:
    """Replace an empty or whitespace-only value with ``default``; NULL and other values are unchanged."""
    c = _col(c)
    return F.when(c.rlike(_BLANK_TEXT), F.lit(default)).otherwise(c)


def cast_to(c: Column | str, type_name: str) -> Column:
    """Cast text to a spec type name: ``string``, ``int`` or ``double``."""
    if type_name == "int":
        return cast_int(c)
    if type_name == "double":
        return cast_double(c)
    if type_name == "string":
        return _col(c).cast("string")
    raise ValueError(f"unknown column type {type_name!r}")
