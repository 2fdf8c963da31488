"""Column functions: JVM-side expressions that stay inside whole-stage code generation."""

from strata.functions.casts import cast_double, cast_int, cast_to, fill_blank, strip_control
from strata.functions.delimited import field_value, record_fields, split_fields, strip_trailing_cr
from strata.functions.flags import encode_binary, lenient_flag

__all__ = [
    "cast_double",
    "cast_int",
    "cast_to",
    "encode_binary",
    "field_value",
    "fill_blank",
    "lenient_flag",
    "record_fields",
    "split_fields",
    "strip_control",
    "strip_trailing_cr",
]
