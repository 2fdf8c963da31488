"""Column functions on small rows built here, including odd values."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from strata.functions.casts import cast_double, cast_int, fill_blank
from strata.functions.delimited import record_fields, split_fields
from strata.functions.flags import encode_binary, lenient_flag

NAN = "NaN"

# (text, as int, as double, blank-filled then as double)
CAST_CASES = [
    ("12", 12, 12.0, 12.0),
    (" 12 ", 12, 12.0, 12.0),
    ("+7", 7, 7.0, 7.0),
    ("12.7", 12, 12.7, 12.7),
    ("-0.5", 0, -0.5, -0.5),
    (".5", 0, 0.5, 0.5),
    ("5.", 5, 5.0, 5.0),
    (".", 0, None, None),
    ("1e2", None, 100.0, 100.0),
    ("1.5d", None, 1.5, 1.5),
    ("2147483648", None, 2147483648.0, 2147483648.0),
    ("-2147483648", -2147483648, -2147483648.0, -2147483648.0),
    ("NaN", None, NAN, NAN),
    ("Infinity", None, float("inf"), float("inf")),
    ("-inf", None, float("-inf"), float("-inf")),
    ("", None, None, 0.0),
    (" ", None, None, 0.0),
    ("\t", None, None, 0.0),
    ("\u00a0", None, None, None),  # no-break space is not whitespace here
    ("abc", None, None, None),
    ("1,5", None, None, None),
    ("1_000", None, None, None),
    ("0x10", None, None, None),
    ("$70.10", None, None, None),
    ("+", None, None, None),
    (None, None, None, None),
]


def _norm(v):
    return NAN if isinstance(v, float) and v != v else v


def test_cast_table(spark):
    df = spark.createDataFrame([(c[0],) for c in CAST_CASES], "t string")
    got = df.select("t", cast_int("t"), cast_double("t"), cast_double(fill_blank("t"))).collect()
    by_text = {r[0]: tuple(_norm(x) for x in r[1:]) for r in got}
    for text, i, d, filled in CAST_CASES:
        assert by_text[text] == (i, d, filled), text


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-. \teE", max_size=8), min_size=1, max_size=30))
def test_int_cast_equals_legacy_spark_cast(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ours = [r[0] for r in df.select(cast_int("t")).collect()]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        legacy = [r[0] for r in df.select(F.col("t").cast("int")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert ours == legacy


def test_flags_are_exact_and_never_null(spark):
    values = ["Yes", "yes", "Yes ", "Y", "No", None, "YES"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", encode_binary("v", "Yes").alias("f"), lenient_flag("v", "Yes").alias("l")).collect()
    got = {r["v"]: (r["f"], r["l"]) for r in rows}
    assert got == {"Yes": (1, 1), "yes": (0, 1), "Yes ": (0, 1), "Y": (0, 0), "No": (0, 0), None: (0, 0), "YES": (0, 1)}


@pytest.mark.parametrize(
    "line,expected",
    [
        ("1|\\N|a", ["1", None, "a"]),
        ("2||b", ["2", None, "b"]),
        ('3|""|c', ["3", "", "c"]),
        ("4| |d", ["4", " ", "d"]),
        ("5|short", ["5", "short", None]),
        ("6|l|o|ng", ["6", "l", "o"]),
        ('7|"p|q"|e', ["7", "p|q", "e"]),
        ("8|x|y\r", ["8", "x", "y"]),
    ],
)
def test_delimited_lines_bind_by_position(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string").select(split_fields("line").alias("t"))
    row = df.select(*record_fields("t", ["a", "b", "c"])).first()
    assert list(row) == expected


def test_casts_match_each_text_twice_at_most(spark):
    df = spark.createDataFrame([("1.5",)], "v string")
    for cast in (cast_int, cast_double):
        plan = df.select(cast("v").alias("n"))._jdf.queryExecution().analyzed().toString().lower()
        assert 0 < plan.count("rlike") + plan.count("regexp_") <= 2


def test_lines_with_and_without_quotes_split_alike(spark):
    lines = ["a||b|", "a||b|\r", '"a"||b|', "", "|", '"a|b"|c', None]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields("line").alias("f"))
    assert [r["f"] for r in got.collect()] == [
        ["a", "", "b", ""], ["a", "", "b", ""], ['"a"', "", "b", ""], [""], ["", ""], ['"a|b"', "c"], None]
