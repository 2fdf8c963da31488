from pyspark.sql import types as T

from strata.operators.documents import document_schema, project_fields

# Made-up bodies: repeated keys, integers of any length, numbers with a fraction or exponent, and text that is no JSON.
BODIES = [
    '{"a": 1, "a": "x", "b": null}',
    '{"b": 9223372036854775808, "c": 9223372036854775808.5}',
    '{"b": -' + "9" * 60 + ', "c": 1e2, "d e\'": [1], "f": {"a": 1}}',
    '{"c": 100.0, "g": true, "h": 1000000000000000000.0}',
    "{broken",
    None,
]


def _docs(spark, bodies):
    return spark.createDataFrame([(b,) for b in bodies], "body string")


def test_types_of_fields(spark):
    got = {r["field"]: tuple(r)[1:] for r in document_schema(_docs(spark, BODIES)).collect()}
    assert got == {
        "a": (1, 0, ["string"]),
        "b": (3, 1, ["integer", "null"]),
        "c": (3, 0, ["number"]),
        "d e'": (1, 0, ["array"]),
        "f": (1, 0, ["object"]),
        "g": (1, 0, ["boolean"]),
        "h": (1, 0, ["number"]),
    }
    assert document_schema(_docs(spark, [])).count() == 0


def test_last_value_of_a_repeated_key_counts(spark):
    docs = _docs(spark, ['{"n": 1, "n": 2}', '{"n": 3}', "[1]", None])
    rows = project_fields(docs, [("n", "n", T.IntegerType())]).collect()
    assert [r["n"] for r in rows] == [2, 3, None, None]
