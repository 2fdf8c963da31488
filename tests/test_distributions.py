import math
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.bins import count_values, deciles, drift, information
from strata.plans import distributions
from tests.conftest import assert_same_rows

SCHEMA = "month int, x double, kind string"


def test_deciles_are_exact_with_ties_and_many_values(spark):
    rng = random.Random(7)
    values = [rng.choice([1.0, 2.0, rng.uniform(0, 5), -math.inf]) for _ in range(3001)] + [None, math.nan] * 50
    df = spark.createDataFrame([(1, v, None) for v in values], SCHEMA)
    found = deciles(count_values(df, F.col("month"), ["x"], ["kind"])).collect()
    known = sorted(v for v in values if v is not None and not math.isnan(v))
    want = {next(v for i, v in enumerate(known) if 10 * (i + 1) >= k * len(known)) for k in range(1, 10)}
    assert [r.feature for r in found] == ["x"] and sorted(found[0].deciles) == sorted(want)


def test_missing_numbers_and_texts_have_bins_of_their_own(spark):
    rows = [(1, 1.0, None), (1, None, ""), (2, math.nan, None), (2, None, None), (3, 1.0, ""), (3, None, None)]
    got = {(r.month, r.feature): (r.rows, r.psi) for r in drift(spark.createDataFrame(rows, SCHEMA), F.col("month"), ["x"], ["kind"]).collect()}
    moved = (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert got[2, "x"] == (2, pytest.approx(2 * moved))  # the number went, NaN came, NULL stayed
    assert got[2, "kind"] == (2, pytest.approx(moved + 0.5 * math.log(2)))
    assert got[3, "x"] == (2, 0.0) and got[3, "kind"] == (2, 0.0) and len(got) == 4


def test_months_before_which_nothing_was_known(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drift(empty, F.col("month"), ["x"], ["kind"]).count() == 0
    assert information(empty, F.col("month"), ["x"], ["kind"]).count() == 0
    unknown = spark.createDataFrame([(1, None, "a"), (2, 4.0, "a")], SCHEMA)
    assert {r.feature: r.psi > 1 for r in drift(unknown, F.col("month"), ["x"], ["kind"]).collect()} == {"x": True, "kind": False}


def test_information_of_a_perfect_and_a_useless_attribute(spark):
    df = spark.createDataFrame([(i % 2, float(i % 2), "same") for i in range(40)], SCHEMA)
    got = {r.attribute: (r.bins, r.information) for r in information(df, F.col("month") == 1, ["x"], ["kind"]).collect()}
    assert got == {"x": (2, pytest.approx(1.0)), "kind": (1, pytest.approx(0.0))}


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
@pytest.mark.parametrize(
    "query, sql",
    [(distributions.feature_drift, distributions.FEATURE_DRIFT_SQL), (distributions.churn_drivers, distributions.CHURN_DRIVERS_SQL)],
)
def test_queries_match_reference_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(query(spark, folder), sql, folder)
