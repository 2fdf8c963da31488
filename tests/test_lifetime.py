import pytest

from strata.operators.aggregates import survival
from strata.operators.lifetime import with_lifetime_value
from strata.plans import lifetime
from tests.conftest import assert_same_rows

SCHEMA = "contract string, tenure int, label int, monthlycharges double"


def test_expected_months_equal_a_sum_over_single_months(spark):
    rows = [("a", 0, 1, 5.0), ("a", 0, 0, 5.0), ("a", 3, 0, None), ("a", 4, 1, 2.0), ("a", 9, 0, 1.0), ("a", 9, 0, 1.0)]
    rows += [(None, 2, 0, 7.0), (None, 5, 1, 7.0), ("all gone", 1, 1, 3.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    curve = {}
    for r in survival(df).collect():
        curve.setdefault(r.contract, {})[r.tenure] = r.survival

    def stays(contract, month):
        return curve[contract][max(t for t in curve[contract] if t <= month)]

    found = with_lifetime_value(df).collect()
    assert len(found) == len(rows)
    for r in found:
        months = range(r.tenure + 1, max(curve[r.contract]) + 1)
        want = 0.0 if r.label == 1 else sum(stays(r.contract, m) for m in months) / stays(r.contract, r.tenure)
        assert r.expected_months == pytest.approx(want)
        assert r.CLTV == (None if r.monthlycharges is None else pytest.approx(want * r.monthlycharges))
    assert with_lifetime_value(df.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_published_values_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(lifetime.published_lifetime_values(spark, folder), lifetime.PUBLISHED_LIFETIME_VALUES_SQL, folder)
