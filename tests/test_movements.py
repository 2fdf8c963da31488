import datetime

import pytest
from pyspark.sql import functions as F

from strata.operators.movements import monthly_movements
from strata.plans import movements
from tests.conftest import assert_same_rows


def test_states_carry_over_months_without_records(spark):
    # Made-up subscribers: a churns and returns after a gap, b stays silent for months, c begins as churned.
    rows = [("a", "2025-01-03", True, 10.0), ("a", "2025-02-01", False, 10.0), ("a", "2025-02-01", False, 11.0), ("a", "2025-08-31", True, 12.0)]
    rows += [("b", "2025-01-31", True, 5.0), ("c", "2025-03-02", False, 7.0), ("c", "2025-04-30", True, float("nan")), (None, "2026-01-01", True, 1.0)]
    df = spark.createDataFrame([(c, datetime.date.fromisoformat(d), i, a, m) for i, (c, d, a, m) in enumerate(rows)], "id string, day date, n int, active boolean, m double")
    got = [tuple(r) for r in monthly_movements(df, "id", "day", ["n"], F.col("active"), F.col("m")).orderBy("month").collect()]
    want = [(2, 2, 0, 0, 15.0), (1, 0, 1, 0, 5.0), (1, 0, 0, 0, 5.0), (2, 0, 0, 1, 5.0), (2, 0, 0, 0, 5.0), (2, 0, 0, 0, 5.0), (2, 0, 0, 0, 5.0), (3, 0, 0, 1, 17.0)]
    assert got == [(datetime.date(2025, i + 1, 1), *w) for i, w in enumerate(want)]
    assert monthly_movements(df.limit(0), "id", "day", ["n"], F.col("active"), F.col("m")).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_movements_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(movements.subscriber_movements(spark, folder), movements.SUBSCRIBER_MOVEMENTS_SQL, folder)
