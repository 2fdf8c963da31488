import datetime
import random

import pytest

from strata.operators.timeline import summed_up
from strata.plans import enrichment
from tests.conftest import assert_same_rows, normalized

SCHEMA = "id string, day date, file string, line int, plan string, charge double"


def _summed_up(df):
    return summed_up(df, "id", "day", "file", "line", "plan", "charge")


def _plain(rows):
    """The same by walking through each customer's records."""
    out = []
    for key in {r[0] for r in rows} - {None}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: r[1:4])
        changes = sum(a[4] != b[4] for a, b in zip(mine, mine[1:]))
        first, last = mine[0], mine[-1]
        change = None if first[5] is None or last[5] is None else last[5] - first[5]
        out.append((key, last[4], last[5], len(mine), first[1], last[1], changes, change))
    return out


def test_summaries_equal_a_walk_through_the_records(spark):
    rng = random.Random(3)
    start = datetime.date(2024, 11, 20)
    days = {f"f{i:02}": start + datetime.timedelta(days=rng.randrange(100)) for i in range(40)}
    rows = [
        (rng.choice(["hot", "hot", "hot", "b", "c", None]), days[file], file, line, rng.choice(["x", "y", "", None]), rng.choice([1.5, 2.0, None]))
        for file in days for line in range(2, 12)
    ]
    rows.append(("once", start, "f00", 99, None, float("inf")))
    rng.shuffle(rows)
    got = [tuple(r) for r in _summed_up(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert normalized(got) == normalized(_plain(rows))


def test_no_records(spark):
    assert _summed_up(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_features_with_history_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(enrichment.features_with_history(spark, folder), enrichment.FEATURES_WITH_HISTORY_SQL, folder)
