import datetime
import random

import pytest

from strata.operators.snapshots import monthly_snapshots
from strata.plans import snapshots
from tests.conftest import assert_same_rows, normalized

SCHEMA = "id string, day date, n int, fee double, label int"


def _snapshots(spark, rows):
    return [tuple(r) for r in monthly_snapshots(spark.createDataFrame(rows, SCHEMA), "id", "day", ["n"], "label", 3).collect()]


def _month(day):
    return day.year * 12 + day.month - 1


def _plain(rows):
    """The same by looking at all records of each customer at every month's end."""
    rows = [r for r in rows if r[0] is not None]
    out = []
    for at in range(min(_month(r[1]) for r in rows), max(_month(r[1]) for r in rows) - 2):
        end = datetime.date((at + 1) // 12, (at + 1) % 12 + 1, 1) - datetime.timedelta(days=1)
        for key in {r[0] for r in rows if r[1] <= end}:
            latest = max((r for r in rows if r[0] == key and r[1] <= end), key=lambda r: r[1:3])
            if latest[4] == 0:
                lost = any(r[0] == key and r[4] == 1 and at < _month(r[1]) <= at + 3 for r in rows)
                out.append((end, key, latest[3], int(lost)))
    return out


def test_snapshots_equal_a_look_at_all_records(spark):
    rng = random.Random(5)
    start = datetime.date(2023, 11, 30)
    ids = ["hot"] * 8 + ["a", "b", "c", "d", None]
    rows = [(rng.choice(ids), start + datetime.timedelta(days=rng.randrange(500)), n, rng.choice([1.0, 2.5, None]), int(rng.random() < 0.2)) for n in range(150)]
    rows.append(("silent", start, 500, 4.0, 0))
    got = _snapshots(spark, rows)
    assert normalized(got) == normalized(_plain(rows))
    assert sum(r[1] == "silent" for r in got) == len({r[0] for r in got})

    # A record after the horizon of a snapshot changes nothing in it.
    later = rows + [(i, datetime.date(2025, 9, 1), 900, 9.0, 1) for i in ("a", "silent", "new")]
    ends = {r[0] for r in got}
    assert normalized(r for r in _snapshots(spark, later) if r[0] in ends) == normalized(got)


def test_too_few_months_or_no_records(spark):
    assert _snapshots(spark, [("a", datetime.date(2024, 1, 5), 1, 1.0, 0), ("a", datetime.date(2024, 3, 31), 2, 1.0, 0)]) == []
    assert _snapshots(spark, []) == []


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_snapshots_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(snapshots.churn_snapshots(spark, folder), snapshots.CHURN_SNAPSHOTS_SQL, folder)
