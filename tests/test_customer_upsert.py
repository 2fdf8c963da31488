import os

from strata.incremental import upsert_files
from strata.plans import feed
from strata.session import new_scratch_dir
from tests.conftest import assert_same_rows

SCHEMA = "id string, day int, file_name string, plan string"


def _data_files(folder):
    folder = folder.removeprefix("file:")
    return {
        os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
        for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")
    }


def test_a_merge_rewrites_only_the_buckets_of_its_records(spark):
    root = new_scratch_dir(spark, "upsert-test")
    rows = [(f"c{i}", 2, "first", "old") for i in range(50)] + [("c7", 3, "second", "new"), ("c8", 1, "second", "late"), (None, 9, "second", "x")]
    rows += [("c7", 4, "third", "newest")]
    records = spark.createDataFrame(rows, SCHEMA)

    def merge(*names):
        files = spark.createDataFrame([(n,) for n in names], "file_name string")
        return upsert_files(spark, records, files, "id", ["day", "file_name"], f"{root}/state", f"{root}/ledger", buckets=8)

    assert merge("first").count() == 50
    before = _data_files(f"{root}/state")
    state = {r.id: r for r in merge("first", "second").collect()}
    assert len(state) == 50 and state["c7"].plan == "new" and {r.plan for k, r in state.items() if k != "c7"} == {"old"}
    after = _data_files(f"{root}/state")
    assert before.items() <= after.items()
    used = {os.path.basename(os.path.dirname(p)) for p in after.keys() - before.keys()}
    assert 1 <= len(used) <= 2  # the buckets of c7 and c8

    # A merge that stopped before its files were recorded counts for nothing, whatever it wrote.
    spark.createDataFrame([(b,) for b in range(8)], "_bucket int").write.parquet(f"{root}/ledger_buckets/version=3")
    assert sorted(merge("second").collect()) == sorted(state.values())
    assert {r.id: r.plan for r in merge("third").collect()} == {k: r.plan for k, r in state.items()} | {"c7": "newest"}
    assert merge("no such file").count() == 50


def test_latest_customers_match_reference_sql(spark, sf001):
    assert_same_rows(feed.latest_customers(spark, sf001), feed.LATEST_CUSTOMERS_SQL, sf001)
