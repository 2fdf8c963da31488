import os

from pyspark.sql import Row

from strata import catalog, jobs
from strata.churn import CUSTOMERS, FEATURE_TABLE_NAME, HEADER_NAMES
from strata.erasure import erase_customers
from strata.plans import erasure
from strata.plans.storage import new_lake
from strata.session import new_scratch_dir
from tests.conftest import assert_same_rows


def _files(folder):
    folder = folder.removeprefix("file:")
    paths = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names]
    return {p: os.stat(p).st_mtime_ns for p in paths if not os.path.basename(p).startswith((".", "_"))}


def test_given_customers_leave_every_layer_and_nothing_else_changes(spark):
    # Made-up subscribers: A-1 alone has a contract, shares another and stands without one; its other spellings stay.
    ids = [("A-1", "Only"), ("A-1", "Shared"), ("B-2", "Shared"), ("B-2", "Shared"), ("a-1", "Other"), ("A-1 ", "Other"), ("A-1", None), (None, "Other")]
    rows = [Row(**{n: None for n in HEADER_NAMES} | {"customerID": c, "Contract": k, "tenure": "3", "MonthlyCharges": "1e1"}) for c, k in ids]
    lake = new_lake(spark)
    catalog.reset_layer(spark, lake, jobs.RAW)
    raw = spark.createDataFrame(rows, CUSTOMERS.raw_schema)
    jobs.write_text_table(spark, raw, lake.table(jobs.RAW, CUSTOMERS.name), lake.table_location(jobs.RAW, CUSTOMERS.name))
    jobs.promote_landing(spark, lake, fmt="parquet")
    jobs.promote_curated(spark, lake)
    jobs.build_features(spark, lake)
    csv_dir, collection = new_scratch_dir(spark, "export"), new_scratch_dir(spark, "collection")
    jobs.export_features_csv(spark, lake, csv_dir)
    jobs.load_feature_documents(spark, csv_dir, collection)

    tables = [lake.table(jobs.RAW, CUSTOMERS.name), lake.table(jobs.LANDING, CUSTOMERS.name), lake.table(jobs.CURATED, CUSTOMERS.name),
              lake.table(jobs.FEATURES, FEATURE_TABLE_NAME)]
    kept = [sorted((tuple(r) for r in spark.table(t).where("customerid IS NULL OR customerid != 'A-1'").collect()), key=repr) for t in tables]
    kept_documents = sorted(r.value for r in spark.read.text(collection).collect() if '"A-1"' not in r.value)
    before = _files(lake.root)
    given = spark.createDataFrame([("A-1",), ("A-1",), ("missing",), (None,)], "id string")

    got = {r.layer: tuple(r)[1:] for r in erase_customers(spark, lake, csv_dir, collection, given).collect()}
    assert got == {"raw": (8, 3, 5), "landing": (8, 3, 5)} | dict.fromkeys(["curated", "features", "csv", "collection"], (7, 3, 4))
    assert [sorted((tuple(r) for r in spark.table(t).collect()), key=repr) for t in tables] == kept
    assert sorted(r.value for r in spark.read.text(collection).collect()) == kept_documents
    after = _files(lake.root)
    others = {p: t for p, t in before.items() if "contract=Other" in p}
    assert len(others) >= 3 and others.items() <= after.items()
    left = [p for p in after if "contract=" in p]
    assert left and not any("contract=Only" in p or "HIVE_DEFAULT" in p for p in left)

    again = erase_customers(spark, lake, csv_dir, collection, given).collect()
    assert all(r.rows_erased == 0 and r.rows_before == got[r.layer][2] for r in again)
    assert _files(lake.root) == after


def test_erased_house_account_matches_reference_sql(spark, sf0001):
    assert_same_rows(erasure.house_account_erased(spark, sf0001), erasure.HOUSE_ACCOUNT_ERASED_SQL, sf0001)
