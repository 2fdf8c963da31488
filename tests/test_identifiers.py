import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.identifiers import common_identifier
from strata.plans import subscribers
from strata.sources.tables import load

# Made-up spellings with the id that they stand for.
SPELLINGS = {
    "7590-VHVEG": "7590-VHVEG",
    " 7590-vhveg\r\n": "7590-VHVEG",
    "７５９０－vhveg": "7590-VHVEG",  # full-width digits and hyphen
    " 7590‑VHVEG\t": "7590-VHVEG",  # no-break space and hyphen
    "7590−VHVEG": "7590-VHVEG",
    "7590—VHVEG": "7590-VHVEG",
    "7590 VHVEG": "7590 VHVEG",
    "\x0b7590-VHVEG": "\x0b7590-VHVEG",
    "éß": "Éß",
    "": "",
    " 　": "",
    None: None,
}


def test_spellings_of_one_id(spark):
    df = spark.createDataFrame([(s,) for s in SPELLINGS], "id string").select("id", common_identifier("id").alias("common"))
    rows = df.withColumn("again", common_identifier("common")).collect()
    assert {r["id"]: r["common"] for r in rows} == SPELLINGS
    assert all(r["again"] == r["common"] for r in rows)


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_customer_ids_equal_a_plain_count(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = {}
    for spelling, rows in Counter(r[0] for r in load(spark, folder, "churn_feed").select("customerID").collect()).items():
        if spelling is not None:
            plain = "".join("-" if "\u2010" <= c <= "\u2015" or c == "\u2212" else c for c in unicodedata.normalize("NFKD", spelling)).strip(" \t\r\n")
            common = "".join(c.upper() if "a" <= c <= "z" else c for c in plain)
            if common:
                want[spelling] = (common, rows)
    got = subscribers.resolved_customer_ids(spark, folder)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == want
    assert got.where(F.col("resolved_id").isNull()).count() == 0
