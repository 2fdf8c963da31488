"""Data that turns up late, in pieces or out of order: streams and replays must neither lose nor overwrite anything."""

import datetime
import os
import time

import pytest

from strata.incremental import apply_batches
from strata.operators.history import versions
from strata.session import new_scratch_dir

SCHEMA = "batch_id long, loaded_at timestamp, k int, p string"


def day(n):
    return datetime.datetime(2025, 1, n)


def file_at(folder, name, text, days_old=0.0):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)
    age = time.time() - days_old * 86400
    os.utime(f"{folder}/{name}", (age, age))


def put_batch(spark, rows, folder, name):
    """One Parquet file with ``rows``."""
    staged = new_scratch_dir(spark, "staged").removeprefix("file:")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    (part,) = [f for f in os.listdir(staged) if f.startswith("part-")]
    with open(f"{staged}/{part}", "rb") as source, open(f"{folder}/{name}.parquet", "wb") as target:
        target.write(source.read())


def test_replay_keeps_load_order_across_restarts(spark):
    root, schema = new_scratch_dir(spark, "replay"), spark.createDataFrame([], "k int, p string").schema
    later, earlier = (2, day(5), 1, "x"), (1, day(2), 9, "x")
    for rows in ([later], [later, earlier, (1, day(2), 8, "y")]):
        frame = spark.createDataFrame(rows, SCHEMA)
        out = apply_batches(spark, frame, ["k", "p"], "p", ["loaded_at", "batch_id"], "batch_id", f"{root}/t", f"{root}/l", schema)
    assert sorted((r.p, r.k) for r in out.collect()) == [("x", 1), ("y", 8)]


@pytest.mark.parametrize("files", [20_000])
def test_history_of_a_customer_in_very_many_files(spark, files):
    rows = spark.range(files).selectExpr(
        "'house' AS id", "format_string('f%06d', id) AS file", "date_add(DATE'2000-01-01', CAST(id DIV 10 AS INT)) AS day",
        "1 AS seq", "CAST(id DIV 1000 AS STRING) AS plan",
    )
    start = time.time()
    found = sorted(map(tuple, versions(rows, "id", "file", "day", "seq", ["plan"]).collect()), key=lambda r: r[1])
    assert [(r[1], r[5]) for r in found] == [(i + 1, str(i)) for i in range(20)]
    assert all(a[3] == b[2] for a, b in zip(found, found[1:])) and found[-1][4]
    assert time.time() - start < 60
