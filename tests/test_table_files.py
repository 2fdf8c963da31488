"""How tables and exports lie in storage: small, and written without moving rows that already lie right."""

import os

from strata import catalog, jobs
from strata.plans.storage import multiset_difference, new_lake
from strata.session import new_scratch_dir
from strata.sinks.files import export_csv, read_csv_export
from strata.sinks.tables import _by_partition


def data_files(folder):
    folder = folder.removeprefix("file:")
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-")]


def test_text_tables_are_compressed(spark):
    lake = new_lake(spark)
    catalog.reset_layer(spark, lake, jobs.RAW)
    rows = spark.range(20_000).selectExpr("'the same long value' AS a", "CAST(id AS STRING) AS b")
    location = lake.table_location(jobs.RAW, "t")
    table = jobs.write_text_table(spark, rows, lake.table(jobs.RAW, "t"), location)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, rows.collect()))
    assert sum(map(os.path.getsize, data_files(location))) < 20_000 * len("the same long value")


def test_rows_of_the_same_partitions_are_not_shuffled(spark):
    rows = spark.range(5).selectExpr("id", "'x' AS p")
    plans = [_by_partition(rows, ["p"], dealt)._jdf.queryExecution().analyzed().toString() for dealt in (False, True)]
    assert ["Rebalance" in plan for plan in plans] == [True, False]


def test_stored_rows_are_exported_as_one_file_without_a_shuffle(spark):
    path, target = new_scratch_dir(spark, "rows"), new_scratch_dir(spark, "export")
    spark.range(100).repartition(4).write.parquet(path)
    for stored in (spark.read.parquet(path), spark.read.parquet(path).where("id < 0")):
        export_csv(stored, target, 1, stored=True)
        assert len(data_files(target)) == 1
        assert read_csv_export(spark, target, stored.schema).count() == stored.count()


def test_rows_are_compared_as_one_text_that_keeps_values_apart(spark):
    left = [(None, "a"), ("", "a"), ("x|y", "z"), ('"', ""), ("a ", None), ("a\nb", "c"), ("a", "a"), ("a", "a")]
    right = [("", "a"), ("", "a"), ("x", "y|z"), ('""', ""), ("a", None), ("a\nb", "c"), ("a", "a"), (None, None)]
    frames = [spark.createDataFrame(rows, "a string, b string") for rows in (left, right)]
    compared = multiset_difference(*frames, ["a", "b"])
    assert tuple(compared.first()) == (8, 8, 5, 5)
    assert "hashpartitioning(_row" in compared._jdf.queryExecution().executedPlan().toString()
