"""Writing twice: whole-table sinks keep only the second input, partition overwrite keeps other partitions."""

import pytest

from strata import catalog, jobs
from strata.catalog import Lake
from strata.churn import CUSTOMERS
from strata.session import new_scratch_dir, unique_suffix
from strata.sinks.tables import overwrite_partitions, replace_table
from strata.sources.tables import load


@pytest.fixture()
def lake(spark):
    return Lake(new_scratch_dir(spark, "lake"), f"t_{unique_suffix()}")


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k int, p string")


def test_whole_table_replace_drops_partitions_absent_from_second_write(spark, lake):
    catalog.ensure_layer(spark, lake, "curated")
    table, loc = lake.table("curated", "kv"), lake.table_location("curated", "kv")
    replace_table(_kv(spark, [(1, "a"), (2, "b")]), table, loc, "parquet", ["p"])
    replace_table(_kv(spark, [(9, "a")]), table, loc, "parquet", ["p"])
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(9, "a")]


def test_partition_overwrite_keeps_other_partitions(spark, lake):
    from pyspark.sql import types as T

    catalog.ensure_layer(spark, lake, "features")
    table, loc = lake.table("features", "kv"), lake.table_location("features", "kv")
    catalog.declare_parquet_table(spark, table, T.StructType([T.StructField("k", T.IntegerType()), T.StructField("p", T.StringType())]), ["p"], loc)
    overwrite_partitions(_kv(spark, [(1, "a"), (2, "b")]), table)
    overwrite_partitions(_kv(spark, [(9, "a")]), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(2, "b"), (9, "a")]


def test_partition_overwrite_refuses_unpartitioned_tables(spark, lake):
    catalog.ensure_layer(spark, lake, "curated")
    table, loc = lake.table("curated", "flat"), lake.table_location("curated", "flat")
    replace_table(_kv(spark, [(1, "a")]), table, loc, "parquet")
    with pytest.raises(ValueError):
        overwrite_partitions(_kv(spark, [(2, "a")]), table)


def test_text_table_rewrite_keeps_only_second_input_and_exact_strings(spark, lake):
    catalog.reset_layer(spark, lake, "raw")
    table, loc = lake.table("raw", "t"), lake.table_location("raw", "t")
    # Made-up values covering spaces, tabs, empty strings, NULL, separators, quotes and non-ASCII text.
    odd = [(" a ",), ("",), (None,), ("x|y",), ('say "hi"',), ("\ttab",), ("café – ｆｕｌｌ",)]
    jobs.write_text_table(spark, spark.createDataFrame([("first",)], "v string"), table, loc)
    back = jobs.write_text_table(spark, spark.createDataFrame(odd, "v string"), table, loc)
    assert sorted(back.collect(), key=repr) == sorted(spark.createDataFrame(odd, "v string").collect(), key=repr)


def test_landing_rerun_replaces_rows(spark, sf0001, lake):
    raw = load(spark, sf0001, "churn_feed")
    catalog.reset_layer(spark, lake, jobs.RAW)
    table, loc = lake.table(jobs.RAW, CUSTOMERS.name), lake.table_location(jobs.RAW, CUSTOMERS.name)
    jobs.write_text_table(spark, raw.limit(10), table, loc)
    jobs.promote_landing(spark, lake, fmt="parquet")
    jobs.write_text_table(spark, raw, table, loc)
    assert jobs.promote_landing(spark, lake, fmt="parquet").count() == raw.count()


def test_refinement_has_no_shuffle_and_no_python(spark, sf0001):
    from strata.plans.subscribers import validated

    plan = validated(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 0
