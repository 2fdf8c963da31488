"""Delivery files and text tables keep every value; partitioned tables get few files. The odd values are made up."""

import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import jobs
from strata.catalog import session_conf
from strata.operators.preview import preview
from strata.session import new_scratch_dir, unique_suffix
from strata.sinks.files import export_csv, read_csv_export
from strata.sinks.tables import overwrite_partitions, replace_table
from strata.sources.delimited import read_csv_inferred, read_delimited

SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("a", "b", "c")])
LINES = ["A|B|C", "", "  ", "\t", "\r", '"C:\\"|x|y', '"p|q"|""|\\N', "1|2|3\r", "1", "1|2|3|4", "|| ", "A|B|C", "é\x1e|\x0b|\u2028", '"open|2|3']


def test_files_cut_into_parts_lose_only_their_header(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text("".join(f"{name}{i}|x|y\n" for i in range(4000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_delimited(spark, str(tmp_path), SCHEMA)
        assert rows.rdd.getNumPartitions() > 4
        assert {r.a for r in rows.collect()} == {f"{name}{i}" for name in "ab" for i in range(1, 4000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("width", [2, 3])
def test_text_table_keeps_every_string(spark, tmp_path, width):
    values = [None, "", " ", "\\N", "\x1e", "a\x1eb", '"', 'a"b', '"x"', "\\", "x\\", "|", "\n", "a\r\nb", "\t ", "\x00", "é", "#x", "null"]
    rows = [(values[i], values[(i * 7 + 3) % len(values)], values[(i * 5 + 1) % len(values)])[:width] for i in range(len(values))]
    df = spark.createDataFrame(rows, T.StructType(SCHEMA.fields[:width]))
    got = jobs.write_text_table(spark, df, f"text_{unique_suffix()}", str(tmp_path / "t")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(rows, key=repr)


def test_partitions_get_files_by_size_not_by_task(spark, tmp_path):
    name = f"sized_{unique_suffix()}"
    df = spark.range(2000).select("id", (F.col("id") % 3).cast("string").alias("kind")).repartition(200)
    replace_table(df, name, str(tmp_path / "t"), partition_by=["kind"])
    assert len(glob.glob(f"{tmp_path}/t/kind=*/*.parquet")) <= 6
    overwrite_partitions(df.where("kind = '1'"), name)
    assert len(glob.glob(f"{tmp_path}/t/kind=*/*.parquet")) <= 6 and spark.table(name).count() == 2000


def test_inferred_file_is_split_unless_values_hold_line_breaks(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\n" + "1,x\n" * 3000)
    (tmp_path / "long.csv").write_text('a,b\n1,"x\ny"\n2,z\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert read_csv_inferred(spark, str(tmp_path / "plain.csv")).rdd.getNumPartitions() > 2
        assert {tuple(r) for r in read_csv_inferred(spark, str(tmp_path / "long.csv")).collect()} == {(1, "x\ny"), (2, "z")}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_preview_returns_rows_of_the_input(spark):
    df = spark.createDataFrame([(1, "a")] * 3 + [(2, "b")] * 3, "n int, t string")
    rows = [tuple(r) for r in preview(df, 5).collect()]
    assert len(rows) == 5 and all(rows.count(r) <= 3 for r in rows) and set(rows) <= {(1, "a"), (2, "b")}
    assert preview(df.limit(2), 5).count() == 2


def test_exports_are_read_in_splits_unless_values_hold_line_breaks(spark):
    # Made-up values: quotes and backslashes around a line break, which leave an even number of quotes on each line.
    plain, broken = [(f"customer {i}", 'say "hi"', "\\") for i in range(500)], [('a"\nb"', "x", "\\"), ("c", None, "")]
    for rows, split in ((plain, True), (broken, False)):
        frame, path = spark.createDataFrame(rows, "a string, b string, c string"), new_scratch_dir(spark, "export")
        export_csv(frame, path)
        with session_conf(spark, "spark.sql.files.maxPartitionBytes", "1000"):
            back = read_csv_export(spark, path, frame.schema)
            assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
            assert (back.rdd.getNumPartitions() > 1) == split
