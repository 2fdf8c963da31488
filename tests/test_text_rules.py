"""Exact text rules at line ends, and what survives writing and reading back."""

from pyspark.sql import functions as F

from strata import catalog, jobs
from strata.catalog import Lake
from strata.churn import CUSTOMERS
from strata.functions.casts import cast_double, cast_int, fill_blank
from strata.functions.delimited import strip_trailing_cr
from strata.operators.conform import curate, validate_rows
from strata.operators.model import is_test_row
from strata.session import new_scratch_dir, unique_suffix
from strata.sinks.files import export_csv, read_csv_export
from strata.sources.delimited import read_csv_inferred


def value(spark, text, column):
    return spark.createDataFrame([(text,)], "v string").select(column(F.col("v"))).first()[0]


def test_patterns_end_at_the_end_of_the_text(spark):
    assert value(spark, "a\r\r", strip_trailing_cr) == "a\r"
    assert value(spark, "NaN ", cast_double) is None
    assert value(spark, "12\u0085", cast_int) is None
    assert [value(spark, t, fill_blank) for t in (" ", "\u0085", " \n")] == [" ", "\u0085", "0"]
    assert [value(spark, t, is_test_row) for t in ("x7\n", "x7")] == [False, True]


def test_line_breaks_survive_text_tables_and_exports(spark):
    lake = Lake(new_scratch_dir(spark, "lake"), f"t_{unique_suffix()}")
    db = catalog.reset_layer(spark, lake, "raw")
    assert spark.catalog.getDatabase(db).locationUri.rstrip("/").endswith("/raw")
    values = ["a\nb", "\n", "c\r\nd", 'q"\n"', "x|y\n", "", None]
    df = spark.createDataFrame([(v, "z") for v in values], "v string, w string")
    back = jobs.write_text_table(spark, df, lake.table("raw", "t"), lake.table_location("raw", "t"))
    assert sorted((r.v for r in back.collect()), key=repr) == sorted(values, key=repr)
    path = new_scratch_dir(spark, "csv")
    rows = df.where("v IS NULL OR v NOT LIKE '%\r%'")
    for _ in range(2):
        export_csv(rows, path)
    assert sorted(read_csv_export(spark, path, df.schema).collect(), key=repr) == sorted(rows.collect(), key=repr)


def test_inferred_types_are_numbers_or_text(spark):
    row = ("1", "3000000000", "1.5", "2025-01-01", "true", "2025-01-01 10:00:00", "123456789012345678901234567890")
    path = new_scratch_dir(spark, "csv")
    export_csv(spark.createDataFrame([row], [f"c{i}" for i in range(7)]), path)
    assert [t for _, t in read_csv_inferred(spark, path).dtypes] == ["int", "bigint", "double", "string", "string", "string", "double"]


def test_two_tables_share_their_layers_with_own_quality_rules(spark, sf0001):
    from dataclasses import replace

    lake = Lake(new_scratch_dir(spark, "lake"), f"t_{unique_suffix()}")
    other = replace(CUSTOMERS, name="archive")
    source = new_scratch_dir(spark, "files")
    rows = spark.read.parquet(f"{sf0001}/churn_feed.parquet").limit(40)
    rows.coalesce(1).write.options(sep="|", header=True).csv(source)

    def only_first(landing, spec, validate):
        return curate(landing, spec, False).limit(1)

    for _ in range(2):
        for first, (spec, quality) in zip((True, False), ((CUSTOMERS, curate), (other, only_first)), strict=True):
            jobs.ingest_raw(spark, lake, source, spec, reset=first)
        for first, (spec, quality) in zip((True, False), ((CUSTOMERS, curate), (other, only_first)), strict=True):
            jobs.promote_landing(spark, lake, spec, fmt="parquet", reset=first)
            jobs.promote_curated(spark, lake, spec, quality=quality)
    counts = {layer: {t: spark.table(lake.table(layer, t)).count() for t in (CUSTOMERS.name, "archive")} for layer in ("raw", "landing", "curated")}
    assert set(counts["raw"].values()) == set(counts["landing"].values()) == {40}
    assert counts["curated"]["archive"] == 1 < counts["curated"][CUSTOMERS.name]


def test_validation_can_be_switched_off(spark):
    bad = spark.createDataFrame([(None, -1)], "customerid string, tenure int")
    assert validate_rows(bad, CUSTOMERS, enabled=False).count() == 1
    assert validate_rows(bad, CUSTOMERS).count() == 0
