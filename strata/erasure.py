"""Erasing given customers from every stored layer of a lake.

Partitioned tables are rewritten only in the partitions that hold a given customer; the files of all others stay as they
are. The raw text table, the CSV export and the document collection have no partitions: they are rewritten whole, and
only if they hold one. Erasing again changes nothing, so a run that stopped half-way is simply repeated.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import jobs
from strata.catalog import Lake, quote_ident, quote_name, quote_str
from strata.churn import CUSTOMERS, FEATURE_TABLE_NAME
from strata.session import new_scratch_dir, unique_suffix
from strata.sinks.files import export_csv, read_csv_export
from strata.sinks.tables import overwrite_partitions, replace_rows
from strata.spec import TableSpec

# Up to this many ids are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
_GIVEN = "_given_id"

log = logging.getLogger("strata.erasure")


def _given_ids(ids: DataFrame) -> DataFrame:
    given = ids.toDF(_GIVEN).where(F.col(_GIVEN).isNotNull()).distinct()
    return F.broadcast(given) if given.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else given


def _without(rows: DataFrame, key: str, given: DataFrame) -> DataFrame:
    return rows.join(given, F.col(quote_ident(key)) == F.col(_GIVEN), "left_anti")


def _counts(rows: DataFrame, key: str, given: DataFrame, by: list[str]) -> list[Row]:
    """Rows and rows with a given id, for each partition (one row in all without partition columns)."""
    marked = rows.select(*by, F.col(quote_ident(key)).alias("_key")).join(given, F.col("_key") == F.col(_GIVEN), "left")
    return marked.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), F.count(_GIVEN).alias("_erased")).collect()


def _empty_partition(spark: SparkSession, table: str, partition: dict) -> None:
    """Remove all files of one partition. A dynamic overwrite can't: it leaves partitions alone that get no rows."""
    nothing = f"no_rows_{unique_suffix()}"
    columns = [c for c in spark.table(table).schema.fields if c.name not in partition]
    spark.createDataFrame([], T.StructType(columns)).createOrReplaceTempView(nothing)
    values = ", ".join(f"{quote_ident(c)} = {'NULL' if v is None else quote_str(str(v))}" for c, v in partition.items())
    spark.sql(f"INSERT OVERWRITE TABLE {quote_name(table)} PARTITION ({values}) SELECT * FROM {nothing}")
    spark.catalog.dropTempView(nothing)


def _erase_from_partitions(spark: SparkSession, table: str, key: str, given: DataFrame) -> tuple[int, int]:
    rows = spark.table(table)
    by = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    counts = _counts(rows, key, given, by)
    shared = [c for c in counts if 0 < c["_erased"] < c["_rows"]]
    if shared:
        # Per column, the values of the partitions to rewrite. With several columns this may take in a few more partitions.
        where = []
        for name in by:
            values = {c[name] for c in shared}
            hit = F.col(name).isin([v for v in values if v is not None])
            where.append(hit | F.col(name).isNull() if None in values else hit)
        overwrite_partitions(_without(rows.where(reduce(lambda a, b: a & b, where)), key, given), table)
    for c in counts:
        if c["_erased"] == c["_rows"]:
            _empty_partition(spark, table, {name: c[name] for name in by})
    spark.catalog.refreshTable(table)
    return sum(c["_rows"] for c in counts), sum(c["_erased"] for c in counts)


def _erase_from_whole(rows: DataFrame, key: str, given: DataFrame, replace: Callable[[DataFrame], None]) -> tuple[int, int]:
    """Rewrite all of ``rows`` by ``replace``, without the given ids, if there are any.

    The rows to keep are first stored in a new folder under the shared root, since a replacement deletes what it reads. That
    folder is removed afterwards; if the replacement fails it stays, and the log names it.
    """
    counts = _counts(rows, key, given, [])[0]
    if counts["_erased"]:
        spark = rows.sparkSession
        staged = new_scratch_dir(spark, "erasure")
        _without(rows, key, given).write.option("compression", "zstd").parquet(staged)
        try:
            replace(spark.read.schema(rows.schema).parquet(staged))
        except Exception:
            log.error("replacement failed; the rows to keep are in %s", staged)
            raise
        path = spark._jvm.org.apache.hadoop.fs.Path(staged)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return counts["_rows"], counts["_erased"]


def erase_customers(
    spark: SparkSession, lake: Lake, csv_dir: str, collection: str, ids: DataFrame, key: str = "customerid", spec: TableSpec = CUSTOMERS
) -> DataFrame:
    """Erase all rows whose ``key`` equals one of ``ids`` (one column) from the six stored layers, raw first.

    Ids compare exactly; rows without one stay. The collection is a JSON Lines folder. Returns per layer the rows before,
    those erased and those left.
    """
    given = _given_ids(ids)
    raw = lake.table(jobs.RAW, spec.name)
    found = {
        "raw": _erase_from_whole(spark.table(raw), spec.column(key).source_name, given, lambda kept: replace_rows(kept, raw))
    }
    for layer, name in ((jobs.LANDING, spec.name), (jobs.CURATED, spec.name), (jobs.FEATURES, FEATURE_TABLE_NAME)):
        found[layer] = _erase_from_partitions(spark, lake.table(layer, name), key, given)

    # Export and collection are handled as text, so that what stays is written back exactly.
    text = T.StructType([T.StructField(n, T.StringType()) for n in spec.feature_names])
    exported = read_csv_export(spark, csv_dir, text)
    files = max(len(exported.inputFiles()), 1)
    found["csv"] = _erase_from_whole(exported, key, given, lambda kept: export_csv(kept, csv_dir, files, stored=True))
    documents = spark.read.text(collection).select("value", F.get_json_object("value", f"$.{key}").alias(key))
    found["collection"] = _erase_from_whole(
        documents, key, given, lambda kept: kept.select("value").write.mode("overwrite").text(collection)
    )
    return spark.createDataFrame(
        [(layer, rows, erased, rows - erased) for layer, (rows, erased) in found.items()],
        "layer string, rows_before bigint, rows_erased bigint, rows_after bigint",
    )
