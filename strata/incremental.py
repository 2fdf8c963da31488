"""Incremental jobs that remember what they applied, so a rerun or a restart after a stop resumes where it ended.

Each job keeps a ledger (a Parquet dataset of applied units and the version they went into) next to its data. A
unit is recorded only after its data is written, and applying a unit twice gives the same result, so a stop between
the two steps is harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.batches import last_load_per_partition, loads_per_partition
from strata.operators.history import latest_per_key, merge_latest
from strata.session import shared_root
from strata.sources.tables import read_or_empty


def _append_ledger(units: DataFrame, path: str) -> None:
    units.write.mode("append").parquet(path)


_FILE_LEDGER = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("version", T.IntegerType())])
BUCKET = "_bucket"
_BUCKET_LEDGER = T.StructType([T.StructField(BUCKET, T.IntegerType()), T.StructField("version", T.IntegerType())])


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(buckets)).cast("int").alias(BUCKET)


def upsert_files(
    spark: SparkSession,
    records: DataFrame,
    files: DataFrame,
    key: str,
    order: list[str],
    state_root: str,
    ledger_path: str,
    buckets: int = 32,
) -> DataFrame:
    """Merge the records of the ``files`` (one ``file_name`` per row) not merged yet into the keyed state.

    ``records`` carry a ``file_name`` column. The pending files are worked out on the small file list; the records
    are read once. The state is split into ``buckets`` by a hash of the key (the same number in every run). A merge reads
    only the buckets that its records fall into, writes their next version (``<state_root>/v=<n>/_bucket=<b>``), notes
    them in ``<ledger_path>_buckets`` and then records its files in the ledger; all other buckets' files stay in use as they
    are. Returns the state: the newest recorded version of every bucket.
    """
    shared_root(spark)
    ledger = read_or_empty(spark, ledger_path, _FILE_LEDGER)
    version = (ledger.agg(F.max("version")).first()[0] or 0) + 1
    written = read_or_empty(spark, f"{ledger_path}_buckets", _BUCKET_LEDGER).where(F.col("version") < version)
    current = {r[BUCKET]: r["version"] for r in written.groupBy(BUCKET).agg(F.max("version").alias("version")).collect()}

    def stored(wanted) -> DataFrame:
        paths = [f"{state_root}/v={current[b]}/{BUCKET}={b}" for b in sorted(wanted)]
        return spark.read.schema(records.schema).parquet(*paths) if paths else spark.createDataFrame([], records.schema)

    pending = files.select("file_name").distinct().join(ledger.select("file_name"), "file_name", "left_anti").checkpoint()
    if pending.isEmpty():
        return stored(current)
    incoming = latest_per_key(records.join(pending, "file_name", "left_semi").select(*records.columns), key, order).checkpoint()
    touched = incoming.select(_bucket(key, buckets)).distinct().checkpoint()
    changed = {r[BUCKET] for r in touched.collect()}
    merged = merge_latest(stored(changed & current.keys()), incoming, key, order).select("*", _bucket(key, buckets))
    merged.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{state_root}/v={version}")
    touched.write.mode("overwrite").parquet(f"{ledger_path}_buckets/version={version}")
    _append_ledger(pending.withColumn("version", F.lit(version)), ledger_path)
    current |= dict.fromkeys(changed, version)
    return stored(current)


def apply_batches(
    spark: SparkSession,
    batches: DataFrame,
    columns: list[str],
    partition: str,
    order: list[str],
    batch_key: str,
    table_path: str,
    ledger_path: str,
    schema: T.StructType,
) -> DataFrame:
    """Apply batches not applied yet, in ``order``, each replacing the partitions it contains; return the table.

    All pending batches go in one write: per partition only the last pending batch containing it survives, which is
    what applying them one after another leaves. The write replaces only those partitions (dynamic overwrite).
    ``<ledger_path>_loads`` keeps the load each partition came from: a batch that turns up after a later one was applied
    does not replace it.
    """
    key_type = batches.schema[batch_key].dataType
    ledger_schema = T.StructType([T.StructField(batch_key, key_type), T.StructField("applied_in", T.IntegerType())])
    ledger = read_or_empty(spark, ledger_path, ledger_schema)
    run = (ledger.agg(F.max("applied_in")).first()[0] or 0) + 1
    pending = batches.join(ledger.select(batch_key).distinct(), batch_key, "left_anti")
    loads_schema = T.StructType([T.StructField(c, batches.schema[c].dataType) for c in (partition, *order)])
    loads = read_or_empty(spark, f"{ledger_path}_loads", loads_schema)
    final = last_load_per_partition(pending, partition, order, columns, loads)
    (
        final.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(partition)
        .parquet(table_path)
    )
    _append_ledger(loads_per_partition(pending, partition, order), f"{ledger_path}_loads")
    _append_ledger(pending.select(batch_key).distinct().withColumn("applied_in", F.lit(run)), ledger_path)
    return spark.read.schema(schema).parquet(table_path)
