"""The stored transaction fact: full loads, idempotent merges and incremental runs.

Layout: Parquet partitioned by ``txn_date``. Besides the valid rows the table
keeps *tombstones* (``is_valid`` false) for transactions whose latest line is
invalid, so a merge can tell "never seen" from "seen and removed", and the
result never depends on the order in which lines arrive. ``read_fact`` hides
tombstones.

A merge rewrites only the date partitions it touches: the dates of the
incoming versions and the dates where those transactions currently live. The
new partitions are staged beside the table and then swapped in. A job that died
during the swap leaves its staged rows behind, and the next merge first
finishes that swap, so no row is lost.
"""

from __future__ import annotations

import hashlib
import uuid
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.timestamps import ntz
from ledgerloom.session import checkpoint_dir
from ledgerloom.plans.transactions import FACT_COLUMNS, clean_lines, versions_in_force

STORE_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()), T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("card_no", T.StringType()), T.StructField("terminal_id", T.StringType()),
    T.StructField("oper_type", T.StringType()), T.StructField("oper_result", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("currency", T.StringType()),
    T.StructField("mcc", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("ingest_ts", T.TimestampNTZType()), T.StructField("is_valid", T.BooleanType()),
    T.StructField("txn_date", T.DateType()),
])

MARK_SCHEMA = "mark timestamp_ntz"
VERSION_SCHEMA = "version string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}_staging"


def _swap_in(spark: SparkSession, path: str, partition: str | None) -> None:
    staged = spark.read.parquet(_staging(path))
    if partition is None:
        staged.write.mode("overwrite").parquet(path)
    else:
        (_partition_files(staged, partition)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))


def finish_swap(spark: SparkSession, path: str, partition: str | None = None) -> None:
    """Repeat the swap of rows that a stopped run had staged in full; call it before reading ``path``."""
    if path_exists(spark, f"{_staging(path)}/_SUCCESS"):
        _swap_in(spark, path, partition)


def replace_rows(spark: SparkSession, rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Replace the table, or those of its partitions that ``rows`` has, with ``rows``.

    ``rows`` may be computed from the table itself. One writer at a time.
    """
    rows.write.mode("overwrite").parquet(_staging(path))
    _swap_in(spark, path, partition)
    remove_own_folder(spark, _staging(path))


def _store_rows(versions: DataFrame) -> DataFrame:
    return versions.select(*[F.col(f.name).cast(f.dataType) for f in STORE_SCHEMA.fields])


def by_partition(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    The ``rebalance`` hint lets adaptive execution write about one file per
    partition value, splitting a skewed value into several files and merging
    small ones, instead of one file per (task, value).
    """
    return df.hint("rebalance", *cols)


def _partition_files(df: DataFrame, partition: str) -> DataFrame:
    """Rows clustered by the partition column and sorted by ``txn_id`` inside each file.

    Sorted files give tight per-row-group ``txn_id`` statistics, so a merge's
    id-range filter skips most of the table.
    """
    return by_partition(df, partition).sortWithinPartitions(partition, "txn_id")


def write_fact(lines: DataFrame, path: str) -> None:
    """Full load: the fact built from all ``lines`` replaces the whole table."""
    versions = versions_in_force(clean_lines(lines))
    (_partition_files(_store_rows(versions), "txn_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("txn_date").parquet(path))


def _file_states(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """For each file its folder's name, and its own name, size and modification time."""
    fs, jpath = _fs(spark, path)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().getParent().getName(),
                      f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"))
    return sorted(found)


def _feed_version(spark: SparkSession, feed_path: str) -> str:
    """A digest of the names, sizes and modification times of the feed's files."""
    return hashlib.sha256("\n".join(sorted(state for _, state in _file_states(spark, feed_path))).encode()).hexdigest()


def partition_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """The same digest for each partition folder of a table, by the folder's name."""
    return {name: hashlib.sha256("\n".join(state for _, state in files).encode()).hexdigest()
            for name, files in groupby(_file_states(spark, path), key=itemgetter(0))}


def load_fact(spark: SparkSession, lines: DataFrame, feed_path: str, path: str) -> None:
    """Full load from the feed at ``feed_path``, remembering which state of its files was loaded."""
    version = _feed_version(spark, feed_path)
    write_fact(lines, path)
    (spark.createDataFrame([(version,)], VERSION_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{path}_version"))


def refresh_fact(spark: SparkSession, lines: DataFrame, feed_path: str, path: str) -> None:
    """Full load, unless the stored fact is whole and the feed's files are still those it was loaded from."""
    if path_exists(spark, f"{path}/_SUCCESS") and path_exists(spark, f"{path}_version/_SUCCESS"):
        loaded = spark.read.schema(VERSION_SCHEMA).parquet(f"{path}_version").first()
        if loaded is not None and loaded.version == _feed_version(spark, feed_path):
            return
    load_fact(spark, lines, feed_path, path)


def new_load(spark: SparkSession, feed_path: str, folder: str) -> str:
    """A place of its own in ``folder`` for a full load of the feed as it is now.

    Loads do not replace each other, as other jobs may still read the older ones.
    """
    return f"{folder}/{_feed_version(spark, feed_path)[:32]}-{uuid.uuid4().hex}"


def current_load(spark: SparkSession, feed_path: str, folder: str) -> str:
    """Where the last whole load of the feed as it is now lies in ``folder``, or else a place for one."""
    path = new_load(spark, feed_path, folder)
    fs, loads = _fs(spark, f"{path.rpartition('-')[0]}-*_version/_SUCCESS")
    found = [(s.getModificationTime(), str(s.getPath().getParent())) for s in fs.globStatus(loads) or ()]
    return max(found)[1].removesuffix("_version") if found else path


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(STORE_SCHEMA).parquet(path)
            .filter(F.col("txn_id").isNotNull()))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table as stored: valid transactions only, in the fact's column order."""
    return read_store(spark, path).filter("is_valid").select(*FACT_COLUMNS)


def merge_lines(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Merge raw lines into the stored fact; idempotent and independent of arrival order."""
    incoming = versions_in_force(clean_lines(lines))
    finish_swap(spark, path, "txn_date")
    if not path_exists(spark, path):
        (_partition_files(_store_rows(incoming), "txn_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("txn_date").parquet(path))
        return
    current = read_store(spark, path)
    # Reused three times below: materialize once in the shared checkpoint folder.
    checkpoint_dir(spark)
    incoming = incoming.checkpoint(eager=True)
    # Where do the incoming transactions live now? Only ids inside the batch's
    # id range can match; the range filter reaches the Parquet row groups.
    lo, hi = incoming.agg(F.min("txn_id"), F.max("txn_id")).first()
    living = (current.filter(F.col("txn_id").between(lo, hi)).select("txn_id", "txn_date")
              .join(incoming.select("txn_id"), "txn_id", "left_semi"))
    # The touched dates: at most one per calendar day, a small list for the driver.
    dates = [r[0] for r in incoming.select("txn_date").union(living.select("txn_date"))
             .distinct().collect()]
    in_dates = F.col("txn_date").isin([d for d in dates if d is not None])
    if None in dates:
        in_dates = in_dates | F.col("txn_date").isNull()
    touched = current.filter(in_dates)
    merged = _store_rows(versions_in_force(touched.unionByName(_store_rows(incoming))))
    # A touched date left without rows still has to be rewritten (emptied): a
    # placeholder row with a null txn_id keeps the partition, readers skip it.
    empty = (spark.createDataFrame([(d,) for d in dates], "txn_date date")
             .join(merged.select("txn_date").distinct(), "txn_date", "left_anti"))
    placeholders = empty.select(*[
        F.col("txn_date") if f.name == "txn_date"
        else F.lit(False).alias("is_valid") if f.name == "is_valid"
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in STORE_SCHEMA.fields])
    replace_rows(spark, merged.unionByName(placeholders), path, "txn_date")


def read_mark(spark: SparkSession, state_path: str):
    """The high-water mark (greatest ``ingest_ts`` merged) of the last successful run, or None."""
    if not path_exists(spark, state_path):
        return None
    row = spark.read.schema(MARK_SCHEMA).parquet(state_path).agg(F.max("mark")).first()
    return row[0]


def write_mark(spark: SparkSession, state_path: str, mark) -> None:
    spark.createDataFrame([(mark,)], MARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(state_path)


def incremental_load(spark: SparkSession, lines: DataFrame, fact_path: str, state_path: str):
    """One incremental run: merge lines above the stored mark, then store the new mark.

    The run is bounded by the greatest ``ingest_ts`` it saw, so lines landing
    while it runs are left for the next run. A run that stops before storing
    its mark is redone whole by the next one; the merge is idempotent.
    Returns the mark after the run.
    """
    finish_swap(spark, fact_path, "txn_date")
    mark = read_mark(spark, state_path)
    new = lines if mark is None else lines.filter(F.col("ingest_ts") > ntz(mark))
    top = new.agg(F.max("ingest_ts")).first()[0]
    if top is None:
        return mark
    merge_lines(spark, new.filter(F.col("ingest_ts") <= ntz(top)), fact_path)
    write_mark(spark, state_path, top)
    return top
