"""Structured Streaming jobs over the landing zone of transaction files.

All three jobs read the landing zone (``ledgerloom.streaming.landing``) as a
file stream with a declared schema; the file source hands out new files in
arrival order, ``max_files`` at a time. Progress lives in the checkpoint
folder: a stopped job restarts where it left off, and a micro-batch that
died half-way is replayed. Every sink below is therefore idempotent per
batch (a replay rewrites the same partitions with the same rows).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.timestamps import hour_start
from ledgerloom.plans import store
from ledgerloom.plans import transactions as txn
from ledgerloom.plans.enrich import terminal_on_date
from ledgerloom.plans.fraud import city_hop
from ledgerloom.sources.schemas import CARD_TXN
from ledgerloom.streaming.landing import LANDING_SCHEMA

LATE_DAYS = 25


def read_landing_stream(spark: SparkSession, landing_path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Rows without an id only hold the place of files that were landed again.
    return reader.parquet(landing_path).filter("txn_id IS NOT NULL")


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- fact ingestion -----------------------------------------------------------------

def start_fact_ingest(spark: SparkSession, landing_path: str, fact_path: str, quarantine_path: str,
                      checkpoint: str, max_files: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of lines into the fact by ``txn_id``; rejected lines go to quarantine."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*CARD_TXN.fieldNames())
        store.merge_lines(batch.sparkSession, lines, fact_path)
        (txn.quarantine(lines).write.mode("overwrite")
         .parquet(f"{quarantine_path}/batch_id={batch_id}"))

    return _start(read_landing_stream(spark, landing_path, max_files), merge_batch, checkpoint,
                  available_now)


# --- hourly counts ------------------------------------------------------------------

def start_hourly_counts(spark: SparkSession, landing_path: str, counts_path: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Distinct transactions per hour of transaction time, whatever order files arrive in.

    Each batch stores the ``(txn_id, hour)`` pairs that no other batch has, in
    its own ``batch_id`` partition of ``<counts>/pairs``, and their number per
    hour in ``<counts>/delta``; a replay overwrites both. The hour's running
    total is the sum over batches. Lines come up to 25 days late, so an hour is
    complete once all files landed for load days up to then have been read; its
    total is then appended once to ``<counts>/final``. ``close_open_hours`` does
    that for the others when no more files will come.
    """
    lines = read_landing_stream(spark, landing_path, max_files)
    pairs_path, files_path = f"{counts_path}/pairs", f"{counts_path}/files"

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        pairs = (batch.filter(F.col("txn_ts").isNotNull())
                 .select("txn_id", hour_start("txn_ts").alias("hour_start")).distinct()
                 .withColumn("day", F.to_date("hour_start")))
        if store.path_exists(session, pairs_path):
            # At most one entry per calendar day; only these days of earlier batches are read.
            days = [r.day for r in pairs.select("day").distinct().collect()]
            known = (session.read.schema("txn_id bigint, hour_start timestamp_ntz, batch_id bigint, day date")
                     .parquet(pairs_path).filter((F.col("batch_id") != batch_id) & F.col("day").isin(days)))
            pairs = pairs.join(known, ["txn_id", "hour_start"], "left_anti")
        pairs.write.mode("overwrite").partitionBy("day").parquet(f"{pairs_path}/batch_id={batch_id}")
        (session.read.schema("txn_id bigint, hour_start timestamp_ntz, day date").parquet(f"{pairs_path}/batch_id={batch_id}")
         .groupBy("hour_start").agg(F.count(F.lit(1)).alias("n_txn"))
         .write.mode("overwrite").parquet(f"{counts_path}/delta/batch_id={batch_id}"))
        batch.select("load_date", "source_file").distinct().write.mode("overwrite").parquet(f"{files_path}/batch_id={batch_id}")
        read = session.read.schema("load_date date, source_file string").parquet(files_path)
        landed = (session.read.schema(LANDING_SCHEMA).parquet(landing_path).filter("txn_id IS NOT NULL")
                  .select("load_date", "source_file").distinct())
        # All load days before the first file that is still to come have been read in full.
        reached = (landed.join(read, ["load_date", "source_file"], "left_anti").agg(F.min("load_date")).first()[0]
                   or read.agg(F.max("load_date")).first()[0])
        if reached is not None:
            complete = F.col("hour_start") < F.lit(reached - timedelta(days=LATE_DAYS)).cast("timestamp_ntz")
            _close_hours(session, counts_path, complete, batch_id)

    return _start(lines, write_counts, checkpoint, available_now)


# The partition of the hours closed at the end; batches have numbers from 0.
_AT_THE_END = -1


def _close_hours(spark: SparkSession, counts_path: str, complete: Column, batch_id: int) -> None:
    """Write the hours that are complete and that no other batch has closed."""
    final_path = f"{counts_path}/final"
    closed = read_hourly_counts(spark, counts_path).filter(complete)
    if store.path_exists(spark, final_path):
        done = (spark.read.schema("hour_start timestamp_ntz, n_txn bigint, batch_id bigint")
                .parquet(final_path).filter(F.col("batch_id") != batch_id).select("hour_start"))
        closed = closed.join(done, "hour_start", "left_anti")
    closed.write.mode("overwrite").parquet(f"{final_path}/batch_id={batch_id}")


def close_open_hours(spark: SparkSession, counts_path: str) -> None:
    """Close every hour still open. Call it when the last file has been streamed and no more will come."""
    _close_hours(spark, counts_path, F.lit(True), _AT_THE_END)


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Running totals per hour: the sum of every batch's increments."""
    return (spark.read.schema("hour_start timestamp_ntz, n_txn bigint, batch_id bigint")
            .parquet(f"{counts_path}/delta")
            .groupBy("hour_start").agg(F.sum("n_txn").cast("bigint").alias("n_txn")))


def read_final_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Hours that can no longer change, each written once."""
    return (spark.read.schema("hour_start timestamp_ntz, n_txn bigint, batch_id bigint")
            .parquet(f"{counts_path}/final").select("hour_start", "n_txn"))


# --- city-hop alerts ----------------------------------------------------------------

PLACED_SCHEMA = ("txn_id bigint, ingest_ts timestamp_ntz, card_no string, txn_ts timestamp_ntz, terminal_id string, "
                 "is_valid boolean, batch_id bigint, txn_date date")


def _placed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLACED_SCHEMA).parquet(path)


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one batch by day, sorted so that readers can skip ranges of ids; a replay replaces them."""
    (store.by_partition(rows, "txn_date").sortWithinPartitions("txn_date", "txn_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("txn_date").parquet(f"{path}/batch_id={batch_id}"))


def _place(rows: str) -> Column:
    return F.struct(F.col(f"{rows}.card_no"), F.col(f"{rows}.txn_date"))


def _left_places(new: DataFrame, known: DataFrame) -> DataFrame:
    """A void version for each place (card and day) where a transaction no longer stands.

    Of two versions in different places, the later one voids the earlier one,
    whichever of them arrives first.
    """
    pairs = (new.alias("new").join(known.alias("known"), F.col("new.txn_id") == F.col("known.txn_id"))
             .filter(~_place("new").eqNullSafe(_place("known"))))
    newer = F.col("new.ingest_ts") > F.col("known.ingest_ts")
    left = F.when(newer, _place("known")).otherwise(_place("new"))
    return pairs.select(
        F.col("new.txn_id").alias("txn_id"), F.greatest("new.ingest_ts", "known.ingest_ts").alias("ingest_ts"),
        left["card_no"].alias("card_no"), F.lit(None).cast("timestamp_ntz").alias("txn_ts"),
        F.lit(None).cast("string").alias("terminal_id"), F.lit(False).alias("is_valid"), left["txn_date"].alias("txn_date"))


def _alerts_for(placed: DataFrame, terminal_versions: DataFrame, touched: DataFrame) -> DataFrame:
    """City-hop alerts of the touched (card, day) pairs and the day after each.

    A hop looks back one hour, so an alert on day ``d`` depends only on rows
    of days ``d - 1`` and ``d``; the rows read are those of the touched cards
    on the touched days and their neighbours.
    """
    targets = (touched.select("card_no", F.explode(F.array(
        F.col("txn_date"), F.date_add("txn_date", 1))).alias("txn_date")).distinct())
    needed = (targets.select("card_no", F.explode(F.array(
        F.col("txn_date"), F.date_sub("txn_date", 1))).alias("txn_date")).distinct())
    version = F.struct("txn_ts", "terminal_id", "is_valid")
    rows = (placed.join(needed, ["card_no", "txn_date"], "left_semi")
            .groupBy("txn_id", "card_no", "txn_date").agg(F.max_by(version, "ingest_ts").alias("v"))
            .select("txn_id", "card_no", "txn_date", "v.*").filter("is_valid"))
    alerts = city_hop(terminal_on_date(rows, terminal_versions))
    return (alerts.withColumn("txn_date", F.to_date("txn_ts"))
            .join(targets, ["card_no", "txn_date"], "left_semi"))


def start_city_hop_alerts(spark: SparkSession, landing_path: str, terminal_versions: DataFrame,
                          work_dir: str, checkpoint: str, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Alerts for cards used in another city within an hour, including ones a late line reveals.

    Each batch adds the cleaned versions of its transactions to ``<work>/versions``,
    which never rewrites what earlier batches have added. A correction can move a
    transaction to another card or day; ``<work>/left`` then voids it in its old
    place. The cards and days of these rows are those whose alerts may change. They
    are recomputed and swapped into the alert table (partitioned by day). Alerts that
    no other batch has logged go to the alert log. All of these have one partition
    per batch; a replay writes the same rows again.
    """
    versions_path, left_path, alerts_path, log_path = (
        f"{work_dir}/{name}" for name in ("versions", "left", "alerts", "alert_log"))

    def add_versions(session: SparkSession, lines: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch; returns the cards and days that it touches."""
        columns = ("ingest_ts", "card_no", "txn_ts", "terminal_id", "is_valid", "txn_date")
        latest = (txn.clean_lines(lines).groupBy("txn_id").agg(F.max_by(F.struct(*columns), "ingest_ts").alias("v"))
                  .select("txn_id", "v.*"))
        _write_batch(latest, versions_path, batch_id)
        own = F.col("batch_id") == batch_id
        new = _placed(session, versions_path).filter(own)
        low, high = new.agg(F.min("txn_id"), F.max("txn_id")).first()
        known = _placed(session, versions_path).filter(~own & F.col("txn_id").between(low, high))
        _write_batch(_left_places(new, known), left_path, batch_id)
        return (new.unionByName(_placed(session, left_path).filter(own))
                .filter("card_no IS NOT NULL AND txn_date IS NOT NULL").select("card_no", "txn_date").distinct())

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        touched = add_versions(session, batch.select(*CARD_TXN.fieldNames()), batch_id).checkpoint(eager=True)
        store.finish_swap(session, alerts_path, "txn_date")
        # A hop can end on the day after; at most one entry per calendar day.
        dates = {r.txn_date for r in touched.select("txn_date").distinct().collect()}
        days = sorted(dates | {d + timedelta(days=1) for d in dates})
        near = sorted({d - timedelta(days=1) for d in days} | set(days))
        placed = (_placed(session, versions_path).unionByName(_placed(session, left_path))
                  .filter(F.col("txn_date").isin(near)))
        fresh = _alerts_for(placed, terminal_versions, touched).checkpoint(eager=True)
        new = fresh
        if store.path_exists(session, log_path):
            logged = session.read.parquet(log_path).filter(F.col("batch_id") != batch_id)
            new = fresh.join(logged.select("txn_id"), "txn_id", "left_anti")
        new.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
        table = fresh
        if store.path_exists(session, alerts_path):
            keys = touched.union(touched.select("card_no", F.date_add("txn_date", 1))).distinct()
            old = (session.read.parquet(alerts_path)
                   .filter(F.col("txn_date").isin(days) & F.col("txn_id").isNotNull()))
            table = old.join(keys, ["card_no", "txn_date"], "left_anti").unionByName(fresh)
        # A touched day left without alerts must still be rewritten: a placeholder
        # row (null txn_id) keeps its partition; readers skip it.
        empty = (session.createDataFrame([(d,) for d in days], "txn_date date")
                 .join(table.select("txn_date").distinct(), "txn_date", "left_anti"))
        placeholders = empty.select(*[F.col("txn_date") if c == "txn_date" else
                                      F.lit(None).cast(t).alias(c) for c, t in table.dtypes])
        store.replace_rows(session, table.unionByName(placeholders), alerts_path, "txn_date")

    from ledgerloom.session import checkpoint_dir
    checkpoint_dir(spark)
    return _start(read_landing_stream(spark, landing_path, max_files), handle, checkpoint,
                  available_now)


def read_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{work_dir}/alerts").filter(F.col("txn_id").isNotNull())
            .select("txn_id", "txn_ts", "card_no", "city", "prev_txn_id", "prev_city"))

