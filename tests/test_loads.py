"""Loads that write tables: idempotent merges, incremental runs, restarts and streaming."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerloom.plans import store
from ledgerloom.plans.transactions import build_fact
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.ingest import (read_final_hourly_counts, read_hourly_counts,
                                         start_fact_ingest, start_hourly_counts)
from ledgerloom.streaming.landing import land_lines


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def test_merge_is_order_independent_and_idempotent(spark):
    raw = read_table(spark, data_dir(), "card_txn")
    expected = _rows(build_fact(raw))
    path = os.path.join(_fresh("merge-"), "fact")
    # Newest files first: later versions arrive before the ones they supersede.
    late_first = raw.filter(F.col("ingest_ts") >= "2026-11-15")
    early = raw.filter(F.col("ingest_ts") < "2026-11-15")
    store.merge_lines(spark, late_first, path)
    store.merge_lines(spark, early, path)
    store.merge_lines(spark, early, path)
    assert _rows(store.read_fact(spark, path)) == expected


def test_merge_empties_a_day_whose_only_transaction_moves(spark):
    # A made-up transaction corrected from one day to another.
    schema = read_table(spark, data_dir(), "card_txn").schema
    import datetime as dt
    line = dict(txn_id=1, txn_ts=dt.datetime(2026, 10, 5, 10), ingest_ts=dt.datetime(2026, 10, 6, 3),
                source_file="f1", card_no="4539148803436467", terminal_id="T1", oper_type="PAYMENT",
                oper_result="SUCCESS", amount="10.00", currency="RUB", payload=None)
    moved = dict(line, txn_ts=dt.datetime(2026, 10, 7, 10), ingest_ts=dt.datetime(2026, 10, 8, 3))
    path = os.path.join(_fresh("move-"), "fact")
    store.merge_lines(spark, spark.createDataFrame([line], schema), path)
    store.merge_lines(spark, spark.createDataFrame([moved], schema), path)
    got = store.read_fact(spark, path).select("txn_id", "txn_date").collect()
    assert [(r.txn_id, r.txn_date) for r in got] == [(1, dt.date(2026, 10, 7))]


def test_stored_fact_follows_its_feed(spark):
    raw = read_table(spark, data_dir(), "card_txn")
    root = _fresh("refresh-")
    feed, path = os.path.join(root, "card_txn.parquet"), os.path.join(root, "fact")

    def refresh():
        lines = spark.read.schema(raw.schema).parquet(feed)
        store.refresh_fact(spark, lines, feed, path)
        return _rows(store.read_fact(spark, path)), os.stat(os.path.join(path, "_SUCCESS")).st_mtime_ns

    early = raw.filter(F.col("ingest_ts") < "2026-10-20")
    early.write.parquet(feed)
    rows, written = refresh()
    assert rows == _rows(build_fact(early))
    assert refresh() == (rows, written)          # an unchanged feed is not loaded again
    raw.filter(F.col("ingest_ts") >= "2026-10-20").write.mode("append").parquet(feed)
    assert refresh()[0] == _rows(build_fact(raw))
    os.remove(os.path.join(path, "_SUCCESS"))    # as a load that stopped half-way leaves it
    assert refresh()[0] == _rows(build_fact(raw))


def test_incremental_runs_with_a_stop_before_the_mark(spark):
    raw = read_table(spark, data_dir(), "card_txn")
    expected = _rows(build_fact(raw))
    root = _fresh("incr-")
    fact, mark = os.path.join(root, "fact"), os.path.join(root, "mark")
    cuts = ["2026-10-20", "2026-11-10", "2026-12-05"]
    for cut in cuts:
        store.incremental_load(spark, raw.filter(F.col("ingest_ts") < cut), fact, mark)
    # A run that merged but stopped before storing its mark: the next run redoes it whole.
    store.merge_lines(spark, raw.filter(F.col("ingest_ts") < "2026-12-20"), fact)
    store.incremental_load(spark, raw, fact, mark)
    store.incremental_load(spark, raw, fact, mark)
    assert _rows(store.read_fact(spark, fact)) == expected
    assert store.read_mark(spark, mark) == raw.agg(F.max("ingest_ts")).first()[0]


def test_stream_ingest_resumes_from_checkpoint(spark):
    raw = read_table(spark, data_dir(), "card_txn")
    expected = _rows(build_fact(raw))
    root = _fresh("stream-")
    landing = os.path.join(root, "landing")
    args = dict(landing_path=landing, fact_path=os.path.join(root, "fact"),
                quarantine_path=os.path.join(root, "quarantine"),
                checkpoint=os.path.join(root, "checkpoint"), max_files=25)
    land_lines(raw.filter(F.col("ingest_ts") < "2026-11-20"), landing)
    start_fact_ingest(spark, **args).awaitTermination()
    land_lines(raw.filter(F.col("ingest_ts") >= "2026-11-20"), landing)
    start_fact_ingest(spark, **args).awaitTermination()   # restart: only the new files
    start_fact_ingest(spark, **args).awaitTermination()   # nothing new: no change
    assert _rows(store.read_fact(spark, args["fact_path"])) == expected


def test_stream_hourly_counts_after_restart(spark):
    raw = read_table(spark, data_dir(), "card_txn")
    expected = sorted(
        (r.h, r.n) for r in raw.filter(F.col("txn_ts").isNotNull())
        .groupBy(F.date_trunc("hour", "txn_ts").alias("h"))
        .agg(F.countDistinct("txn_id").alias("n")).collect())
    root = _fresh("hourly-")
    landing, counts, ckpt = (os.path.join(root, x) for x in ("landing", "counts", "ckpt"))
    land_lines(raw.filter(F.col("ingest_ts") < "2026-11-01"), landing)
    start_hourly_counts(spark, landing, counts, ckpt, max_files=10).awaitTermination()
    land_lines(raw.filter(F.col("ingest_ts") >= "2026-11-01"), landing)
    start_hourly_counts(spark, landing, counts, ckpt, max_files=10).awaitTermination()
    got = sorted((r.hour_start, r.n_txn) for r in read_hourly_counts(spark, counts).collect())
    assert got == expected
    # Hours behind the watermark were written once to the final table, with their final totals.
    final = [(r.hour_start, r.n_txn) for r in read_final_hourly_counts(spark, counts).collect()]
    assert final and len(final) == len(set(h for h, _ in final))
    assert set(final) <= set(expected)


def test_stream_city_hop_alerts_after_restart(spark):
    from ledgerloom.plans.context import Feeds
    from ledgerloom.plans.enrich import terminal_on_date
    from ledgerloom.plans.fraud import city_hop
    from ledgerloom.streaming.ingest import read_alerts, start_city_hop_alerts
    f = Feeds(spark, data_dir())
    expected = _rows(city_hop(terminal_on_date(f.fact, f.terminal_versions)))
    raw = read_table(spark, data_dir(), "card_txn")
    root = _fresh("alerts-")
    landing, work = os.path.join(root, "landing"), os.path.join(root, "work")
    ckpt = os.path.join(root, "ckpt")
    land_lines(raw.filter(F.col("ingest_ts") < "2026-11-25"), landing)
    start_city_hop_alerts(spark, landing, f.terminal_versions, work, ckpt, max_files=40).awaitTermination()
    land_lines(raw.filter(F.col("ingest_ts") >= "2026-11-25"), landing)
    start_city_hop_alerts(spark, landing, f.terminal_versions, work, ckpt, max_files=40).awaitTermination()
    assert _rows(read_alerts(spark, work)) == expected
    logged = spark.read.parquet(os.path.join(work, "alert_log")).select("txn_id")
    assert logged.count() == logged.distinct().count()  # each alert emitted once
