"""Interrupted and repeated loads, and corrections that reach a stream late. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import tempfile

import pytest

from ledgerloom import jobs
from ledgerloom.plans import store
from ledgerloom.plans.context import Feeds
from ledgerloom.plans.quality import SchemaMismatch
from ledgerloom.sources.schemas import CARD_TXN
from ledgerloom.streaming.ingest import read_alerts, start_city_hop_alerts
from ledgerloom.streaming.landing import land_lines

CARD = "4539148803436467"


def line(txn_id, ts, ingest_day, terminal="A", amount="10.00", card=CARD):
    return (txn_id, ts, dt.datetime(2026, 10, ingest_day, 3), f"transactions_{ingest_day:02}102026.txt", card, terminal,
            "PAYMENT", "SUCCESS", amount, "RUB", None)


def lines(spark, *rows):
    return spark.createDataFrame(rows, CARD_TXN)


def test_merge_after_a_stop_in_the_middle_of_the_swap(spark):
    path = os.path.join(tempfile.mkdtemp(), "fact")
    first = [line(k, dt.datetime(2026, 10, 5, k), 6) for k in (1, 2)]
    store.merge_lines(spark, lines(spark, *first), path)
    # The state that a stop leaves: all rows staged, the table's own partition gone.
    store.read_store(spark, path).write.parquet(f"{path}_staging")
    empty = store.read_store(spark, path).limit(0)
    empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("txn_date").parquet(path)
    store.merge_lines(spark, lines(spark, line(3, dt.datetime(2026, 10, 5, 3), 7)), path)
    assert sorted(r.txn_id for r in store.read_fact(spark, path).collect()) == [1, 2, 3]


@pytest.mark.parametrize("change", [{"amount": "n/a"}, {"ts": dt.datetime(2026, 10, 9, 12)}, {"card": "4111111111111111"}])
def test_correction_withdraws_an_alert(spark, change):
    root = tempfile.mkdtemp()
    landing, work = f"{root}/landing", f"{root}/work"
    terminals = spark.createDataFrame(
        [(t, "POS", c, dt.date(2026, 9, 1), None) for t, c in (("A", "Omsk"), ("B", "Perm"))],
        "terminal_id string, terminal_type string, city string, valid_from date, valid_to date")

    def stream(*rows, checkpoint="state"):
        land_lines(lines(spark, *rows), landing)
        start_city_hop_alerts(spark, landing, terminals, work, f"{root}/{checkpoint}").awaitTermination()
        return [r.txn_id for r in read_alerts(spark, work).collect()]

    hop = {"ts": dt.datetime(2026, 10, 5, 12, 30)}
    assert stream(line(1, dt.datetime(2026, 10, 5, 12), 6), line(2, ingest_day=6, terminal="B", **hop)) == [2]
    assert stream(line(2, ingest_day=7, terminal="B", **(hop | change))) == []
    assert spark.read.parquet(f"{work}/alert_log").count() == 1


def test_drifted_feed_leaves_the_table_alone(spark):
    folder = tempfile.mkdtemp()
    rows = lines(spark, line(1, dt.datetime(2026, 10, 5, 1), 6))
    rows.write.parquet(f"{folder}/card_txn.parquet")
    assert jobs.txn_incremental_load(spark, folder).count() == 1
    rows.drop("amount").write.mode("overwrite").parquet(f"{folder}/card_txn.parquet")
    for job in (jobs.txn_fact_load, jobs.txn_incremental_load, jobs.txn_landing_ingest):
        with pytest.raises(SchemaMismatch):
            job(spark, folder)
    assert store.read_fact(spark, jobs._out(spark, folder, "txn_fact_incremental")).count() == 1


def _feed_of_one_line(spark):
    folder = tempfile.mkdtemp()
    lines(spark, line(1, dt.datetime(2026, 10, 5, 1), 6)).write.parquet(f"{folder}/card_txn.parquet")
    return folder


def test_a_stream_leaves_the_landing_zone_of_other_jobs_alone(spark):
    folder = _feed_of_one_line(spark)
    landed = jobs.txn_landing_ingest(spark, folder)
    assert [r.n_txn for r in jobs.txn_stream_hourly_counts(spark, folder).collect()] == [1]
    assert [r.txn_id for r in landed.collect()] == [1]


def test_a_full_load_leaves_the_fact_that_others_read(spark):
    folder = _feed_of_one_line(spark)
    fact = Feeds(spark, folder).fact
    assert jobs.txn_fact_load(spark, folder).count() == 1
    assert [r.txn_id for r in fact.collect()] == [1]


def test_late_lines_add_to_the_stored_transactions_of_alerts(spark):
    root = tempfile.mkdtemp()
    landing, work = f"{root}/landing", f"{root}/work"
    terminals = spark.createDataFrame(
        [(t, "POS", c, dt.date(2026, 9, 1), None) for t, c in (("A", "Omsk"), ("B", "Perm"))],
        "terminal_id string, terminal_type string, city string, valid_from date, valid_to date")
    other = "4111111111111111"

    def stream(*rows):
        before = {p: p.read_bytes() for p in pathlib.Path(work).glob("**/*.parquet") if not p.is_relative_to(f"{work}/alerts")}
        land_lines(lines(spark, *rows), landing)
        start_city_hop_alerts(spark, landing, terminals, work, f"{root}/state").awaitTermination()
        assert all(p.read_bytes() == content for p, content in before.items())
        return sorted((r.txn_id, r.prev_txn_id) for r in read_alerts(spark, work).collect())

    noon, later = dt.datetime(2026, 10, 5, 12), dt.datetime(2026, 10, 5, 12, 40)
    assert stream(line(1, noon, 8), line(2, later, 8, terminal="B")) == [(2, 1)]
    # An older version that arrives after the newer one changes nothing, also on another card.
    assert stream(line(1, noon, 7, card=other), line(3, later, 7, terminal="B", card=other)) == [(2, 1)]
    # A correction moves the first use to the other card, where it reveals a hop.
    assert stream(line(1, noon, 9, card=other)) == [(3, 1)]
    # Another use of the first card does not bring the moved one back.
    assert stream(line(4, dt.datetime(2026, 10, 5, 20), 10)) == [(3, 1)]
