"""Small cases, made up for the test, of rules that the test feeds do not reach."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import payload
from ledgerloom.operators.lookup import skewed_lookup
from ledgerloom.plans.monitoring import common_purchase_points
from ledgerloom.plans.orders import export_csv, read_csv
from ledgerloom.sources.files import REPORT_SCHEMA, export_report_csv, read_report_csv
from ledgerloom.streaming.ingest import close_open_hours, read_final_hourly_counts, read_hourly_counts, start_hourly_counts
from ledgerloom.streaming.landing import land_lines, read_landing

from conftest import data_dir


def test_csv_keeps_every_text(spark, scratch_dir):
    texts = [" edge ", "\ttab\t", "", None, 'a "quoted", text', "two\nlines", "\\N"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    path = os.path.join(scratch_dir, "texts_csv")
    export_csv(rows, path)
    assert sorted(map(tuple, read_csv(spark, path, rows.schema).collect())) == list(enumerate(texts))


@pytest.mark.parametrize("text", ['{"mcc":"5411"} xyz', "{'mcc':'5411'}", '{"mcc":NaN}', '{"mcc":"54', '{"mcc":"5411"},{}', "[]"])
def test_malformed_payload_has_no_fields(spark, text):
    row = spark.createDataFrame([(text,)], "p string").select(
        payload.is_object(payload.parse("p")).alias("valid"), payload.mcc("p").alias("mcc")).first()
    assert (row.valid, row.mcc) == (False, None)


def test_payload_code(spark):
    rows = spark.createDataFrame([('{"mcc":"5411","x":[1]}',), ('{"mcc":5411}',)], "p string")
    assert [r.m for r in rows.select(payload.mcc("p").alias("m")).collect()] == ["5411", "5411"]


def test_report_date_without_rows_vanishes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report_csv")
    day = datetime.date(2026, 11, 1)
    rows = [(k, "x", datetime.datetime(2026, 11, k), "1", 1, "n", day.replace(day=k)) for k in (1, 2)]
    export_report_csv(spark.createDataFrame(rows, REPORT_SCHEMA), path)
    export_report_csv(spark.createDataFrame(rows[1:], REPORT_SCHEMA), path)
    assert [r.txn_id for r in read_report_csv(spark, path).collect()] == [2]


def test_hourly_counts_do_not_depend_on_file_order(spark, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "card_txn.parquet"))
    late = raw.filter("ingest_ts >= '2026-12-01'")
    landing, counts, state = (os.path.join(scratch_dir, f"order_{n}") for n in ("landing", "counts", "state"))
    for part in (late, raw.subtract(late)):
        land_lines(part, landing)
        start_hourly_counts(spark, landing, counts, state).awaitTermination()
    expected = raw.filter("txn_ts IS NOT NULL").selectExpr("txn_id", "date_trunc('HOUR', txn_ts) h").distinct().count()
    assert read_hourly_counts(spark, counts).selectExpr("sum(n_txn) n").first().n == expected


def test_lookup_with_a_hot_key(spark):
    rows = spark.createDataFrame([("hot",)] * 3000 + [("cold",), ("none",), (None,)], "k string")
    table = spark.createDataFrame([("hot", 3000, 1), ("cold", 1, 2)], "k string, n long, v int")
    counts = {(r.k, r.v): r["count"] for r in skewed_lookup(rows, table, ["k"]).groupBy("k", "v").count().collect()}
    assert counts == {("hot", 1): 3000, ("cold", 2): 1, ("none", None): 1, (None, None): 1}


def test_file_landed_again_on_a_later_day(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landed_again")
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "card_txn.parquet"))
    land_lines(raw, path)
    name, count = raw.groupBy("source_file").count().orderBy("source_file").first()
    land_lines(raw.filter(F.col("source_file") == name).withColumn("ingest_ts", F.expr("ingest_ts + INTERVAL 1 DAY")), path)
    landed = read_landing(spark, path)
    assert landed.filter(F.col("source_file") == name).count() == count
    assert landed.count() == raw.count()


def test_first_misuse_does_not_expose_its_own_terminal(spark):
    def at(day):
        return datetime.datetime(2026, 11, day)
    uses = [(card, terminal, at(day)) for card in ("1", "2") for terminal, day in (("before", 5), ("misuse", 9), ("after", 10))]
    fact = spark.createDataFrame(uses, "card_no string, terminal_id string, txn_ts timestamp_ntz")
    found = common_purchase_points(fact, fact.filter("terminal_id = 'misuse'").select("card_no", "txn_ts")).collect()
    assert [tuple(r) for r in found] == [("before", 2, 2, 1.0)]


def test_all_hours_close_at_the_end_only(spark, scratch_dir):
    landing, counts, state = (os.path.join(scratch_dir, f"close_{n}") for n in ("landing", "counts", "state"))
    land_lines(spark.read.parquet(os.path.join(data_dir("sf0.001"), "card_txn.parquet")), landing)
    start_hourly_counts(spark, landing, counts, state).awaitTermination()
    hours, before = read_hourly_counts(spark, counts), read_final_hourly_counts(spark, counts).count()
    assert 0 < before < hours.count()
    close_open_hours(spark, counts)
    close_open_hours(spark, counts)
    assert sorted(read_final_hourly_counts(spark, counts).collect()) == sorted(hours.collect())
