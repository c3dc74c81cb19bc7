"""Schema checks, approximate reports, graph jobs and the nightly run."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerloom import jobs
from ledgerloom.plans.transactions import build_fact
from ledgerloom.sources.tables import read_table


def test_approx_distinct_cards(spark):
    for folder in ("sf0.01", "sf0.1"):
        src = data_dir(folder)
        fact = build_fact(read_table(spark, src, "card_txn"))
        exact = {r.txn_date: r.n for r in fact.groupBy("txn_date")
                 .agg(F.countDistinct("card_no").alias("n")).collect()}
        got = {r.txn_date: r.n_cards_est for r in jobs.approx_distinct_cards_daily(spark, src).collect()}
        assert got.keys() == exact.keys()
        for d, n in exact.items():
            if n < 100:
                assert got[d] == n
            else:
                assert abs(got[d] - n) <= 0.05 * n


def test_approx_quantiles(spark):
    src = data_dir("sf0.1")
    got = {r.category: r for r in jobs.approx_amount_quantiles(spark, src).collect()}
    from ledgerloom.plans.context import Feeds
    f = Feeds(spark, src)
    pay = (f.enriched.join(f.fx.select("txn_id", "amount_rub"), "txn_id")
           .filter((F.col("oper_type") == "PAYMENT") & (F.col("oper_result") == "SUCCESS")
                   & F.col("amount_rub").isNotNull())
           .select(F.coalesce("category", F.lit("unknown")).alias("category"),
                   F.col("amount_rub").cast("double").alias("v")))
    values = {}
    for r in pay.collect():
        values.setdefault(r.category, []).append(r.v)
    assert got.keys() == values.keys()
    for cat, vs in values.items():
        vs.sort()
        assert got[cat].n_rows == len(vs)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            k = next(i for i in range(len(vs)) if (i + 1) >= q * len(vs))
            assert abs(getattr(got[cat], field) - vs[k]) <= 0.05 * abs(vs[k])


def test_reissue_chains_brute_force(spark):
    src = data_dir("sf0.1")
    from ledgerloom.plans.cards import card_records
    rec = {r.card_no: r for r in card_records(read_table(spark, src, "cards")).collect()}
    succ = {}
    for r in rec.values():
        if r.reissue_of is not None:
            best = succ.get(r.reissue_of)
            if best is None or (r.issued_ts, r.card_no) > (best.issued_ts, best.card_no):
                succ[r.reissue_of] = r

    def back(c):
        seen, steps = {c}, 0
        while rec[c].reissue_of in rec:
            c = rec[c].reissue_of
            if c in seen:
                return None, None
            seen.add(c)
            steps += 1
        return c, steps

    def forward(c):
        seen = {c}
        while c in succ:
            c = succ[c].card_no
            if c in seen:
                return None
            seen.add(c)
        return c
    got = {r.card_no: (r.root_card_no, r.chain_position, r.latest_card_no)
           for r in jobs.card_reissue_chains(spark, src).collect()}
    assert got.keys() == rec.keys()
    for c in rec:
        root, pos = back(c)
        cycle = _on_cycle(c, rec)
        expected = (None, None, None) if cycle else (root, pos, forward(c))
        assert got[c] == expected, c


def _on_cycle(c, rec):
    x = rec[c].reissue_of
    for _ in range(len(rec) + 1):
        if x not in rec:
            return False
        if x == c:
            return True
        x = rec[x].reissue_of
    return False


def test_shared_contact_groups_brute_force(spark):
    src = data_dir("sf0.1")
    from ledgerloom.plans.context import Feeds
    hist = Feeds(spark, src).holder_history.collect()
    owners = {}
    for r in hist:
        for kind, v in (("p", r.phone), ("e", r.email), ("d", r.passport_no)):
            if v is not None:
                owners.setdefault((kind, v), set()).add(r.holder_id)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for hs in owners.values():
        hs = sorted(hs)
        for h in hs[1:]:
            a, b = find(hs[0]), find(h)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for h in {r.holder_id for r in hist}:
        groups.setdefault(find(h), set()).add(h)
    expected = {h: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for h in g}
    got = {r.holder_id: (r.group_id, r.group_size) for r in jobs.shared_contact_groups(spark, src).collect()}
    assert got == expected


def _changes(spark, rows):
    schema = ("change_id long, holder_id long, op string, change_ts timestamp_ntz, last_name string, "
              "first_name string, middle_name string, birth_date date, passport_no string, "
              "passport_valid_to date, phone string, email string")
    return spark.createDataFrame(rows, schema)


def test_duplicates_and_contact_groups_on_made_up_holders(spark):
    # Made-up holders: 1 and 2 share name and birth date (different case and spacing),
    # 3 lacks a middle name, 4 shares a phone with 1 in an old version, 5 an e-mail with 4.
    import datetime as dt
    from ledgerloom.plans.holders import (current_holders, duplicate_candidates, holder_history,
                                          shared_contact_groups)
    t = dt.datetime(2026, 7, 1)
    b = dt.date(1980, 1, 2)
    rows = [
        (1, 1, "I", t, "Иванов", "Петр", "Ильич", b, "1111 111111", None, "+7 011 111-11-11", None),
        (2, 1, "U", t, "Иванов", "Петр", "Ильич", b, "1111111111", None, "+70999999999", None),
        (3, 2, "I", t, " иванов ", "ПЕТР", "ильич", b, "2222222222", None, "+70222222222", None),
        (4, 3, "I", t, "Иванов", "Петр", None, b, "3333333333", None, "+70333333333", None),
        (5, 4, "I", t, "Сидоров", "Иван", "Ильич", b, "4444444444", None, "+7 011 111-11-11", "x@y.test"),
        (6, 5, "I", t, "Смирнов", "Олег", None, b, "5555555555", None, "+70555555555", " X@Y.test"),
        (7, 6, "I", t, "Орлов", "Ян", None, b, "6666666666", None, "+70666666666", None),
    ]
    ch = _changes(spark, rows)
    dups = sorted(tuple(r) for r in duplicate_candidates(current_holders(ch)).collect())
    assert dups == [(1, 1, 2), (2, 1, 2)]
    groups = sorted(tuple(r) for r in shared_contact_groups(holder_history(ch)).collect())
    assert groups == [(1, 1, 3), (4, 1, 3), (5, 1, 3)]


def test_holder_merge_in_parts_and_out_of_order(spark):
    from ledgerloom.plans.holders import current_holders, holders_from_state, merge_holder_changes
    changes = read_table(spark, data_dir(), "holder_changes")
    expected = sorted(tuple(r) for r in current_holders(changes).collect())
    state = os.path.join(tempfile.mkdtemp(prefix="holders-"), "state")
    late, early = changes.filter(F.col("change_id") % 3 == 0), changes.filter(F.col("change_id") % 3 != 0)
    merge_holder_changes(spark, late, state)     # later-numbered changes may arrive first
    merge_holder_changes(spark, early, state)
    merge_holder_changes(spark, early, state)    # a repeated delivery changes nothing
    got = sorted(tuple(r) for r in holders_from_state(spark.read.parquet(state)).collect())
    assert got == expected
