"""Spreading risk, dense rings, levels of turnover, periods and erasure on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from ledgerloom import jobs
from ledgerloom.plans.dimensions_sql import HOLDER_ERASURE_SQL
from ledgerloom.plans.holders import erase_deleted_holders
from ledgerloom.plans.levels import level_starts, turnover_change_points
from ledgerloom.plans.networks import dense_rings, terminal_risk
from ledgerloom.plans.periods import cards_in_periods, read_summaries, refresh_summaries
from conftest import data_dir
from oracle import compare, duck_views


def _fact(spark, uses):
    return spark.createDataFrame(uses, "card_no string, terminal_id string")


def test_risk_equals_a_dense_solution(spark):
    pick = random.Random(5)
    uses = [(pick.choice(["hot"] * 9 + [f"c{k}" for k in range(15)]), f"t{min(pick.randrange(12), pick.randrange(12))}") for _ in range(300)]
    # A long chain, and two terminals that no misused card reaches.
    uses += [(f"k{i}", f"k{j}") for i in range(6) for j in (i, i + 1)] + [("far", "u1"), ("far", "u2"), ("far", "u2")]
    misused = ["c1", "c2", "k0"]
    cards, terminals = sorted({c for c, _ in uses}), sorted({t for _, t in uses})
    n = np.zeros((len(cards), len(terminals)))
    for c, t in uses:
        n[cards.index(c), terminals.index(t)] += 1
    to_terminal, to_card = 0.85 * (n / n.sum(1, keepdims=True)).T, 0.85 * n / n.sum(0)
    given = np.array([0.15 / len(misused) * (c in misused) for c in cards])
    score = to_terminal @ np.linalg.solve(np.eye(len(cards)) - to_card @ to_terminal, given)
    risk = score / score.sum()
    found = {r.terminal_id: r for r in terminal_risk(_fact(spark, uses), spark.createDataFrame([(c,) for c in misused * 2], "card_no string")).collect()}
    assert sorted(found) == terminals
    for t, r, share in zip(terminals, risk, n.sum(0) / n.sum(), strict=True):
        assert found[t].risk == pytest.approx(r, rel=0.002, abs=0)
        assert found[t].risk_ratio == pytest.approx(r / share, rel=0.002, abs=0)
    assert found["u1"].risk == 0


def test_without_misuse_no_terminal_is_ranked(spark):
    assert terminal_risk(_fact(spark, [("a", "t")]), spark.createDataFrame([], "card_no string")).collect() == []


def test_rings_are_the_largest_set_with_enough_links(spark):
    pick = random.Random(3)
    uses = [(f"{pick.randrange(7)}", f"{pick.randrange(5)}") for _ in range(60)]
    uses += [(f"r{c}", f"r{t}") for c in range(3) for t in range(3) for _ in range(2)] + [("r0", "0")]
    count = {u: uses.count(u) for u in uses}
    nodes = sorted({(0, c) for c, _ in uses} | {(1, t) for _, t in uses})
    kept = set(nodes)
    while True:
        inside = {v: [m for u, m in count.items() if m >= 2 and u[v[0]] == v[1] and {(0, u[0]), (1, u[1])} <= kept] for v in kept}
        enough = {v for v in kept if len(inside[v]) >= 2 and sum(inside[v]) >= 0.5 * sum(m for u, m in count.items() if u[v[0]] == v[1])}
        if enough == kept:
            break
        kept = enough
    rows = dense_rings(_fact(spark, uses)).collect()
    assert {(int(r.member_type == "terminal"), r.member) for r in rows} == kept
    assert {r.member for r in rows if r.ring_id == "r0"} == {"r0", "r1", "r2"}
    assert len(rows) == len(kept)
    assert dense_rings(_fact(spark, [("a", "b")])).collect() == []


def _best_cuts(series, min_days):
    n, mean = len(series), np.mean(series)
    fine = 2 * math.log(n) * np.mean((series - mean) ** 2)
    options = []
    for k in range(n // min_days):
        for cuts in combinations(range(min_days, n - min_days + 1), k):
            ends = [0, *cuts, n]
            if all(b - a >= min_days for a, b in zip(ends, ends[1:])):
                cost = sum(((part - part.mean()) ** 2).sum() for part in np.split(series, cuts))
                options.append((round(cost + k * fine, 6), k, list(cuts)))
    return min(options)[2]


def test_levels_equal_trying_all_cuts():
    pick = np.random.default_rng(1)
    for n in [6, 7, 8, 12, 15, 18] * 8:
        series = np.repeat(pick.integers(0, 9, n), pick.integers(1, 9, n))[:n].astype(float) + pick.integers(0, 2, n)
        if series.min() < series.max():
            assert level_starts(series, 3) == _best_cuts(series, 3), series
            assert level_starts(series * 0.37, 3) == level_starts(series, 3)
    # One cut before or after the middle day costs the same: the earlier one wins.
    assert level_starts(np.repeat([0.0, 5.0, 10.0], [10, 1, 10]), 7) == [10]
    assert level_starts(np.zeros(30), 7) == []


def test_days_without_turnover_count_as_zero(spark):
    first = dt.date(2026, 10, 1)
    rows = [(first + dt.timedelta(k), "a", 100) for k in range(10)] + [(first + dt.timedelta(29), "a", 0)]
    rows += [(first + dt.timedelta(k), "short", k) for k in range(13)]
    turnover = spark.createDataFrame(rows, "txn_date date, terminal_id string, amount_rub_success int")
    assert [tuple(r) for r in turnover_change_points(turnover).collect()] == [("a", first + dt.timedelta(10), 100.0, 0.0)]


def test_periods_are_answered_from_daily_summaries(spark, scratch_dir):
    path, summaries = f"{scratch_dir}/cards_by_day", f"{scratch_dir}/card_summaries"
    days = [dt.date(2026, 10, d) for d in (1, 2, 5, 9)]
    rows = [(d, f"{c}") for k, d in enumerate(days) for c in [*range(20 * k, 20 * k + 30), *(range(5000) if k == 3 else [])]]

    def write(rows):
        (spark.createDataFrame(rows, "txn_date date, card_no string").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("txn_date").parquet(path))
        return refresh_summaries(spark, spark.read.parquet(path), path, summaries)

    def check(rows):
        found = {(r.first_day, r.last_day): r.n_cards_est for r in cards_in_periods(read_summaries(spark, summaries)).collect()}
        present = {d for d, _ in rows}
        assert set(found) == {(a, b) for a in present for b in present if a <= b}
        for (a, b), estimate in found.items():
            exact = len({c for d, c in rows if a <= d <= b})
            assert estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact

    assert write(rows) == [str(d) for d in days]
    check(rows)
    changed = [(days[1], "new"), (days[1], "0")]
    assert write(changed) == ["2026-10-02"]
    check([r for r in rows if r[0] != days[1]] + changed)


def test_erasure(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        erased = jobs.holder_erasure(spark, folder)
        assert compare(erased, duck_views(folder), HOLDER_ERASURE_SQL) == []
        path = erased.inputFiles()[0].rsplit("/", 1)[0]
        before = sorted(map(str, erased.collect()))
        erase_deleted_holders(spark, path, jobs.holder_cdc_merge(spark, folder))
        assert sorted(map(str, spark.read.parquet(path).collect())) == before


def test_rounds_do_not_swell_the_estimated_size(spark):
    chain = [(f"k{i}", f"k{j}") for i in range(6) for j in (i, i + 1)]
    risk = terminal_risk(_fact(spark, chain), spark.createDataFrame([("k0",)], "card_no string"))
    # The driver keeps this number and multiplies it in every join.
    assert int(risk._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 2 ** 64
