"""The custom operators against brute-force versions on rows built here.

Inputs include a hot key holding a large share of all rows, ties, cycles and
events that straddle bucket boundaries.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators.graph import chase_pointers, connected_components
from ledgerloom.operators.ranking import rank_desc
from ledgerloom.operators.sequence import epoch_micros
from ledgerloom.plans.marts import card_sessions
from ledgerloom.plans.fraud import amount_probe, city_hop


def test_connected_components_brute_force(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(180)]
    edges += [(1000 + i, 1001 + i) for i in range(60)]  # one long path
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_chase_pointers_brute_force(spark):
    rng = random.Random(5)
    nxt = {i: (rng.randrange(120) if rng.random() < 0.8 else None) for i in range(120)}
    nxt.update({500: 501, 501: 502, 502: 500, 503: 500, 504: 503})  # a cycle and a tail into it
    nxt.update({600 + i: 601 + i for i in range(40)})
    nxt[640] = None

    def walk(x):
        seen, steps = set(), 0
        while nxt.get(x) is not None:
            if x in seen:
                return None, None
            seen.add(x)
            x, steps = nxt[x], steps + 1
        return x, steps

    def on_cycle(x):
        y = nxt.get(x)
        for _ in range(len(nxt) + 1):
            if y is None:
                return False
            if y == x:
                return True
            y = nxt.get(y)
        return False
    df = spark.createDataFrame([(k, v) for k, v in nxt.items()], "node long, next long")
    got = {r.node: (r.last, r.steps, r.on_cycle) for r in chase_pointers(df).collect()}
    for k in nxt:
        last, steps = walk(k)
        assert got[k] == (last, steps, on_cycle(k)), k


def test_rank_desc_brute_force(spark):
    rng = random.Random(11)
    rows = [(m, f"c{i}", Decimal(rng.choice([5, 10, 10, 20]) * rng.randrange(1, 50)) / 100)
            for m in range(3) for i in range(rng.randrange(50, 400))]
    rows += [(9, f"h{i}", Decimal("7.00")) for i in range(300)]  # one value shared by many rows
    df = spark.createDataFrame(rows, "g int, k string, v decimal(38,2)")
    got = {(r.g, r.k): r.rk for r in rank_desc(df, "g", "v", "rk", buckets=8).collect()}
    for g, k, v in rows:
        expected = 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)
        assert got[(g, k)] == expected


def _events(seed: int, n: int):
    rng = random.Random(seed)
    base = dt.datetime(2026, 10, 1)
    rows = []
    for i in range(n):
        card = "HOT" if rng.random() < 0.4 else f"C{rng.randrange(12)}"
        ts = base + dt.timedelta(minutes=rng.randrange(0, 6 * 60), seconds=rng.choice([0, 0, 30]))
        rows.append((i, ts, card, rng.choice(["Москва", "Тверь", "Клин", None]),
                     rng.choice(["SUCCESS", "REJECT", "REJECT"]), Decimal(rng.randrange(100, 900)),
                     f"T{rng.randrange(5)}"))
    return rows


SCHEMA = ("txn_id long, txn_ts timestamp_ntz, card_no string, city string, oper_result string, "
          "amount decimal(18,2), terminal_id string")


def test_epoch_micros(spark):
    ts = dt.datetime(2026, 3, 29, 2, 30, 15, 123456)
    got = spark.createDataFrame([(ts,)], "t timestamp_ntz").select(epoch_micros("t").alias("u")).first().u
    assert got == int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def test_sessions_brute_force(spark):
    rows = _events(1, 700)
    got = {(r.card_no, r.session_start): (r.session_end, r.n_txn, r.n_terminals, r.n_reject)
           for r in card_sessions(spark.createDataFrame(rows, SCHEMA)).collect()}
    sessions, last = [], {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        previous = last.get(r[2])
        if previous is None or r[1] - previous[-1][1] > dt.timedelta(minutes=30):
            last[r[2]] = []
            sessions.append(last[r[2]])
        last[r[2]].append(r)
    assert got == {(s[0][2], s[0][1]): (s[-1][1], len(s), len({r[6] for r in s}), sum(r[4] == "REJECT" for r in s))
                   for s in sessions}


def test_city_hop_brute_force(spark):
    rows = _events(2, 900)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.txn_id: (r.prev_txn_id, r.prev_city) for r in city_hop(df).collect()}
    expected = {}
    for t in rows:
        if t[3] is None:
            continue
        cands = [p for p in rows if p[2] == t[2] and p[3] is not None and p[3] != t[3]
                 and t[1] - dt.timedelta(minutes=60) <= p[1] < t[1]]
        if cands:
            best = max(cands, key=lambda p: (p[1], p[0]))
            expected[t[0]] = (best[0], best[3])
    assert got == expected


def test_amount_probe_brute_force(spark):
    rng = random.Random(4)
    base = dt.datetime(2026, 10, 1, 23, 50)
    rows, i = [], 0
    for card in ["HOT", "A", "B"]:
        t = base
        for _ in range(120):
            t += dt.timedelta(minutes=rng.choice([1, 2, 3, 7]))
            res = rng.choice(["REJECT", "REJECT", "SUCCESS"])
            rows.append((i, t, card, "X", res, Decimal(rng.randrange(1, 6) * 100), "T1"))
            i += 1
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.txn_id: r.first_txn_id for r in amount_probe(df).collect()}
    expected = {}
    by_card = {}
    for r in sorted(rows, key=lambda r: (r[1], r[0])):
        by_card.setdefault(r[2], []).append(r)
    for seq in by_card.values():
        for k in range(3, len(seq)):
            t, l1, l2, l3 = seq[k], seq[k - 1], seq[k - 2], seq[k - 3]
            if (t[4] == "SUCCESS" and l1[4] == l2[4] == l3[4] == "REJECT"
                    and l3[5] > l2[5] > l1[5] > t[5] and l3[1] >= t[1] - dt.timedelta(minutes=20)):
                expected[t[0]] = l3[0]
    assert got == expected
    assert expected, "the generated rows should contain at least one probe"


def test_context_partitioning_spreads_a_hot_card(spark):
    """The hot card's rows land in many window partitions, not one."""
    rows = _events(9, 600)
    df = spark.createDataFrame(rows, SCHEMA)
    from ledgerloom.operators.sequence import with_context
    buckets = (with_context(df, "txn_ts").filter(F.col("card_no") == "HOT")
               .select("_bucket").distinct().count())
    assert buckets >= 6


def test_neighbours_brute_force(spark):
    from ledgerloom.operators.ordered import neighbours, with_chunks
    rng = random.Random(8)
    rows = [(("HOT" if rng.random() < 0.5 else f"k{rng.randrange(20)}"), i * 7 + rng.randrange(5), rng.randrange(100))
            for i in range(600)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {(r.k, r.o): (r["_prev"], r["_next"], r["_pos"])
           for r in neighbours(with_chunks(df, "o", chunks=16), "k", "o", ["v"]).collect()}
    by_key = {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(k, []).append((o, v))
    for k, seq in by_key.items():
        for i, (o, v) in enumerate(seq):
            prev = seq[i - 1][1] if i > 0 else None
            nxt = seq[i + 1][1] if i + 1 < len(seq) else None
            p, n, pos = got[(k, o)]
            assert (None if p is None else p.v, None if n is None else n.v, pos) == (prev, nxt, i + 1)


def test_card_velocity_brute_force(spark):
    from ledgerloom.plans.fraud import card_velocity
    rows = _events(12, 900)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.txn_id: r.n_recent for r in card_velocity(df, max_in_window=3).collect()}
    expected = {}
    for t in rows:
        n = sum(1 for p in rows if p[2] == t[2] and t[1] - dt.timedelta(minutes=10) < p[1] <= t[1])
        if n > 3:
            expected[t[0]] = n
    assert got == expected and expected
