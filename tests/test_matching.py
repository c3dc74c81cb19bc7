"""Source of funds, name typos and overlapping card use on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal
from itertools import combinations

from ledgerloom.plans.baskets import frequent_category_sets
from ledgerloom.plans.funds import deposit_spend_matching
from ledgerloom.plans.holders import typo_matches
from ledgerloom.plans.monitoring import overlapping_card_use


def test_funds_equal_a_simulated_queue(spark):
    pick = random.Random(2)
    rows = []
    for k in range(700):
        card = pick.choice(["hot"] * 5 + ["a", "b", "unknown"])
        amount = pick.choice([None, Decimal("0.00"), *[Decimal(pick.randrange(1, 900)) / 100] * 8])
        ts = dt.datetime(2026, 11, 1) + dt.timedelta(hours=pick.randrange(200))
        rows.append((k, ts, ts.date(), card, pick.choice(["DEPOSIT", "PAYMENT", "WITHDRAW"]), pick.choice(["SUCCESS"] * 4 + ["REJECT"]), amount))
    accounts = {"hot": "1", "a": "1", "b": "2"}
    queues, expected = defaultdict(deque), set()
    for k, _, _, card, kind, result, amount in sorted(rows, key=lambda r: (r[1], r[0])):
        if card not in accounts or result == "REJECT" or not amount:
            continue
        money = queues[accounts[card]]
        if kind == "DEPOSIT":
            money.append([k, amount])
            continue
        while amount and money:
            part = min(amount, money[0][1])
            expected.add((accounts[card], k, money[0][0], part))
            amount -= part
            money[0][1] -= part
            if not money[0][1]:
                money.popleft()
        if amount:
            expected.add((accounts[card], k, None, amount))
    fact = spark.createDataFrame(rows, "txn_id long, txn_ts timestamp_ntz, txn_date date, card_no string, oper_type string, "
                                       "oper_result string, amount_rub decimal(20,2)")
    cards = spark.createDataFrame(list(accounts.items()), "card_no string, account_no string")
    found = [tuple(r) for r in deposit_spend_matching(fact, cards).collect()]
    assert len(found) == len(expected)
    assert set(found) == expected


def test_names_one_letter_apart(spark):
    day = dt.date(1990, 1, 2)
    names = ["Анна", "анна", "Аннa", "Ана", "Анан", "Инна", "Ян", "Яна", "Иоанна", "", "A"]
    rows = [(k, name, None, None, day) for k, name in enumerate(names)]
    rows += [(20, "Анна", None, None, None), (21, "Анна", None, None, day.replace(day=3)), (22, None, None, None, day),
             (23, "Й", "б", None, day), (24, "Й", "в", None, day)]
    holders = spark.createDataFrame(rows, "holder_id long, last_name string, first_name string, middle_name string, birth_date date")

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    expected = {(i, j) for i, a in enumerate(names) for j, b in enumerate(names) if i < j and a and b and near(a.lower(), b.lower())}
    found = typo_matches(holders).collect()
    assert {(r.holder_a, r.holder_b) for r in found} == expected | {(23, 24)}
    assert len(found) == len(expected) + 1
    assert all(r.name_a == (rows[r.holder_a][1] if r.holder_a < 20 else "Й б") for r in found)


def test_overlap_over_an_hour_border_comes_once(spark):
    def at(hour, minute):
        return dt.datetime(2026, 11, 1, hour, minute)
    sessions = spark.createDataFrame(
        [("1", at(9, 50), at(11, 10)), ("2", at(10, 55), at(12, 5)), ("3", at(11, 40), at(11, 41)), ("4", at(11, 41), at(11, 41))],
        "card_no string, session_start timestamp_ntz, session_end timestamp_ntz")
    uses = [("1", at(9, 50), "A"), ("1", at(11, 10), "B"), ("2", at(12, 5), "C"), ("3", at(11, 40), "C"), ("4", at(11, 41), None)]
    located = spark.createDataFrame(uses, "card_no string, txn_ts timestamp_ntz, city string")
    cards = spark.createDataFrame([(c, 7) for c in "1234"], "card_no string, holder_id long")
    found = sorted(overlapping_card_use(sessions, located, cards).collect())
    assert [(r.card_a, r.card_b, r.cities_a, r.overlap_start, r.overlap_end) for r in found] == [
        ("1", "2", ["A", "B"], at(10, 55), at(11, 40)), ("1", "3", ["A", "B"], at(11, 40), at(11, 40))]


def test_frequent_sets_equal_a_count_of_all_sets(spark):
    pick = random.Random(4)
    day = [dt.date(2026, 10, 5), dt.date(2026, 11, 7)]
    rows = [(pick.choice(day), str(pick.randrange(60)), pick.choice("abcdef") if pick.random() < 0.9 else None,
             "PAYMENT", pick.choice(["SUCCESS"] * 5 + ["REJECT"])) for _ in range(500)]
    baskets = defaultdict(set)
    for date, card, category, _, result in rows:
        if category and result == "SUCCESS":
            baskets[date.replace(day=1), card].add(category)
    expected = {}
    for month in {m for m, _ in baskets}:
        here = [b for (m, _), b in baskets.items() if m == month]
        for size in range(2, 7):
            for chosen in combinations("abcdef", size):
                n = sum(b.issuperset(chosen) for b in here)
                if n * 100 >= 10 * len(here):
                    expected[month, chosen] = (n, n / len(here))
    table = spark.createDataFrame(rows, "txn_date date, card_no string, category string, oper_type string, oper_result string")
    found = frequent_category_sets(table, 10).collect()
    assert {(r.month, tuple(r.categories)): (r.n_cards, r.support) for r in found} == expected
    assert len(found) == len(expected) > 20
