"""Cleaning and parsing expressions on small rows built here, odd values included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerloom.functions import clean as C
from ledgerloom.functions import payload as P


def luhn_python(number: str) -> bool:
    if len(number) != 16 or not number.isascii() or not number.isdigit():
        return False
    total = 0
    for i, ch in enumerate(number):
        d = int(ch)
        if i % 2 == 0:
            d *= 2
            if d > 9:
                d -= 9
        total += d
    return total % 10 == 0


def test_luhn_matches_brute_force(spark):
    rng = random.Random(7)
    numbers = ["".join(rng.choice("0123456789") for _ in range(16)) for _ in range(400)]
    # Card numbers here are made up for the test (random digits and a public test number).
    numbers += ["4539 1488 0343 6467", "  4539148803436467 ", "453914880343646", "45391488034364671",
                "453914880343646a", "", None, "٤٥٣٩١٤٨٨٠٣٤٣٦٤٦٧"]
    df = spark.createDataFrame([(n,) for n in numbers], "card string")
    got = {r.card: r.ok for r in df.select("card", C.luhn_ok(C.card_number("card")).alias("ok")).collect()}
    for n in numbers:
        stripped = None if n is None else "".join(n.split())
        expected = False if stripped is None else luhn_python(stripped)
        assert got[n] == expected, n


def test_amounts(spark):
    cases = {
        "1234.56": "1234.56", "1234,56": "1234.56", "1 234,56": "1234.56", " 12.3 ": "12.30",
        "100": "100.00", "0.00": None, "-5.00": None, "12.3.4": None, "n/a": None, "": None,
        "1.234": None, None: None, "1 000 000,5": "1000000.50",
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r.a: r.v for r in df.select("a", C.amount_value("a").cast("string").alias("v")).collect()}
    assert got == cases


def test_codes_and_people(spark):
    # A made-up person: name, phone, passport and e-mail are invented for the test.
    df = spark.createDataFrame(
        [(" Payment ", "  иВАНОВ   пЕТР ", "+7 012 345-67-89", "4458 528179", "  A@Mail.TEST ")],
        "op string, name string, phone string, passport string, email string")
    r = df.select(C.norm_code("op").alias("op"), C.person_name("name").alias("name"),
                  C.phone_number("phone").alias("phone"), C.passport_number("passport").alias("pp"),
                  C.email_address("email").alias("email")).first()
    assert (r.op, r.name, r.phone, r.pp, r.email) == (
        "PAYMENT", "Иванов петр", "+70123456789", "4458528179", "a@mail.test")


def test_city_names(spark):
    # "Верхне-Пуниино" written with a decomposed "й" and odd case, made up for the test.
    decomposed = "ВЕРХНЕ-ПУНИ" + "И\u0306" + "НО "
    df = spark.createDataFrame([(decomposed,), (" нижний новгород",), (None,)], "c string")
    got = [r.c for r in df.select(C.city_name("c").alias("c")).collect()]
    assert got == ["Верхне-Пуни\u0439но", "Нижний Новгород", None]


def test_payload_fields(spark):
    rows = [
        ('{"mcc":"6011","channel":"atm","entry":"chip","geo":{"lat":55.5,"lon":37}}',),
        ('{"mcc":5411,"channel":1,"note":"ab"}',),
        ('{"mcc":54.1,"geo":{"lat":"x"}}',),
        ('{"mcc":"60',),
        ('[1,2]',),
        (None,),
    ]
    df = spark.createDataFrame(rows, "p string").select(P.parse("p").alias("v"))
    v = F.col("v")
    out = df.select(P.is_object(v).alias("ok"), P.code_field(v, "$.mcc").alias("mcc"),
                    P.string_field(v, "$.channel").alias("ch"), P.number_field(v, "$.geo.lat").alias("lat"),
                    P.number_field(v, "$.geo.lon").alias("lon")).collect()
    assert [tuple(r) for r in out] == [
        (True, "6011", "atm", 55.5, 37.0),
        (True, "5411", None, None, None),
        (True, None, None, None, None),
        (False, None, None, None, None),
        (False, None, None, None, None),
        (False, None, None, None, None),
    ]
