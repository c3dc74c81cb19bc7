"""Cleaning expressions for the raw card-processor feeds.

Every function returns a Column built from Spark's own functions, so the
cleaning runs inside whole-stage code generation on the executors; no value
ever passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid codes of the transaction feed, after trimming and upper-casing.
OPER_TYPES = ("PAYMENT", "WITHDRAW", "DEPOSIT")
OPER_RESULTS = ("SUCCESS", "REJECT")
CURRENCIES = ("RUB", "USD", "EUR", "CNY", "KZT")

# Unicode-aware white space (covers the no-break space used as a thousands
# separator in amounts, which plain \s misses).
_WS_RUN = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"
# The Unicode White_Space characters other than the plain space, for translate().
WHITE_SPACE = ("\t\n\x0b\x0c\r\x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_all_ws(col: Column | str) -> Column:
    """Remove every white-space character, including no-break spaces.

    ``translate`` deletes the characters directly, far cheaper than a regex.
    """
    return F.translate(_c(col), " " + WHITE_SPACE, "")


def trim_ws(col: Column | str) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def norm_code(col: Column | str) -> Column:
    """A code column trimmed and upper-cased (``' Payment '`` -> ``'PAYMENT'``).

    Any white space becomes a plain space first, so one ``trim`` removes
    padding of every kind.
    """
    return F.upper(F.trim(F.translate(_c(col), WHITE_SPACE, " " * len(WHITE_SPACE))))


def card_number(col: Column | str) -> Column:
    """Card number as digits only: all white space removed."""
    return strip_all_ws(col)


def is_16_digits(card: Column) -> Column:
    """True when the (already stripped) card number is exactly 16 ASCII digits."""
    return F.coalesce(card.rlike("^[0-9]{16}$"), F.lit(False))


def luhn_ok(card: Column) -> Column:
    """True when ``card`` is 16 digits whose last digit is a correct Luhn check digit.

    Counting from the left, digits at even positions (0, 2, ..., 14) are
    doubled, with 9 subtracted from doubles above 9; the total must be a
    multiple of 10.
    """
    digits = F.transform(F.split(card, ""), lambda ch: F.ascii(ch) - F.lit(48))
    weighted = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0, F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)).otherwise(d),
    )
    total = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)
    return F.when(is_16_digits(card), total % 10 == 0).otherwise(F.lit(False))


def amount_text(col: Column | str) -> Column:
    """Amount text with white space removed and a decimal comma read as a point."""
    return F.translate(strip_all_ws(col), ",", ".")


def amount_ok(col: Column | str) -> Column:
    """True when the amount is digits with at most two decimals and above zero."""
    text = amount_text(col)
    shape = text.rlike(r"^[0-9]+(\.[0-9]{1,2})?$")
    value = text.try_cast("decimal(18,2)")
    return F.coalesce(shape & (value > 0), F.lit(False))


def amount_value(col: Column | str) -> Column:
    """The amount as decimal(18,2), null where it is not a valid amount."""
    return F.when(amount_ok(col), amount_text(col).try_cast("decimal(18,2)"))


def code_in(col: Column, allowed: tuple[str, ...]) -> Column:
    """True when a normalized code is one of ``allowed`` (null is not)."""
    return F.coalesce(col.isin(*allowed), F.lit(False))


# Holder personal data --------------------------------------------------------

def person_name(col: Column | str) -> Column:
    """Name trimmed, inner white space collapsed, first letter upper, rest lower."""
    s = F.regexp_replace(trim_ws(col), _WS_RUN, " ")
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def digits_only(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), "[^0-9]", "")


def passport_number(col: Column | str) -> Column:
    """Passport number as its digits (``'4458 528179'`` -> ``'4458528179'``)."""
    return digits_only(col)


def phone_number(col: Column | str) -> Column:
    """Phone as ``+7`` and the 10 digits after the country code."""
    digits = digits_only(col)
    return F.when(F.length(digits) >= 10, F.concat(F.lit("+7"), F.substring(digits, -10, 10)))


def email_address(col: Column | str) -> Column:
    return F.lower(trim_ws(col))


# Unicode helpers (ICU ships with Spark; calls stay on the JVM) ---------------

def nfc(col: Column | str) -> Column:
    """Unicode NFC form, composing decomposed letters (``'и' + U+0306`` -> ``'й'``)."""
    c = _c(col)
    return F.when(c.isNotNull(), F.reflect(F.lit("com.ibm.icu.text.Normalizer"),
                                           F.lit("compose"), c, F.lit(False)))


def case_fold(col: Column | str) -> Column:
    """Full Unicode case folding, for caseless comparison."""
    c = _c(col)
    return F.when(c.isNotNull(), F.reflect(F.lit("com.ibm.icu.lang.UCharacter"),
                                           F.lit("foldCase"), c, F.lit(True)))


def city_name(col: Column | str) -> Column:
    """City in NFC, trimmed, each part (split at hyphens and spaces) capitalized.

    ``'ВЕРХНЕ-ПУНИИНО '`` -> ``'Верхне-Пуниино'``. ``initcap`` capitalizes each
    space-separated word; the hyphen split handles compound names.
    """
    s = F.lower(trim_ws(nfc(col)))
    return F.array_join(F.transform(F.split(s, "-"), lambda part: F.initcap(part)), "-")
