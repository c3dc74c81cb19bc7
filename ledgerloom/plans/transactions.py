"""The transaction feed: cleaning lines, choosing the version in force, rejects.

A raw line is cleaned column by column (all JVM-side expressions), flagged
with every validation rule it breaks, and only then shuffled: the payload is
reduced to its merchant code before any exchange, so the wide JSON text never
crosses the network.

Versions: the same ``txn_id`` can arrive several times (file re-deliveries
and corrections). Exact copies share ``(txn_id, ingest_ts)``; the line with
the greatest ``ingest_ts`` is the version in force. Picking it is one
``groupBy(txn_id)`` with ``max_by``, which combines map-side, so a key with
many versions never gathers its lines in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import clean as C
from ledgerloom.functions import payload as P

# Rule codes a rejected line can carry, in sorted order.
REASON_CODES = (
    "bad_amount", "bad_card", "bad_currency", "bad_oper_result", "bad_oper_type",
    "missing_terminal", "missing_ts",
)

FACT_COLUMNS = (
    "txn_id", "txn_ts", "txn_date", "card_no", "terminal_id", "oper_type", "oper_result",
    "amount", "currency", "mcc", "source_file", "ingest_ts",
)


def _reasons(card: Column, oper_type: Column, oper_result: Column, currency: Column) -> Column:
    checks = {
        "bad_amount": ~C.amount_ok("amount"),
        "bad_card": ~C.luhn_ok(card),
        "bad_currency": ~C.code_in(currency, C.CURRENCIES),
        "bad_oper_result": ~C.code_in(oper_result, C.OPER_RESULTS),
        "bad_oper_type": ~C.code_in(oper_type, C.OPER_TYPES),
        "missing_terminal": F.col("terminal_id").isNull(),
        "missing_ts": F.col("txn_ts").isNull(),
    }
    flagged = F.array(*[F.when(checks[code], F.lit(code)) for code in REASON_CODES])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def clean_lines(raw: DataFrame) -> DataFrame:
    """One cleaned row per raw line (copies kept), with its rule violations.

    Columns: the fact columns (normalized values; amount null when invalid),
    ``card_no_raw`` and ``amount_raw`` (the texts as delivered), ``reasons``
    (sorted codes, empty for a valid line) and ``is_valid``.
    """
    card = C.card_number("card_no")
    oper_type = C.norm_code("oper_type")
    oper_result = C.norm_code("oper_result")
    currency = C.norm_code("currency")
    reasons = _reasons(card, oper_type, oper_result, currency)
    return (raw.select(
        "txn_id", "txn_ts", F.to_date("txn_ts").alias("txn_date"),
        card.alias("card_no"), "terminal_id",
        oper_type.alias("oper_type"), oper_result.alias("oper_result"),
        C.amount_value("amount").alias("amount"), currency.alias("currency"),
        P.mcc("payload").alias("mcc"), "source_file", "ingest_ts",
        F.col("card_no").alias("card_no_raw"), F.col("amount").alias("amount_raw"),
        reasons.alias("reasons"))
        .withColumn("is_valid", F.size("reasons") == 0))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Exact repeats counted once: one row per ``(txn_id, ingest_ts)``."""
    return lines.dropDuplicates(["txn_id", "ingest_ts"])


def versions_in_force(lines: DataFrame) -> DataFrame:
    """Per ``txn_id`` the cleaned line with the greatest ``ingest_ts``.

    Keeps invalid winners (``is_valid`` false): a later invalid line removes
    the transaction from the fact, and merges must remember that.
    """
    keep = [*FACT_COLUMNS, "is_valid"]
    payload = F.struct(*[F.col(c) for c in keep if c != "txn_id"])
    return (lines.groupBy("txn_id")
            .agg(F.max_by(payload, F.col("ingest_ts")).alias("v"))
            .select("txn_id", *[F.col(f"v.{c}").alias(c) for c in keep if c != "txn_id"]))


def fact_from_versions(versions: DataFrame) -> DataFrame:
    return versions.filter("is_valid").select(*FACT_COLUMNS)


def build_fact(raw: DataFrame) -> DataFrame:
    """The cleaned, deduplicated transaction fact: one valid row per ``txn_id``."""
    return fact_from_versions(versions_in_force(clean_lines(raw)))


def quarantine(raw: DataFrame) -> DataFrame:
    """Distinct raw lines that break at least one rule, with every rule broken."""
    return (distinct_lines(clean_lines(raw))
            .filter(~F.col("is_valid"))
            .select("txn_id", "ingest_ts", "source_file",
                    F.col("card_no_raw").alias("card_no"),
                    F.col("amount_raw").alias("amount"), "reasons"))


def load_audit(raw: DataFrame) -> DataFrame:
    """Per source file: lines read, repeats, rejected, late and distinct transactions.

    Two aggregation levels: lines are first collapsed to distinct lines per
    file (counting copies), then summed per file. Both combine map-side.
    """
    lines = clean_lines(raw).select(
        "source_file", "txn_id", "ingest_ts", "is_valid",
        (F.datediff(F.to_date("ingest_ts"), F.col("txn_date")) > 1).alias("is_late"))
    per_line = (lines.groupBy("source_file", "txn_id", "ingest_ts")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.first("is_valid").alias("is_valid"),
                     F.first("is_late").alias("is_late")))
    per_txn = (per_line.groupBy("source_file", "txn_id")
               .agg(F.sum("copies").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct"),
                    F.sum(F.when(~F.col("is_valid"), 1).otherwise(0)).alias("n_invalid"),
                    F.sum(F.when(F.col("is_late"), 1).otherwise(0)).alias("n_late"),
                    F.min("ingest_ts").alias("ingest_ts")))
    return (per_txn.groupBy("source_file")
            .agg(F.to_date(F.min("ingest_ts")).alias("load_date"),
                 F.sum("n_lines").cast("bigint").alias("n_lines"),
                 (F.sum("n_lines") - F.sum("n_distinct")).cast("bigint").alias("n_repeats"),
                 F.sum("n_invalid").cast("bigint").alias("n_invalid"),
                 F.sum("n_late").cast("bigint").alias("n_late"),
                 F.count(F.lit(1)).alias("n_txn")))


def late_arrival_stats(raw: DataFrame) -> DataFrame:
    """Per transaction day: distinct lines, on time (lag <= 1 day), late, and worst lag."""
    lines = distinct_lines(raw.select("txn_id", "ingest_ts", "txn_ts")).filter(
        F.col("txn_ts").isNotNull())
    lag = F.datediff(F.to_date("ingest_ts"), F.to_date("txn_ts"))
    return (lines.select(F.to_date("txn_ts").alias("txn_date"), lag.alias("lag_days"))
            .groupBy("txn_date")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(F.col("lag_days") <= 1, 1)).alias("n_on_time"),
                 F.count(F.when(F.col("lag_days") > 1, 1)).alias("n_late"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


def corrections(raw: DataFrame) -> DataFrame:
    """Transactions delivered in two or more distinct versions, and whether the result flipped."""
    lines = distinct_lines(raw.select(
        "txn_id", "ingest_ts", C.norm_code("oper_result").alias("oper_result")))
    first = F.struct(F.col("ingest_ts"), F.col("oper_result"))
    agg = (lines.groupBy("txn_id")
           .agg(F.count(F.lit(1)).alias("n_versions"),
                F.min(first).alias("first"), F.max(first).alias("last"))
           .filter(F.col("n_versions") >= 2))
    return agg.select(
        "txn_id", "n_versions",
        F.col("first.ingest_ts").alias("first_ingest_ts"),
        F.col("last.ingest_ts").alias("last_ingest_ts"),
        F.col("first.oper_result").alias("first_result"),
        F.col("last.oper_result").alias("last_result"),
        (~F.col("first.oper_result").eqNullSafe(F.col("last.oper_result"))).alias("result_changed"))


def card_number_check(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Every card number seen in the feed: line count, shape, Luhn and registry match."""
    lines = (distinct_lines(raw.select("txn_id", "ingest_ts", "card_no"))
             .filter(F.col("card_no").isNotNull())
             .select(C.card_number("card_no").alias("card_no")))
    seen = lines.groupBy("card_no").agg(F.count(F.lit(1)).alias("n_lines"))
    registry = (cards.select(C.card_number("card_no").alias("card_no"))
                .filter(F.col("card_no").isNotNull()).distinct()
                .withColumn("in_registry", F.lit(True)))
    card = F.col("card_no")
    return (seen.join(registry, "card_no", "left")
            .select("card_no", "n_lines", C.is_16_digits(card).alias("is_16_digits"),
                    C.luhn_ok(card).alias("luhn_ok"),
                    F.coalesce("in_registry", F.lit(False)).alias("in_registry")))


def payload_flatten(raw: DataFrame) -> DataFrame:
    """Typed columns out of each distinct line's JSON payload, with a readability flag."""
    lines = distinct_lines(raw.select("txn_id", "ingest_ts", "payload"))
    parsed = lines.select("txn_id", "ingest_ts", P.parse("payload").alias("v"))
    v = F.col("v")
    ok = P.is_object(v)
    return parsed.select(
        "txn_id", "ingest_ts", ok.alias("payload_ok"),
        F.when(ok, P.code_field(v, "$.mcc")).alias("mcc"),
        F.when(ok, P.string_field(v, "$.channel")).alias("channel"),
        F.when(ok, P.string_field(v, "$.entry")).alias("entry"),
        F.when(ok, P.number_field(v, "$.geo.lat")).alias("lat"),
        F.when(ok, P.number_field(v, "$.geo.lon")).alias("lon"),
        F.when(ok, F.length(P.string_field(v, "$.note"))).cast("int").alias("note_chars"))


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Top-level keys of valid JSON payloads and the JSON types of their values."""
    lines = distinct_lines(raw.select("txn_id", "ingest_ts", "payload"))
    objects = (lines.select(P.parse("payload").alias("v"))
               .filter(P.is_object(F.col("v"))))
    entries = (objects.select(F.explode(P.as_map(F.col("v"))))
               .select(F.col("key").alias("json_key"), P.json_type(F.col("value")).alias("t")))
    return (entries.groupBy("json_key")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(F.col("t") == "string", 1)).alias("n_string"),
                 F.count(F.when(F.col("t") == "number", 1)).alias("n_number"),
                 F.count(F.when(F.col("t") == "object", 1)).alias("n_object"),
                 F.count(F.when(~F.col("t").isin("string", "number", "object"), 1)).alias("n_other")))


def version_history(raw: DataFrame) -> DataFrame:
    """Every state of each transaction as the warehouse knew it, from ``known_from`` to before ``known_to``.

    A later line that changes nothing opens no new state, and an invalid one ends
    the state without opening one. A transaction has few lines, so each is handled
    in one window.
    """
    values = ("txn_ts", "txn_date", "card_no", "terminal_id", "oper_type", "oper_result", "amount", "currency", "mcc")
    order = Window.partitionBy("txn_id").orderBy("ingest_ts")
    state = F.when(F.col("is_valid"), F.struct(*values))
    lines = (clean_lines(raw).dropDuplicates(["txn_id", "ingest_ts"])
             .select("txn_id", F.col("ingest_ts").alias("known_from"), state.alias("state"), F.lag(state).over(order).alias("before")))
    changes = lines.filter(~F.col("state").eqNullSafe(F.col("before")))
    known_to = F.lead("known_from").over(Window.partitionBy("txn_id").orderBy("known_from"))
    return (changes.withColumn("known_to", known_to).filter("state IS NOT NULL")
            .select("txn_id", "known_from", "known_to", "state.*"))
