"""Declared schemas of the feeds the warehouse loads.

Files are read against these schemas instead of whatever their footers or
text happen to say, so a drifted file fails the schema check instead of
silently changing the types of downstream tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw feeds of the card processor.
CARD_TXN = _schema(
    ("txn_id", _L), ("txn_ts", _TS), ("ingest_ts", _TS), ("source_file", _S),
    ("card_no", _S), ("terminal_id", _S), ("oper_type", _S), ("oper_result", _S),
    ("amount", _S), ("currency", _S), ("payload", _S),
)
CARDS = _schema(
    ("card_no", _S), ("account_no", _S), ("status", _S), ("reissue_of", _S),
    ("issued_ts", _TS), ("update_ts", _TS),
)
ACCOUNTS = _schema(
    ("account_no", _S), ("holder_id", _L), ("valid_to", _DT), ("opened_ts", _TS),
    ("update_ts", _TS),
)
HOLDER_CHANGES = _schema(
    ("change_id", _L), ("holder_id", _L), ("op", _S), ("change_ts", _TS),
    ("last_name", _S), ("first_name", _S), ("middle_name", _S), ("birth_date", _DT),
    ("passport_no", _S), ("passport_valid_to", _DT), ("phone", _S), ("email", _S),
)
TERMINAL_SNAPSHOTS = _schema(
    ("snapshot_date", _DT), ("terminal_id", _S), ("terminal_type", _S), ("city", _S),
    ("address", _S),
)
PASSPORT_BLACKLIST = _schema(("passport_no", _S), ("entry_date", _DT), ("reason", _S))
FX_RATES = _schema(("rate_date", _DT), ("currency", _S), ("rate_rub", _D))
MERCHANT_CATEGORIES = _schema(("mcc", _S), ("category", _S), ("title", _S))

RAW_TABLES: dict[str, T.StructType] = {
    "card_txn": CARD_TXN,
    "cards": CARDS,
    "accounts": ACCOUNTS,
    "holder_changes": HOLDER_CHANGES,
    "terminal_snapshots": TERMINAL_SNAPSHOTS,
    "passport_blacklist": PASSPORT_BLACKLIST,
    "fx_rates": FX_RATES,
    "merchant_categories": MERCHANT_CATEGORIES,
}

# Order/customer star schema used by the generic ETL jobs.
REGION = _schema(("r_regionkey", _I), ("r_name", _S))
NATION = _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I))
CUSTOMER = _schema(
    ("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I), ("c_acctbal", _D),
    ("c_mktsegment", _S),
)
ORDERS = _schema(
    ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", _D),
    ("o_orderdate", _TS), ("o_orderpriority", _S),
)
LINEITEM = _schema(
    ("l_orderkey", _L), ("l_partkey", _L), ("l_suppkey", _L), ("l_linenumber", _I),
    ("l_quantity", _D), ("l_extendedprice", _D), ("l_discount", _D), ("l_tax", _D),
    ("l_returnflag", _S), ("l_linestatus", _S), ("l_shipdate", _TS),
)
EVENTS = _schema(
    ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", _D),
    ("props", _S),
)

STAR_TABLES: dict[str, T.StructType] = {
    "region": REGION,
    "nation": NATION,
    "customer": CUSTOMER,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "events": EVENTS,
}

DECLARED: dict[str, T.StructType] = {**RAW_TABLES, **STAR_TABLES}
