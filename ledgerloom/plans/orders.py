"""Generic batch ETL over an order/customer star schema.

Extract (Parquet, CSV, JSON with declared schemas), enrich, clean, validate,
deduplicate, upsert and load partitioned tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.timestamps import ntz
from ledgerloom.functions import clean as C
from ledgerloom.functions import payload as P
from ledgerloom.sources.schemas import CUSTOMER, ORDERS


def extract_orders(orders: DataFrame, start: dt.date = dt.date(1998, 1, 1),
                   end: dt.date = dt.date(1999, 1, 1)) -> DataFrame:
    """Key columns of orders dated in ``[start, end)``; the filter reaches the Parquet scan."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    return (orders.select("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate")
            .filter((F.col("o_orderdate") >= ntz(lo))
                    & (F.col("o_orderdate") < ntz(hi))))


def enrich_orders(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                  region: DataFrame) -> DataFrame:
    """Every order with customer, nation and region attributes (left joins, never dropped).

    Nations and regions are fixed code lists (25 and 5 rows), broadcast to
    every task; customers are joined by key.
    """
    c = customer.select("c_custkey", "c_name", "c_mktsegment", "c_nationkey")
    n = F.broadcast(nation.select("n_nationkey", "n_name", "n_regionkey"))
    r = F.broadcast(region.select("r_regionkey", "r_name"))
    return (orders.select("o_orderkey", "o_orderdate", "o_totalprice", "o_custkey")
            .join(c, F.col("o_custkey") == F.col("c_custkey"), "left")
            .join(n, F.col("c_nationkey") == F.col("n_nationkey"), "left")
            .join(r, F.col("n_regionkey") == F.col("r_regionkey"), "left")
            .select("o_orderkey", "o_orderdate", "o_totalprice", "c_custkey", "c_name",
                    "c_mktsegment", "n_name", "r_name"))


def cents(col: str) -> F.Column:
    """Money as whole cents, rounded half away from zero."""
    return F.round(F.col(col) * 100).cast("bigint")


def summarize_orders(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                     region: DataFrame) -> DataFrame:
    """Number and total value (in cents) of orders per region and order year."""
    n = F.broadcast(nation.select("n_nationkey", "n_regionkey"))
    r = F.broadcast(region.select("r_regionkey", "r_name"))
    joined = (orders.select("o_custkey", "o_orderdate", "o_totalprice")
              .join(customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
              .join(n, F.col("c_nationkey") == F.col("n_nationkey"))
              .join(r, F.col("n_regionkey") == F.col("r_regionkey")))
    return (joined.groupBy(F.col("r_name").alias("region"),
                           F.year("o_orderdate").cast("int").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum(cents("o_totalprice")).cast("bigint").alias("total_cents")))


def load_orders_by_year(orders: DataFrame, path: str) -> None:
    """Write orders partitioned by order year; rerunning replaces the table."""
    (orders.withColumn("order_year", F.year("o_orderdate").cast("int"))
     .hint("rebalance", "order_year")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("order_year").parquet(path))


def read_orders_by_year(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*ORDERS.fields, T.StructField("order_year", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


# White space counts, and null is a text of its own so that it differs from an empty one.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0001N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str) -> None:
    """Delimited text with a header; quotes are doubled so commas, quotes and newlines survive."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema=CUSTOMER) -> DataFrame:
    """Read delimited text against a declared schema (no type inference)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(path)


def export_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema=CUSTOMER) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Typed, trimmed and defaulted order columns."""
    status = C.norm_code("o_orderstatus")
    prio = C.trim_ws("o_orderpriority")
    parts = F.split(prio, "-", 2)
    return orders.select(
        "o_orderkey",
        F.when(status.isNull() | (status == ""), "U").otherwise(status).alias("status"),
        cents("o_totalprice").alias("total_cents"),
        F.to_date("o_orderdate").alias("order_date"),
        parts[0].try_cast("int").alias("priority"),
        F.when(F.size(parts) > 1, C.trim_ws(parts[1])).alias("priority_name"))


def flatten_events(events: DataFrame) -> DataFrame:
    """Events with the integer ``k`` of their JSON ``props`` as a typed column."""
    v = P.parse("props")
    k = P.field(v, "$.k")
    as_int = F.when(P.is_object(v) & P.is_integer_type(k), F.try_variant_get(k, "$", "int"))
    return events.select("event_id", "ts", "user_id", "event_type", as_int.alias("k"))


def latest_event_per_user(events: DataFrame) -> DataFrame:
    """Each user's newest event (ties: greatest event id; null timestamps last).

    ``max_by`` per user combines map-side: a user with millions of events
    sends one candidate per task to the final aggregation.
    """
    order = F.struct(F.col("ts").isNotNull().alias("has_ts"), F.col("ts"), F.col("event_id"))
    row = F.struct(*[F.col(c) for c in events.columns])
    return (events.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max_by(row, order).alias("e"))
            .select(*[F.col(f"e.{c}").alias(c) for c in events.columns]))


def validate_lineitems(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line item with a rejection reason (null when valid)."""
    o = orders.select(F.col("o_orderkey"), "o_orderdate", F.lit(True).alias("_has_order"))
    joined = lineitem.join(o, F.col("l_orderkey") == F.col("o_orderkey"), "left")
    reason = (F.when(F.col("_has_order").isNull(), "no_order")
              .when(F.col("l_shipdate") < F.col("o_orderdate"), "shipped_before_order"))
    return joined.select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_shipdate",
                         reason.alias("reason"))


def write_rejected(validated: DataFrame, path: str) -> None:
    validated.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)


def upsert(snapshot: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Snapshot rows replaced or added by ``delta`` rows with the same ``key``."""
    cols = snapshot.columns
    kept = snapshot.join(delta.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(delta.select(*cols))


def write_snapshot(df: DataFrame, source_path: str, out_path: str) -> None:
    """Write a new snapshot to ``out_path``; refuses to overwrite the path being read."""
    if os.path.abspath(source_path) == os.path.abspath(out_path):
        raise ValueError("a snapshot must be written to a new path, not over its source")
    df.write.mode("overwrite").parquet(out_path)
