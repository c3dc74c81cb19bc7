"""Load-time checks: declared schemas, column profiles and referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.schemas import RAW_TABLES
from ledgerloom.sources.tables import read_file_schema, read_table


class SchemaMismatch(ValueError):
    """Raised to stop the load of a table whose file does not match its declared schema."""


def schema_diff(declared: T.StructType, actual: T.StructType) -> tuple[list, list, list]:
    """(missing, extra, mistyped) column names, each sorted."""
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    have = {f.name: f.dataType.simpleString() for f in actual.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    mistyped = sorted(c for c in set(want) & set(have) if want[c] != have[c])
    return missing, extra, mistyped


def raw_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per raw feed comparing the file's columns and types with the declared schema."""
    rows = []
    for name, declared in RAW_TABLES.items():
        missing, extra, mistyped = schema_diff(declared, read_file_schema(spark, source_dir, name))
        rows.append((name, not (missing or extra or mistyped), missing, extra, mistyped))
    schema = ("table_name string, schema_ok boolean, missing_columns array<string>, "
              "extra_columns array<string>, mistyped_columns array<string>")
    return spark.createDataFrame(rows, schema)


def require_schema(spark: SparkSession, source_dir: str, name: str) -> None:
    """Stop (raise) when feed ``name`` does not match its declared schema."""
    missing, extra, mistyped = schema_diff(RAW_TABLES[name], read_file_schema(spark, source_dir, name))
    if missing or extra or mistyped:
        raise SchemaMismatch(f"{name}: missing={missing} extra={extra} mistyped={mistyped}")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, distinct non-null values and blank strings of every column.

    The table is unpivoted to ``(column, value)`` and counted per distinct
    value first, then per column. Both aggregations combine map-side, so a
    value that fills a third of a column costs one partial count per task. Long
    texts are counted by their SHA-256 digest, which is all that is shuffled.
    """
    def value(column: str) -> F.Column:
        text = F.col(column).cast("string")
        return F.when(F.length(text) > 64, F.sha2(text, 256)).otherwise(text) if column in string_cols else text

    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), value(c).alias("v"),
                 (F.col(c).rlike(r"(?U)^\s*$") if c in string_cols else F.lit(False)).alias("blank"))
        for c in df.columns])
    per_value = (df.select(F.explode(cells).alias("cell")).select("cell.*")
                 .groupBy("column_name", "v", "blank").agg(F.count(F.lit(1)).alias("n")))
    return (per_value.groupBy("column_name")
            .agg(F.sum("n").alias("n_rows"),
                 F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
                 F.count("v").alias("n_distinct"),
                 F.coalesce(F.sum(F.when(F.col("blank"), F.col("n"))), F.lit(0)).alias("n_blank"))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    *[F.col(c).cast("bigint") for c in ("n_rows", "n_null", "n_distinct", "n_blank")]))


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the eight raw feeds, as stored."""
    out = None
    for name in RAW_TABLES:
        prof = profile_table(read_table(spark, source_dir, name, declared=False), name)
        out = prof if out is None else out.unionByName(prof)
    return out


def _orphans(relation: str, child: DataFrame, key: F.Column, parent_keys: DataFrame) -> DataFrame:
    hits = parent_keys.select(F.col(parent_keys.columns[0]).alias("_k")).distinct()
    checked = child.select(key.alias("_k")).join(hits.withColumn("_hit", F.lit(1)), "_k", "left")
    return checked.agg(F.lit(relation).alias("relation"),
                       F.count(F.lit(1)).alias("n_child"),
                       F.count(F.when(F.col("_hit").isNull(), 1)).alias("n_orphan"))


def referential_integrity(fact: DataFrame, card_dim: DataFrame, accounts: DataFrame,
                          holder_changes: DataFrame, snapshots: DataFrame,
                          merchant_categories: DataFrame, fx: DataFrame) -> DataFrame:
    """Rows whose reference finds no parent, per relation of the warehouse."""
    parts = [
        _orphans("txn_card", fact, F.col("card_no"), card_dim.select("card_no")),
        _orphans("card_account", card_dim, F.col("account_no"), accounts.select("account_no")),
        _orphans("account_holder", accounts, F.col("holder_id"), holder_changes.select("holder_id")),
        _orphans("txn_terminal", fact, F.col("terminal_id"), snapshots.select("terminal_id")),
        _orphans("txn_mcc", fact.filter(F.col("mcc").isNotNull()), F.col("mcc"),
                 merchant_categories.select("mcc")),
    ]
    foreign = fx.filter(F.col("currency") != "RUB")
    parts.append(foreign.agg(F.lit("txn_rate").alias("relation"), F.count(F.lit(1)).alias("n_child"),
                             F.count(F.when(F.col("rate_rub").isNull(), 1)).alias("n_orphan")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
