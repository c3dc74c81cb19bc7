"""Text-file exports for people outside the warehouse (CSV with headers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

REPORT_SCHEMA = ("txn_id bigint, event_type string, txn_ts timestamp_ntz, card_no string, "
                 "holder_id bigint, full_name string, report_date date")


def export_csv_with_header(df: DataFrame, path: str) -> None:
    """Write a CSV export with a header row, replacing an earlier export."""
    df.write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)


def read_csv_with_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", "true").option("escape", '"').csv(path)


def export_report_csv(report: DataFrame, path: str) -> None:
    """One CSV file with header per ``report_date``, rows ordered by txn_id then event_type.

    Each date's rows go to one task (``repartition`` by date) so that the date
    folder holds exactly one file; rerunning replaces the whole export, so dates without rows vanish.
    """
    (report.repartition("report_date")
     .sortWithinPartitions("report_date", "txn_id", "event_type")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("header", "true").option("escape", '"')
     .option("timestampNTZFormat", TIMESTAMP_TEXT)
     .partitionBy("report_date").csv(path))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    df = (spark.read.schema(REPORT_SCHEMA).option("header", "true").option("escape", '"')
          .option("timestampNTZFormat", TIMESTAMP_TEXT).csv(path))
    return df.select("txn_id", "event_type", "report_date", "txn_ts", "card_no", "holder_id",
                     "full_name")
