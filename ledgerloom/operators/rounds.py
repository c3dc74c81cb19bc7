"""Keeping the result of one round of a loop for the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerloom.session import checkpoint_dir


def save_round(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to the session's shared checkpoint folder and read from there.

    Spark takes the product of both sides as the size of a join, and a checkpoint
    hands this estimate on. In a loop of joins the number of its digits doubles
    with every round, until the driver has no memory left for it. Parquet files
    have a size of their own, so the estimate starts anew.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/round-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
