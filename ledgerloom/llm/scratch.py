"""Cutting lineage, and broadcasts of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir

# A table of this many narrow rows takes some tens of megabytes in each executor.
BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to the session's shared checkpoint folder and read from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it holds at most ``max_rows`` rows, else as it is.

    Counts the rows, so pass a saved table. Without the hint Spark joins by shuffle.
    """
    return F.broadcast(small) if small.count() <= max_rows else small
