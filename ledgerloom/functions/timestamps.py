"""Zone-less timestamp literals.

``F.lit(datetime)`` goes through the Python process's local time zone and
yields a zoned timestamp; the feeds use ``timestamp_ntz`` (wall-clock time
without a zone), so literals are built from their text instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock value."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(col: Column | str) -> Column:
    """The start of the hour of a ``timestamp_ntz``, still zone-less.

    ``date_trunc`` would return a zoned timestamp, shifting values whenever the
    session time zone is not UTC.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
