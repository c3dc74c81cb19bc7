"""Carrying the other columns of a table through a step that works on a few."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class OtherColumns:
    """All columns of a table but some, as one value ``rest``.

    Inside it no name can clash with those that a step uses. Columns of the
    names that a step gives to its results are left out: the new ones win.
    """

    def __init__(self, df: DataFrame, *left_out: str):
        fields = [f for f in df.schema if f.name not in left_out]
        self.names = [f.name for f in fields]
        columns = [F.col(f"`{name}`") for name in self.names]
        self.value = (F.struct(*columns) if columns else F.struct(F.lit(0).alias("none"))).alias("rest")
        self.field = T.StructField("rest", T.StructType(fields or [T.StructField("none", T.IntegerType())]))

    def column(self, name: str) -> Column:
        return F.col(f"rest.`{name}`")

    def columns(self) -> list[Column]:
        return [self.column(name) for name in self.names]
