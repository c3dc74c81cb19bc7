"""Reference SQL (DuckDB dialect) for the column profile of the raw feeds."""

from pyspark.sql import types as T

from ledgerloom.sources.schemas import RAW_TABLES


def _column_profile(table: str, field: T.StructField) -> str:
    col = f'"{field.name}"'
    blank = (f"count(*) FILTER (WHERE regexp_full_match({col}, '[\\s\\v\\x{{85}}\\p{{Z}}]*'))"
             if isinstance(field.dataType, T.StringType) else "0")
    return (f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows, "
            f"count(*) - count({col}) AS n_null, count(DISTINCT {col}) AS n_distinct, "
            f"CAST({blank} AS BIGINT) AS n_blank FROM {table}")


# One SELECT per (table, column) of the eight raw feeds.
RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _column_profile(table, field) for table, schema in RAW_TABLES.items() for field in schema.fields)
