"""Delivering the derived tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_database_rows(df: DataFrame, max_decimal_digits: int = 38) -> DataFrame:
    """Amount columns wider than the database's decimals become exact text."""
    cols = []
    for f in df.schema.fields:
        wide = isinstance(f.dataType, T.DecimalType) and f.dataType.precision > max_decimal_digits
        cols.append(F.col(f.name).cast("string").alias(f.name) if wide else F.col(f.name))
    return df.select(*cols)


def publish_jdbc(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    max_decimal_digits: int = 38,
    mode: str = "overwrite",
) -> None:
    """Write each table to the database under its name; each write is its own transaction."""
    for name, df in tables.items():
        as_database_rows(df, max_decimal_digits).write.jdbc(url, name, mode=mode, properties=properties)
