"""Dimension joins with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DecimalType, MapType, StringType,
                               StructType)

# Largest dimension shipped whole to every task: at most this many rows and
# this many bytes of column data.  Above either bound the join is left to
# Spark's shuffle join (with AQE's skew handling).
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: text and binary by length, nested values by their
    JSON text, decimals as 16 bytes and other values as 8."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (StringType, BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            parts.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        elif isinstance(f.dataType, DecimalType):
            parts.append(F.lit(16))
        else:
            parts.append(F.lit(8))
    total = F.lit(0)
    for p in parts:
        total = total + p
    return total.cast("bigint")


def fits_broadcast(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` is proven small: at most ``max_rows`` rows and ``max_bytes``.

    One bounded job: it reads at most max_rows + 1 rows and sums their sizes.
    """
    if max_rows is None:
        return False
    rows, size = (df.limit(max_rows + 1)
                  .agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)))
                  .first())
    return rows <= max_rows and size <= max_bytes


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast for a side proven small; otherwise Spark plans a shuffle join."""
    return F.broadcast(df) if small else df
