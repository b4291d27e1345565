"""Removing and finding repeats in large tables whose rows are mostly unique.

Comparing rows needs equal ones in one place, and moving a large table there costs far
more than its few repeats are worth.  So only a hash of each row is moved; rows whose
hash no other row has are unique, and just the rest is compared whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize

#: Tables of at most this many rows are compared whole at once.
SMALL_TABLE_ROWS = 1_000_000
#: Most hashes of repeats that are sent to every task (about 64 bytes of memory each).
#: A table with more consists of repeats to a good part and is compared whole too.
MOST_SHARED_HASHES = 4_000_000


def shared_hashes(df: DataFrame, columns: list[str]) -> DataFrame | None:
    """Hashes (``shared``) of ``columns`` that several rows have, to be broadcast;
    None if it is better to compare the whole table."""
    if df.count() <= SMALL_TABLE_ROWS:
        return None
    shared = materialize(df.groupBy(F.xxhash64(*columns).alias("shared")).agg(F.count("*").alias("n"))
                         .where("n > 1").select("shared"))
    return F.broadcast(shared) if shared.count() <= MOST_SHARED_HASHES else None


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each different row once, like ``df.distinct()``."""
    shared = shared_hashes(df, df.columns)
    if shared is None:
        return df.distinct()
    same = F.xxhash64(*df.columns) == shared["shared"]
    return df.join(shared, same, "left_anti").union(df.join(shared, same, "left_semi").distinct())


def possible_repeats(df: DataFrame, columns: list[str]) -> DataFrame:
    """All rows that agree with another one in ``columns``, and maybe some that do not."""
    shared = shared_hashes(df, columns)
    return df if shared is None else df.join(shared, F.xxhash64(*columns) == shared["shared"], "left_semi")
