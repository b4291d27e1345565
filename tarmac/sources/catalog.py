"""Catalog tables: a typed, named clean flight table that reports query by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac import schemas


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_create(spark: SparkSession, name: str, schema: StructType, location: str,
                 fmt: str = "parquet") -> None:
    """Drop the table if present, then create it empty with the declared columns.

    The table's files live at ``location``; giving each load a fresh location
    means a rerun never sees files of an earlier, interrupted load.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} ({_ddl(schema)}) USING {fmt} "
              f"LOCATION '{location}'")


def table_load(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append rows to an existing table, matching columns by position."""
    df.write.insertInto(name, overwrite=False)


def view_query(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register a DataFrame under a view name and run SQL against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def load_clean_table(spark: SparkSession, clean: DataFrame, name: str, location: str) -> DataFrame:
    """Recreate the 35-column clean flight table, append the clean rows, read it back.

    Every load has a new folder below ``location``, which the recreated table
    points to, so files of earlier or interrupted loads are never part of it and
    exactly one copy of each row is visible.  Earlier folders are left to the user.
    """
    table_create(spark, name, schemas.CLEAN, f"{location.rstrip('/')}/load-{uuid.uuid4().hex[:12]}")
    table_load(spark, name, clean.select(schemas.CLEAN_NAMES))
    return spark.table(name)
