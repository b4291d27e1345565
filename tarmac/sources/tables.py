"""Typed readers for the input tables.

Every table is read against its declared schema, so no inference pass runs and
columnar formats only decode the columns a plan keeps.  Tables are stored as
Parquet by default; the session setting ``tarmac.input.format`` = ``csv``
switches every job to delimited text with a header row (``<name>.csv``, a file
or a folder of files), where empty fields and 'NA' are missing values.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac import schemas
from tarmac.sources.delimited import read_csv_header

FORMAT_SETTING = "tarmac.input.format"
FORMATS = ("parquet", "csv")


def input_format(spark: SparkSession) -> str:
    fmt = (spark.conf.get(FORMAT_SETTING, "parquet") or "parquet").lower()
    if fmt not in FORMATS:
        raise ValueError(f"{FORMAT_SETTING} must be one of {FORMATS}, not {fmt!r}")
    return fmt


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one stored table with its declared schema."""
    fmt = fmt or input_format(spark)
    schema = schemas.TABLE_SCHEMAS[name]
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return read_csv_header(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def stored_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Columns of a table's files as they are stored, whatever is declared."""
    fmt = input_format(spark)
    reader = spark.read.option("header", "true") if fmt == "csv" else spark.read
    return reader.format(fmt).load(table_path(data_dir, name, fmt)).schema


@dataclass(frozen=True)
class FlightTables:
    """The inputs of the cleaning and reporting jobs."""

    raw_flights: DataFrame
    airports: DataFrame
    carriers: DataFrame
    state_names: DataFrame | None = None
    state_shapes: DataFrame | None = None


def load_tables(spark: SparkSession, data_dir: str, with_states: bool = False) -> FlightTables:
    """Lazily bind the flight, airport and carrier tables of a data folder."""
    states = {}
    if with_states:
        states = {"state_names": read_table(spark, data_dir, "state_names"),
                  "state_shapes": read_table(spark, data_dir, "state_shapes")}
    return FlightTables(
        raw_flights=read_table(spark, data_dir, "raw_flights"),
        airports=read_table(spark, data_dir, "airports"),
        carriers=read_table(spark, data_dir, "carriers"),
        **states,
    )
