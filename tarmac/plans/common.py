"""Shared steps of the jobs: binding inputs, the clean table, publishing results."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.clean import clean_flights
from tarmac.operators.enrich import enrich_flights
from tarmac.session import materialize, work_dir
from tarmac.sources import load_tables
from tarmac.sources.delimited import write_csv


def enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return enrich_flights(t.raw_flights, t.airports, t.carriers)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return clean_flights(t.raw_flights, t.airports, t.carriers)


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir if out_dir else work_dir(spark, name)


def export_report(df: DataFrame, out_dir: str) -> DataFrame:
    """Publish a report as headerless comma-delimited text (replacing earlier
    output) and return the stored rows."""
    result = materialize(df)
    write_csv(result, out_dir, header=False, mode="overwrite")
    return result


def sub(path: str, name: str) -> str:
    return posixpath.join(path.rstrip("/"), name)
