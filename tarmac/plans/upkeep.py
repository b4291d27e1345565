"""Stored tables that are kept up to date as flights are delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import history
from tarmac.operators.clean import clean_flights, delivery_month
from tarmac.operators.joins import DEFAULT_BROADCAST_ROWS
from tarmac.plans.common import output_dir
from tarmac.sources import load_tables
from tarmac.sources.tables import read_table
from tarmac.sources.versions import commit, current_folders, new_folder

#: The one part of a table that is always replaced as a whole.
WHOLE = "all"


def _delivered(months: list[str]) -> Column:
    """Rows of these deliveries, as comparisons that reach the scan."""
    conditions = [F.lit(False)]
    for month in months:
        if month == "undated":
            conditions.append(F.col("Year").isNull() | F.col("Month").isNull())
        else:
            year, number = month.rsplit("-", 1)
            conditions.append((F.col("Year") == int(year)) & (F.col("Month") == int(number)))
    return reduce(lambda a, b: a | b, conditions)


def monthly_clean_refresh(spark: SparkSession, data_dir: str, deliveries: list[str] | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Replaces delivered months in the stored clean flight table; returns the whole table.

    ``deliveries`` are months such as '2008-01', by default all that the raw flights
    hold; other months stay as they are, and one without usable rows becomes empty.  Rows
    without year or month are a delivery called 'undated'.  All delivered months are
    cleaned in one pass and take effect together, or not at all if the run stops.
    """
    table_dir = output_dir(spark, out_dir, "clean_months")
    t = load_tables(spark, data_dir)
    if deliveries is None:
        months = t.raw_flights.select("Year", "Month").distinct().select(delivery_month()).distinct()
        deliveries = [r[0] for r in months.collect()]
    folder = new_folder(table_dir)
    (clean_flights(t.raw_flights.where(_delivered(deliveries)), t.airports, t.carriers, DEFAULT_BROADCAST_ROWS,
                   delivery_month().alias("delivery"))
     .write.partitionBy("delivery").parquet(folder))
    stored = spark.read.schema("delivery string").parquet(folder)
    present = {r[0] for r in stored.select("delivery").distinct().collect()}
    commit(spark, table_dir, {m: f"{folder}/delivery={m}" if m in present else None for m in deliveries})
    return read_clean_months(spark, table_dir)


def read_clean_months(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored clean flight table as the last finished refresh left it."""
    folders = list(current_folders(spark, table_dir).values())
    return (spark.read.schema(schemas.CLEAN).parquet(*folders) if folders
            else spark.createDataFrame([], schemas.CLEAN))


def add_to_history(spark: SparkSession, raw: DataFrame, history_dir: str) -> DataFrame:
    """Adds newly delivered flights to the stored daily summaries; returns these.

    Only the new flights and the small summaries are read.  A run that stops part-way
    changes nothing.
    """
    summaries = history.summarize_days(raw)
    stored = current_folders(spark, history_dir)
    if stored:
        summaries = history.merge_days(spark.read.schema(summaries.schema).parquet(stored[WHOLE])
                                       .unionByName(summaries))
    folder = new_folder(history_dir)
    summaries.write.parquet(folder)
    commit(spark, history_dir, {WHOLE: folder})
    return spark.read.schema(summaries.schema).parquet(folder)


def punctuality_history(spark: SparkSession, data_dir: str, spans: list[tuple[str, str]] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Flights, aircraft and typical delays of each airline over spans of days.

    ``spans`` are first and last days, by default every month with flights and the whole
    period.  The folder's flights are added to the summaries in ``out_dir``, which alone
    give the answer; ``add_to_history`` adds later deliveries.
    """
    stored = add_to_history(spark, read_table(spark, data_dir, "raw_flights"),
                            output_dir(spark, out_dir, "punctuality_history"))
    return history.over_spans(stored, spans)
