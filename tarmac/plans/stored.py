"""Reports on clean flights that are stored already, so nothing is cleaned again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from tarmac import schemas
from tarmac.operators import reports
from tarmac.plans.common import output_dir, sub
from tarmac.plans.preparation import flight_cleaning, flight_table_load
from tarmac.session import materialize
from tarmac.sources.delimited import read_csv_positional, read_csv_typed, write_csv

FILE_REPORTS = {
    "airline_avg_delay": reports.airline_avg_delay,
    "delay_cause_counts": reports.delay_cause_counts,
    "cancellations_by_weekday": reports.cancellations_by_weekday,
    "cancellations_by_month": reports.cancellations_by_month,
    "state_delay_rate": reports.state_delay_rate,
    "state_total_delays": reports.state_total_delays,
    "popular_destinations": reports.popular_destinations,
}
#: Statements on the loaded table, which is called {table} in them.
TABLE_STATEMENTS = {
    "airline_avg_delay":
        "SELECT Description AS Airline, avg(DepDelay) AS AvgDepartureDelay, avg(ArrDelay) AS AvgArrivalDelay "
        "FROM {table} WHERE DepDelay <> -1000 AND ArrDelay <> -1000 GROUP BY Description ORDER BY Airline NULLS LAST",
    "cancellations_by_month":
        "SELECT Month, count(*) AS TotalCancellations FROM {table} WHERE Cancelled = 1 GROUP BY Month ORDER BY Month",
    "cancellations_by_weekday":
        "SELECT DayOfWeek, count(*) AS TotalCancellations FROM {table} WHERE Cancelled = 1 "
        "GROUP BY DayOfWeek ORDER BY DayOfWeek",
    "operated_by_month":
        "SELECT Month, count(*) AS TotalDelays FROM {table} WHERE Cancelled = 0 GROUP BY Month ORDER BY Month",
    "operated_by_weekday":
        "SELECT DayOfWeek, count(*) AS TotalDelays FROM {table} WHERE coalesce(Cancelled, 0) = 0 "
        "GROUP BY DayOfWeek ORDER BY DayOfWeek",
}


def long_form(report: DataFrame, name: str) -> DataFrame:
    """A report as rows of Report, GroupKey (its first column), Measure and Value."""
    key, *measures = report.columns
    values = F.array(*[F.struct(F.lit(m).alias("Measure"), F.col(m).cast("double").alias("Value")) for m in measures])
    return report.select(F.lit(name).alias("Report"), F.col(key).cast("string").alias("GroupKey"), F.inline(values))


def clean_file_reports(spark: SparkSession, data_dir: str, clean_file: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Seven reports on a clean flight file, each exported with a header row.

    ``clean_file`` is the headerless delimited text that ``flight_cleaning`` writes;
    without one that job runs first.  A row that stands in the file twice counts
    twice.  Each report replaces the folder of its name in ``out_dir``.
    """
    out = output_dir(spark, out_dir, "clean_file_reports")
    if clean_file is None:
        flight_cleaning(spark, data_dir, sub(out, "flights"))
        clean_file = sub(sub(out, "flights"), "clean")
    clean = read_csv_typed(spark, clean_file, schemas.CLEAN)
    return _exported({name: report(clean) for name, report in FILE_REPORTS.items()}, out, header=True)


def loaded_table_reports(spark: SparkSession, data_dir: str, table: str | None = None,
                         statements: dict[str, str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Results of named SQL statements on the loaded flight table, each exported.

    ``table`` is a catalog table that ``flight_table_load`` filled; without one that
    job runs first.  ``{table}`` in a statement stands for its name.  Each result
    replaces the folder of its name in ``out_dir``, in its order and without header.
    """
    out = output_dir(spark, out_dir, "loaded_table_reports")
    if table is None:
        table = "clean_flights"
        flight_table_load(spark, data_dir, table, sub(out, "flights"))
    chosen = TABLE_STATEMENTS if statements is None else statements
    return _exported({name: spark.sql(sql.replace("{table}", table)) for name, sql in chosen.items()},
                     out, header=False)


def inferred_clean_file(spark: SparkSession, data_dir: str, clean_file: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Column types that the values of a clean flight file suggest, and its missing values.

    ``clean_file`` is headerless delimited text as ``flight_cleaning`` writes it; without
    one that job runs first.  Columns get their names by position.
    """
    if clean_file is None:
        out = output_dir(spark, out_dir, "inferred_clean_file")
        flight_cleaning(spark, data_dir, out)
        clean_file = sub(out, "clean")
    flights = read_csv_positional(spark, clean_file, schemas.CLEAN_NAMES)
    # only text can be there and empty
    filled = [F.when(F.col(f.name) != "", 1) if isinstance(f.dataType, StringType) else F.col(f.name)
              for f in flights.schema.fields]
    counts = flights.agg(F.count("*").alias("rows"), *[F.count(c).alias(f"n{i}") for i, c in enumerate(filled, 1)])
    columns = [F.struct(F.lit(i).alias("Position"), F.lit(f.name).alias("ColumnName"),
                        F.lit(type_name(f.dataType)).alias("InferredType"),
                        (F.col("rows") - F.col(f"n{i}")).alias("MissingValues"))
               for i, f in enumerate(flights.schema.fields, 1)]
    return counts.select(F.inline(F.array(*columns)))


def type_name(kind: DataType) -> str:
    """A whole number beyond 64 bits is read as a decimal, but is a number like others."""
    return "double" if isinstance(kind, DecimalType) else kind.simpleString()


def _exported(results: dict[str, DataFrame], out: str, header: bool) -> DataFrame:
    parts = []
    for name, result in results.items():
        result = materialize(result)
        write_csv(result, sub(out, name), header=header, mode="overwrite")
        parts.append(long_form(result, name))
    return reduce(DataFrame.unionByName, parts)
