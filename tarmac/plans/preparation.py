"""Preparation jobs: inspection, enrichment, cleaning and their audits.

These mirror the project's hand-offs: the semi-processed (enriched) flight
file, the clean flight file, the catalog table loaded from it, and the checks
run on each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import clean as clean_ops
from tarmac.operators import enrich as enrich_ops
from tarmac.operators import profile, validation
from tarmac.operators.sampling import sample_exact
from tarmac.plans.common import (clean_table, enriched_table, materialize, output_dir, sub)
from tarmac.sources import load_tables
from tarmac.sources.catalog import load_clean_table
from tarmac.sources.delimited import read_csv_typed, write_csv, write_large_csv
from tarmac.sources.tables import read_table, stored_schema


def raw_file_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout (column names, positions, types) and row counts of the three raw inputs."""
    layouts = [profile.table_layout(read_table(spark, data_dir, name), name,
                                    stored_schema(spark, data_dir, name))
               for name in ("raw_flights", "airports", "carriers")]
    return reduce(DataFrame.unionByName, layouts)


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw flight column."""
    return profile.null_profile(read_table(spark, data_dir, "raw_flights"))


def raw_month_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months present in the raw flight records."""
    return profile.distinct_values(read_table(spark, data_dir, "raw_flights"), "Month")


def min_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest raw arrival delay: shows whether -1000 is free to mark missing values."""
    return profile.column_min(read_table(spark, data_dir, "raw_flights"), "ArrDelay",
                              "min_arr_delay")


def invalid_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw Year/Month/DayofMonth combinations that are not calendar days."""
    return profile.invalid_dates(read_table(spark, data_dir, "raw_flights"))


def airport_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes listed more than once after tidying."""
    return enrich_ops.airport_code_collisions(read_table(spark, data_dir, "airports"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Store a table once as Parquet; text copies and results are made from that."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flight_enrichment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join raw flights to airport and carrier names and publish the enriched file.

    Writes headerless delimited text to ``out_dir/enriched`` and a copy with a
    header row to ``out_dir/enriched_with_header``, replacing earlier output.
    Both are compressed with gzip.
    """
    out = output_dir(spark, out_dir, "flight_enrichment")
    enriched = _stored(enriched_table(spark, data_dir), sub(out, "table"))
    write_large_csv(enriched, sub(out, "enriched"), header=False)
    write_large_csv(enriched, sub(out, "enriched_with_header"), header=True)
    return enriched


def flight_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the clean flight table and publish it as headerless delimited text (gzip)."""
    out = output_dir(spark, out_dir, "flight_cleaning")
    clean = _stored(clean_table(spark, data_dir), sub(out, "table"))
    write_large_csv(clean, sub(out, "clean"), header=False)
    return clean


DEVELOPMENT_SAMPLE_ROWS = 1_000


def enriched_sample(spark: SparkSession, data_dir: str, n: int = DEVELOPMENT_SAMPLE_ROWS, seed: int = 42,
                    out_dir: str | None = None) -> DataFrame:
    """A repeatable sample of exactly n enriched flights, written with and without header.

    If the enriched table has fewer rows the job fails before it writes anything.
    """
    out = output_dir(spark, out_dir, "enriched_sample")
    enriched = enriched_table(spark, data_dir)
    sample = materialize(sample_exact(enriched, n, seed))
    write_csv(sample, sub(out, "sample"), header=False, mode="overwrite")
    write_csv(sample, sub(out, "sample_with_header"), header=True, mode="overwrite")
    return sample


def carrier_names_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline names that survive enrichment."""
    return enrich_ops.carrier_names_in_use(enriched_table(spark, data_dir))


def enriched_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per enriched column, before any filling."""
    return profile.null_profile(enriched_table(spark, data_dir))


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after duplicate removal in cleaning."""
    return clean_ops.dedup_summary(enriched_table(spark, data_dir), clean_table(spark, data_dir))


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in markers per filled column of the clean table."""
    return clean_ops.sentinel_audit(clean_table(spark, data_dir))


def enrichment_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw flights dropped by enrichment, with the first failed check, written to a
    quarantine folder (``out_dir/rejects``, Parquet, replacing earlier output)."""
    t = load_tables(spark, data_dir)
    out = output_dir(spark, out_dir, "enrichment_rejects")
    rejects = enrich_ops.enrichment_rejects(t.raw_flights, t.airports, t.carriers)
    rejects.write.mode("overwrite").parquet(sub(out, "rejects"))
    return spark.read.parquet(sub(out, "rejects"))


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport and carrier codes the reference lists lack, with the flights they lose."""
    t = load_tables(spark, data_dir)
    return enrich_ops.unmatched_codes(t.raw_flights, t.airports, t.carriers)


def unknown_airport_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports that unknown codes may stand for, going by the flights' distance."""
    return enrich_ops.unknown_airport_corrections(read_table(spark, data_dir, "raw_flights"),
                                                  read_table(spark, data_dir, "airports"))


def flight_record_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flights whose own figures contradict each other, by check.  The flights themselves go
    to ``out_dir/quarantine`` with their ``FailedChecks`` (Parquet, replacing earlier output)."""
    raw = read_table(spark, data_dir, "raw_flights")
    (raw.withColumn("FailedChecks", validation.failed_checks()).where(F.size("FailedChecks") > 0)
     .write.mode("overwrite").parquet(sub(output_dir(spark, out_dir, "flight_record_validation"), "quarantine")))
    return validation.check_counts(raw)


def flight_table_load(spark: SparkSession, data_dir: str, table: str = "clean_flights",
                      location: str | None = None) -> DataFrame:
    """(Re)create the typed clean flight table in the catalog, load it, read it back."""
    return load_clean_table(spark, clean_table(spark, data_dir), table,
                            output_dir(spark, location, "flight_table"))


def clean_file_round_trip(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the clean table as delimited text with and without header and read both
    back by the declared schema.  Returns the rows read from the headerless copy;
    raises if the header copy reads back differently (compared by multiset
    fingerprint, one pass over each copy)."""
    out = output_dir(spark, out_dir, "clean_round_trip")
    clean = _stored(clean_table(spark, data_dir), sub(out, "table"))
    write_large_csv(clean, sub(out, "plain"), header=False)
    write_large_csv(clean, sub(out, "with_header"), header=True)
    plain = read_csv_typed(spark, sub(out, "plain"), schemas.CLEAN)
    with_header = read_csv_typed(spark, sub(out, "with_header"), schemas.CLEAN, header=True)
    if profile.table_fingerprint(plain).first() != profile.table_fingerprint(with_header).first():
        raise RuntimeError("the two delimited copies of the clean table differ")
    return plain



# Reference SQL (DuckDB): the clean rows as read back from delimited text, where
# an empty string becomes NULL.
CLEAN_FILE_ROUND_TRIP_SQL = clean_ops.CLEAN_FLIGHTS_CTE + """
SELECT Date, Month, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime,
       nullif(UniqueCarrier, '') AS UniqueCarrier, FlightNum, ActualElapsedTime, CRSElapsedTime,
       AirTime, ArrDelay, DepDelay, nullif(Origin, '') AS Origin, nullif(Dest, '') AS Dest,
       Distance, TaxiIn, TaxiOut, Cancelled, nullif(CancellationCode, '') AS CancellationCode,
       Diverted, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay,
       nullif(OriginAirport, '') AS OriginAirport, nullif(OriginCity, '') AS OriginCity,
       nullif(OriginState, '') AS OriginState, nullif(DestAirport, '') AS DestAirport,
       nullif(DestCity, '') AS DestCity, nullif(DestState, '') AS DestState,
       nullif(Description, '') AS Description, ArrDelayFlag
FROM clean"""
FLIGHT_TABLE_LOAD_SQL = clean_ops.FLIGHT_CLEANING_SQL
