"""Cleaning: from raw flights to the 35-column clean flight table.

The clean table is the input of every report and model.  Missing values are
replaced by stand-in markers, rows equal in every column are kept once, and
two columns are derived: the flight Date as text and the arrival status
ArrDelayFlag.

Plan shape: the duplicate removal is the only shuffle of flight rows.  It runs on the raw-side
columns (codes normalised, markers filled, TailNum dropped) before the
dimension joins, together with duplicate-free dimensions; the resulting set of
rows is the same as removing duplicates from the joined rows, but the shuffle
carries no airport or carrier names.  Of large tables only hashes are shuffled,
and the few rows that share one (see ``operators.repeats``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import arrival_status, build_date, fill_sentinels
from tarmac.operators.enrich import (ENRICHED_NAMES, Dimensions, RAW_NAMES,
                                     normalize_flight_codes)
from tarmac.operators.joins import DEFAULT_BROADCAST_ROWS
from tarmac.operators.repeats import distinct_rows

CLEAN_NAMES = schemas.CLEAN_NAMES
RAW_KEPT = [c for c in RAW_NAMES if c != "TailNum"]


def delivery_month() -> Column:
    """The month that a raw flight is delivered with, such as '2008-01'."""
    return F.coalesce(F.concat(F.col("Year").cast("string"), F.lit("-"), F.lpad(F.col("Month").cast("string"), 2, "0")),
                      F.lit("undated"))


def finish_clean(filled_distinct: DataFrame, *more: Column) -> DataFrame:
    """Derive Date and ArrDelayFlag and lay the columns out in clean order."""
    return filled_distinct.select(
        build_date().alias("Date"),
        *[c for c in ENRICHED_NAMES if c not in ("Year", "DayofMonth")],
        arrival_status().alias("ArrDelayFlag"), *more,
    )


def clean_enriched(enriched: DataFrame) -> DataFrame:
    """Clean already-enriched rows: fill markers, remove repeats, derive columns."""
    return finish_clean(fill_sentinels(enriched).distinct())


def prepare_raw(flights: DataFrame) -> DataFrame:
    """Raw-side part of the clean row: codes normalised, markers filled, TailNum gone."""
    return fill_sentinels(normalize_flight_codes(flights).select(RAW_KEPT))


def clean_flights(flights: DataFrame, airports: DataFrame, carriers: DataFrame,
                  broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS, *more: Column) -> DataFrame:
    """The clean flight table from the raw inputs, in one lazy plan.

    Repeats in a large flight table are looked for at once.

    ``more`` are further columns of the enriched rows to add at the end.
    """
    dims = Dimensions(airports, carriers, broadcast_rows, distinct=True)
    distinct_raw = distinct_rows(prepare_raw(flights))
    return finish_clean(dims.join(distinct_raw).select(ENRICHED_NAMES), *more)


def dedup_summary(enriched: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows entering and leaving duplicate removal."""
    sides = (enriched.select(F.lit(True).alias("entering"))
             .unionByName(clean.select(F.lit(False).alias("entering"))))
    return (sides.agg(F.count_if("entering").alias("RowsIn"),
                      F.count_if(~F.col("entering")).alias("RowsOut"))
            .withColumn("RowsRemoved", F.col("RowsIn") - F.col("RowsOut")))


def sentinel_audit(clean: DataFrame) -> DataFrame:
    """Per filled column, how many clean values are stand-in markers.

    One aggregate pass computes all fifteen counts; the wide row is then turned
    into fifteen rows.
    """
    counts = clean.agg(*[
        F.count_if(F.col(c) == F.lit(schemas.SENTINELS[c])).alias(c)
        for c in schemas.SENTINEL_AUDIT_ORDER
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(str(schemas.SENTINELS[c])).alias("marker"),
                 F.col(c).alias("rows_marked"))
        for c in schemas.SENTINEL_AUDIT_ORDER
    ])
    return counts.select(F.inline(rows))


# Reference SQL (DuckDB dialect) for the enriched and clean flight tables, over
# views raw_flights, airports and carriers.  Other reference queries extend it.
ENRICHED_FLIGHTS_CTE = """
WITH enriched AS (
  SELECT f.Year, f.Month, f.DayofMonth, f.DayOfWeek, f.DepTime, f.CRSDepTime, f.ArrTime,
         f.CRSArrTime, f.UniqueCarrier, f.FlightNum, f.ActualElapsedTime, f.CRSElapsedTime,
         f.AirTime, f.ArrDelay, f.DepDelay,
         upper(trim(f.Origin, ' ' || chr(9))) AS Origin,
         upper(trim(f.Dest, ' ' || chr(9))) AS Dest,
         f.Distance, f.TaxiIn, f.TaxiOut, f.Cancelled, f.CancellationCode, f.Diverted,
         f.CarrierDelay, f.WeatherDelay, f.NASDelay, f.SecurityDelay, f.LateAircraftDelay,
         o.airport AS OriginAirport, o.city AS OriginCity, o.state AS OriginState,
         d.airport AS DestAirport, d.city AS DestCity, d.state AS DestState,
         c.Description
  FROM raw_flights f
  JOIN airports o ON upper(trim(f.Origin, ' ' || chr(9))) = upper(trim(o.iata, ' ' || chr(9)))
  JOIN airports d ON upper(trim(f.Dest, ' ' || chr(9))) = upper(trim(d.iata, ' ' || chr(9)))
  JOIN carriers c ON f.UniqueCarrier = c.Code
  WHERE o.city IS NOT NULL AND d.city IS NOT NULL
)
"""

CLEAN_FLIGHTS_CTE = ENRICHED_FLIGHTS_CTE + """,
filled AS (
  SELECT DISTINCT Year, Month, DayofMonth, DayOfWeek,
         coalesce(DepTime, -1) AS DepTime, CRSDepTime, coalesce(ArrTime, -1) AS ArrTime,
         CRSArrTime, UniqueCarrier, FlightNum,
         coalesce(ActualElapsedTime, -1) AS ActualElapsedTime,
         coalesce(CRSElapsedTime, -1) AS CRSElapsedTime, coalesce(AirTime, -1) AS AirTime,
         coalesce(ArrDelay, -1000) AS ArrDelay, coalesce(DepDelay, -1000) AS DepDelay,
         Origin, Dest, Distance, coalesce(TaxiIn, -1) AS TaxiIn, coalesce(TaxiOut, -1) AS TaxiOut,
         Cancelled, coalesce(CancellationCode, 'N/A') AS CancellationCode, Diverted,
         coalesce(CarrierDelay, -1) AS CarrierDelay, coalesce(WeatherDelay, -1) AS WeatherDelay,
         coalesce(NASDelay, -1) AS NASDelay, coalesce(SecurityDelay, -1) AS SecurityDelay,
         coalesce(LateAircraftDelay, -1) AS LateAircraftDelay,
         OriginAirport, OriginCity, OriginState, DestAirport, DestCity, DestState, Description
  FROM enriched
),
clean AS (
  SELECT CAST(Year AS VARCHAR) || '-' || lpad(CAST(Month AS VARCHAR), 2, '0') || '-'
           || lpad(CAST(DayofMonth AS VARCHAR), 2, '0') AS Date,
         Month, DayOfWeek, DepTime, CRSDepTime, ArrTime, CRSArrTime, UniqueCarrier, FlightNum,
         ActualElapsedTime, CRSElapsedTime, AirTime, ArrDelay, DepDelay, Origin, Dest, Distance,
         TaxiIn, TaxiOut, Cancelled, CancellationCode, Diverted, CarrierDelay, WeatherDelay,
         NASDelay, SecurityDelay, LateAircraftDelay, OriginAirport, OriginCity, OriginState,
         DestAirport, DestCity, DestState, Description,
         CASE WHEN ArrDelay = -1000 THEN 'Cancelled' WHEN ArrDelay = 0 THEN 'On-time'
              WHEN ArrDelay < 0 THEN 'Early' WHEN ArrDelay > 0 THEN 'Delayed'
              ELSE 'Unknown' END AS ArrDelayFlag
  FROM filled
)
"""

FLIGHT_ENRICHMENT_SQL = ENRICHED_FLIGHTS_CTE + "SELECT * FROM enriched"
FLIGHT_CLEANING_SQL = CLEAN_FLIGHTS_CTE + "SELECT * FROM clean"
DEDUP_SUMMARY_SQL = CLEAN_FLIGHTS_CTE + """
SELECT (SELECT count(*) FROM enriched) AS RowsIn, (SELECT count(*) FROM clean) AS RowsOut,
       (SELECT count(*) FROM enriched) - (SELECT count(*) FROM clean) AS RowsRemoved
"""
SENTINEL_AUDIT_SQL = CLEAN_FLIGHTS_CTE + """
SELECT column_name, marker, CAST(rows_marked AS BIGINT) AS rows_marked FROM (
  SELECT 'ArrDelay' AS column_name, '-1000' AS marker, count_if(ArrDelay = -1000) AS rows_marked FROM clean
  UNION ALL SELECT 'DepDelay', '-1000', count_if(DepDelay = -1000) FROM clean
  UNION ALL SELECT 'DepTime', '-1', count_if(DepTime = -1) FROM clean
  UNION ALL SELECT 'ArrTime', '-1', count_if(ArrTime = -1) FROM clean
  UNION ALL SELECT 'ActualElapsedTime', '-1', count_if(ActualElapsedTime = -1) FROM clean
  UNION ALL SELECT 'CRSElapsedTime', '-1', count_if(CRSElapsedTime = -1) FROM clean
  UNION ALL SELECT 'AirTime', '-1', count_if(AirTime = -1) FROM clean
  UNION ALL SELECT 'TaxiIn', '-1', count_if(TaxiIn = -1) FROM clean
  UNION ALL SELECT 'TaxiOut', '-1', count_if(TaxiOut = -1) FROM clean
  UNION ALL SELECT 'CarrierDelay', '-1', count_if(CarrierDelay = -1) FROM clean
  UNION ALL SELECT 'WeatherDelay', '-1', count_if(WeatherDelay = -1) FROM clean
  UNION ALL SELECT 'NASDelay', '-1', count_if(NASDelay = -1) FROM clean
  UNION ALL SELECT 'SecurityDelay', '-1', count_if(SecurityDelay = -1) FROM clean
  UNION ALL SELECT 'LateAircraftDelay', '-1', count_if(LateAircraftDelay = -1) FROM clean
  UNION ALL SELECT 'CancellationCode', 'N/A', count_if(CancellationCode = 'N/A') FROM clean
)
"""
