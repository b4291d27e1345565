"""Reports over the clean flight table.

Every report is one grouped aggregate: Spark computes partial aggregates next
to the scan and shuffles only one row per group and task, so hub airports and
the largest carrier cannot skew the shuffle.  All measures of a report are
computed in the same pass.

Several published report names do not say what they compute; the docstrings
state the exact meaning:

* operated_by_month / operated_by_weekday count flights that were not
  cancelled (published as the 'delays' reports); delayed_by_month /
  delayed_by_weekday count flights that really were late.
* 'Delayed' in the state reports means a late arrival or a late departure, so a
  cancelled flight that left late counts as both delayed and cancelled.
* The delay cause of a flight is its first positive cause column in a fixed
  order, not its largest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import delay_cause, is_delayed, percentage, sentinel_free
from tarmac.operators.clean import CLEAN_FLIGHTS_CTE

DELAYS = ["DepDelay", "ArrDelay"]
CAUSES = [c for c, _ in schemas.CAUSE_COLUMNS]


def _count() -> Column:
    return F.count(F.lit(1))


def _cancelled() -> Column:
    return F.col("Cancelled") == 1


# --- the project's nine published reports -------------------------------------

def airline_avg_delay(clean: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per airline name, by name ascending.

    Rows with either delay missing (-1000) are left out; early flights count
    with their negative delays.  Two codes sharing a name form one airline.
    """
    return (clean.where(sentinel_free(DELAYS))
            .groupBy(F.col("Description").alias("Airline"))
            .agg(F.avg("DepDelay").alias("AvgDepartureDelay"),
                 F.avg("ArrDelay").alias("AvgArrivalDelay"))
            .orderBy(F.col("Airline").asc_nulls_last()))


def cancellations_by_month(clean: DataFrame) -> DataFrame:
    """Cancelled flights (Cancelled = 1) per month."""
    return (clean.where(_cancelled()).groupBy("Month")
            .agg(_count().alias("TotalCancellations")).orderBy("Month"))


def cancellations_by_weekday(clean: DataFrame) -> DataFrame:
    """Cancelled flights (Cancelled = 1) per day of week (1 = Monday)."""
    return (clean.where(_cancelled()).groupBy("DayOfWeek")
            .agg(_count().alias("TotalCancellations")).orderBy("DayOfWeek"))


def operated_by_month(clean: DataFrame) -> DataFrame:
    """Flights not cancelled (Cancelled = 0) per month; an unknown flag is left out."""
    return (clean.where(F.col("Cancelled") == 0).groupBy("Month")
            .agg(_count().alias("TotalDelays")).orderBy("Month"))


def operated_by_weekday(clean: DataFrame) -> DataFrame:
    """Flights not known to be cancelled (Cancelled 0 or NULL) per day of week."""
    return (clean.where(F.coalesce(F.col("Cancelled"), F.lit(0)) == 0).groupBy("DayOfWeek")
            .agg(_count().alias("TotalDelays")).orderBy("DayOfWeek"))


def delay_cause_counts(clean: DataFrame, marker: int = schemas.DELAY_MISSING) -> DataFrame:
    """Flights per recorded delay cause, most frequent first.

    Rows where a cause column equals ``marker`` are left out; with the default
    marker (-1000) that removes nothing from clean data, since cause columns
    are filled with -1.  Flights without a positive cause are 'No Delay'.
    """
    return (clean.where(sentinel_free(CAUSES, marker))
            .groupBy(delay_cause().alias("DelayType"))
            .agg(_count().alias("Count"))
            .orderBy(F.desc("Count"), F.asc_nulls_last("DelayType")))


def _state_counts(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("OriginState")
            .agg(_count().alias("TotalFlights"),
                 F.count_if(is_delayed()).alias("DelayedFlights"),
                 F.count_if(_cancelled()).alias("CancelledFlights")))


def state_delay_rate(clean: DataFrame) -> DataFrame:
    """Flights, delayed flights, cancellations and delay rate (%) per origin state."""
    return (_state_counts(clean)
            .withColumn("DelayRate", percentage("DelayedFlights", "TotalFlights"))
            .orderBy(F.desc("DelayRate"), F.asc_nulls_last("OriginState")))


def top_delay_rate_states(clean: DataFrame, n: int = 20) -> DataFrame:
    """The n origin states with the highest delay rate (a top-n preview)."""
    return state_delay_rate(clean).limit(n)


def state_total_delays(clean: DataFrame) -> DataFrame:
    """Delayed flights per origin state, with flights and cancellations, most first."""
    return (_state_counts(clean)
            .withColumn("TotalDelays", F.col("DelayedFlights"))
            .orderBy(F.desc("TotalDelays"), F.asc_nulls_last("OriginState")))


def popular_destinations(clean: DataFrame) -> DataFrame:
    """Flights arriving per destination state, cancelled and diverted included."""
    return (clean.groupBy("DestState").agg(_count().alias("TotalFlights"))
            .orderBy(F.desc("TotalFlights"), F.asc_nulls_last("DestState")))


# --- further reports on the same table ----------------------------------------

def delayed_by_month(clean: DataFrame) -> DataFrame:
    """Flights that left or arrived late, per month (cancelled ones included)."""
    return (clean.where(is_delayed()).groupBy("Month")
            .agg(_count().alias("DelayedFlights")).orderBy("Month"))


def delayed_by_weekday(clean: DataFrame) -> DataFrame:
    """Flights that left or arrived late, per day of week."""
    return (clean.where(is_delayed()).groupBy("DayOfWeek")
            .agg(_count().alias("DelayedFlights")).orderBy("DayOfWeek"))


def arrival_status_by_airline(clean: DataFrame) -> DataFrame:
    """Share of each arrival status within each airline's flights.

    The window runs over the aggregated rows (airlines x statuses), not over
    flights.
    """
    per_airline = Window.partitionBy("Airline")
    return (clean.groupBy(F.col("Description").alias("Airline"), "ArrDelayFlag")
            .agg(_count().alias("Flights"))
            .withColumn("Share", percentage("Flights", F.sum("Flights").over(per_airline))))


def monthly_airline_delay(clean: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per month and airline name."""
    return (clean.where(sentinel_free(DELAYS))
            .groupBy("Month", F.col("Description").alias("Airline"))
            .agg(_count().alias("Flights"),
                 F.avg("DepDelay").alias("AvgDepartureDelay"),
                 F.avg("ArrDelay").alias("AvgArrivalDelay")))


def cancellation_reason(code: str | Column = "CancellationCode") -> Column:
    """Reason of a cancellation code; codes outside A-D are 'Unknown'."""
    c = F.col(code) if isinstance(code, str) else code
    expr = F.lit("Unknown")
    for k, v in reversed(list(schemas.CANCELLATION_REASONS.items())):
        expr = F.when(c == k, F.lit(v)).otherwise(expr)
    return expr


def cancellation_reasons_by_month(clean: DataFrame) -> DataFrame:
    """Cancellations per month and recorded code, with the code's reason."""
    return (clean.where(_cancelled()).groupBy("Month", "CancellationCode")
            .agg(_count().alias("Cancellations"))
            .select("Month", "CancellationCode", cancellation_reason().alias("Reason"),
                    "Cancellations"))


def route_traffic(clean: DataFrame) -> DataFrame:
    """Flights and mean arrival delay (recorded arrivals only) per directed route."""
    arr = F.when(F.col("ArrDelay") != schemas.DELAY_MISSING, F.col("ArrDelay"))
    return (clean.groupBy("Origin", "Dest")
            .agg(_count().alias("Flights"), F.avg(arr).alias("AvgArrDelay")))


def airport_movements(clean: DataFrame) -> DataFrame:
    """Departures, arrivals and their sum per airport code.

    Each flight becomes two (airport, direction) entries inside its task, and
    one partial aggregate counts both directions in a single pass.
    """
    ends = F.array(F.struct(F.col("Origin").alias("Airport"), F.lit(True).alias("dep")),
                   F.struct(F.col("Dest").alias("Airport"), F.lit(False).alias("dep")))
    return (clean.select(F.inline(ends))
            .groupBy("Airport")
            .agg(F.count_if("dep").alias("Departures"), F.count_if(~F.col("dep")).alias("Arrivals"))
            .withColumn("Movements", F.col("Departures") + F.col("Arrivals")))


def daily_operations(clean: DataFrame) -> DataFrame:
    """Flights, cancellations and delayed flights per stored Date text."""
    return (clean.groupBy("Date")
            .agg(_count().alias("Flights"),
                 F.count_if(_cancelled()).alias("Cancelled"),
                 F.count_if(is_delayed()).alias("Delayed")))


def departure_hour_delay(clean: DataFrame) -> DataFrame:
    """Mean departure delay per scheduled departure hour (hhmm div 100)."""
    return (clean.where(F.col("DepDelay") != schemas.DELAY_MISSING)
            .groupBy(F.floor(F.col("CRSDepTime") / 100).cast("int").alias("Hour"))
            .agg(_count().alias("Flights"), F.avg("DepDelay").alias("AvgDepDelay")))


def origin_taxi_out(clean: DataFrame) -> DataFrame:
    """Mean taxi-out minutes per departure airport, recorded values only."""
    return (clean.where(F.col("TaxiOut") != schemas.VALUE_MISSING)
            .groupBy("Origin")
            .agg(_count().alias("Flights"), F.avg("TaxiOut").alias("AvgTaxiOut")))


def cause_minutes_by_airline(clean: DataFrame) -> DataFrame:
    """Delay minutes per cause and airline, over recorded values."""
    names = ["CarrierMinutes", "WeatherMinutes", "NASMinutes", "SecurityMinutes",
             "LateAircraftMinutes"]
    sums = [F.coalesce(F.sum(F.when(F.col(c) != schemas.VALUE_MISSING, F.col(c))).cast("bigint"),
                       F.lit(0).cast("bigint")).alias(n)
            for c, n in zip(CAUSES, names)]
    return (clean.groupBy(F.col("Description").alias("Airline"))
            .agg(*sums, F.count_if(F.col("CarrierDelay") != schemas.VALUE_MISSING)
                 .alias("ReportedFlights")))


def state_cancellation_rate(clean: DataFrame) -> DataFrame:
    """Share of flights cancelled per origin state, highest first."""
    return (clean.groupBy("OriginState")
            .agg(_count().alias("TotalFlights"), F.count_if(_cancelled()).alias("CancelledFlights"))
            .withColumn("CancellationRate", percentage("CancelledFlights", "TotalFlights"))
            .orderBy(F.desc("CancellationRate"), F.asc_nulls_last("OriginState")))


def airline_state_delays(clean: DataFrame) -> DataFrame:
    """Flights, delayed flights and delay rate per airline and origin state."""
    return (clean.groupBy(F.col("Description").alias("Airline"), "OriginState")
            .agg(_count().alias("TotalFlights"), F.count_if(is_delayed()).alias("DelayedFlights"))
            .withColumn("DelayRate", percentage("DelayedFlights", "TotalFlights")))


def diverted_by_origin(clean: DataFrame) -> DataFrame:
    """Flights and diverted flights per departure airport."""
    return (clean.groupBy("Origin")
            .agg(_count().alias("TotalFlights"),
                 F.count_if(F.col("Diverted") == 1).alias("DivertedFlights")))


def distance_band_delay(clean: DataFrame, width: int = 250) -> DataFrame:
    """Flights, delayed flights and delay rate per distance band of ``width`` miles."""
    band = (F.floor(F.col("Distance") / F.lit(width)) * F.lit(width)).cast("int")
    return (clean.groupBy(band.alias("BandStart"))
            .agg(_count().alias("Flights"), F.count_if(is_delayed()).alias("DelayedFlights"))
            .withColumn("DelayRate", percentage("DelayedFlights", "Flights")))


# Minutes late at which an arrival stops counting as on time (the industry's
# 15-minute rule, also the threshold above which delay causes are reported).
ON_TIME_MINUTES = 15


def on_time_arrival_rate(clean: DataFrame, threshold: int = ON_TIME_MINUTES) -> DataFrame:
    """Share of recorded arrivals less than ``threshold`` minutes late, per airline.

    Flights without a recorded arrival (cancelled or diverted) are left out.
    Ordered by OnTimeRate descending, ties by Airline.
    """
    arrived = clean.where(F.col("ArrDelay") != schemas.DELAY_MISSING)
    return (arrived.groupBy(F.col("Description").alias("Airline"))
            .agg(_count().alias("Arrivals"),
                 F.count_if(F.col("ArrDelay") < threshold).alias("OnTimeArrivals"))
            .withColumn("OnTimeRate", percentage("OnTimeArrivals", "Arrivals"))
            .orderBy(F.desc("OnTimeRate"), F.asc_nulls_last("Airline")))


def airport_delay_rate(clean: DataFrame) -> DataFrame:
    """Flights, delayed flights, cancellations and delay rate per departure airport.

    The state reports group airports by state; this is the per-airport view,
    keyed by code with the airport's name.  A code listed under two names
    gives one row per name.  Ordered by DelayRate descending, ties by code.
    """
    return (clean.groupBy("Origin", "OriginAirport")
            .agg(_count().alias("TotalFlights"),
                 F.count_if(is_delayed()).alias("DelayedFlights"),
                 F.count_if(_cancelled()).alias("CancelledFlights"))
            .withColumn("DelayRate", percentage("DelayedFlights", "TotalFlights"))
            .orderBy(F.desc("DelayRate"), "Origin", F.asc_nulls_last("OriginAirport")))


def route_carrier_share(clean: DataFrame) -> DataFrame:
    """Each airline's share of the flights on every directed route (market share).

    The share window runs over the aggregated (route, airline) rows, so a busy
    route contributes one row per airline, not its flights.
    """
    per_route = Window.partitionBy("Origin", "Dest")
    return (clean.groupBy("Origin", "Dest", F.col("Description").alias("Airline"))
            .agg(_count().alias("Flights"))
            .withColumn("Share", percentage("Flights", F.sum("Flights").over(per_route))))


def weekday_hour_delay(clean: DataFrame) -> DataFrame:
    """Delay rate per day of week and scheduled departure hour, for schedule planning."""
    hour = F.floor(F.col("CRSDepTime") / 100).cast("int")
    return (clean.groupBy("DayOfWeek", hour.alias("Hour"))
            .agg(_count().alias("Flights"), F.count_if(is_delayed()).alias("DelayedFlights"))
            .withColumn("DelayRate", percentage("DelayedFlights", "Flights")))


# --- reference SQL (DuckDB) for each report ------------------------------------

_DELAYED = "(ArrDelay > 0 OR DepDelay > 0)"

AIRLINE_AVG_DELAY_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Description AS Airline, avg(DepDelay) AS AvgDepartureDelay, avg(ArrDelay) AS AvgArrivalDelay
FROM clean WHERE DepDelay <> -1000 AND ArrDelay <> -1000
GROUP BY Description ORDER BY Airline"""

CANCELLATIONS_BY_MONTH_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Month, count(*) AS TotalCancellations FROM clean WHERE Cancelled = 1
GROUP BY Month ORDER BY Month"""

CANCELLATIONS_BY_WEEKDAY_SQL = CLEAN_FLIGHTS_CTE + """
SELECT DayOfWeek, count(*) AS TotalCancellations FROM clean WHERE Cancelled = 1
GROUP BY DayOfWeek ORDER BY DayOfWeek"""

OPERATED_BY_MONTH_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Month, count(*) AS TotalDelays FROM clean WHERE Cancelled = 0
GROUP BY Month ORDER BY Month"""

OPERATED_BY_WEEKDAY_SQL = CLEAN_FLIGHTS_CTE + """
SELECT DayOfWeek, count(*) AS TotalDelays FROM clean WHERE coalesce(Cancelled, 0) = 0
GROUP BY DayOfWeek ORDER BY DayOfWeek"""

DELAY_CAUSE_COUNTS_SQL = CLEAN_FLIGHTS_CTE + """
SELECT DelayType, count(*) AS Count FROM (
  SELECT CASE WHEN CarrierDelay > 0 THEN 'Carrier Delay' WHEN WeatherDelay > 0 THEN 'Weather Delay'
              WHEN NASDelay > 0 THEN 'NAS Delay' WHEN SecurityDelay > 0 THEN 'Security Delay'
              WHEN LateAircraftDelay > 0 THEN 'Late Aircraft Delay' ELSE 'No Delay' END AS DelayType
  FROM clean
  WHERE CarrierDelay <> -1000 AND WeatherDelay <> -1000 AND NASDelay <> -1000
    AND SecurityDelay <> -1000 AND LateAircraftDelay <> -1000)
GROUP BY DelayType ORDER BY Count DESC, DelayType"""

_STATE_COUNTS = f"""
SELECT OriginState, count(*) AS TotalFlights,
       CAST(count_if({_DELAYED}) AS BIGINT) AS DelayedFlights,
       CAST(count_if(Cancelled = 1) AS BIGINT) AS CancelledFlights
FROM clean GROUP BY OriginState"""

STATE_DELAY_RATE_SQL = CLEAN_FLIGHTS_CTE + f"""
SELECT *, CAST(DelayedFlights AS DOUBLE) / TotalFlights * 100 AS DelayRate
FROM ({_STATE_COUNTS}) ORDER BY DelayRate DESC, OriginState NULLS LAST"""

TOP_DELAY_RATE_STATES_SQL = STATE_DELAY_RATE_SQL + " LIMIT 20"

STATE_TOTAL_DELAYS_SQL = CLEAN_FLIGHTS_CTE + f"""
SELECT *, DelayedFlights AS TotalDelays
FROM ({_STATE_COUNTS}) ORDER BY TotalDelays DESC, OriginState NULLS LAST"""

POPULAR_DESTINATIONS_SQL = CLEAN_FLIGHTS_CTE + """
SELECT DestState, count(*) AS TotalFlights FROM clean
GROUP BY DestState ORDER BY TotalFlights DESC, DestState NULLS LAST"""

DELAYED_BY_MONTH_SQL = CLEAN_FLIGHTS_CTE + f"""
SELECT Month, count(*) AS DelayedFlights FROM clean WHERE {_DELAYED}
GROUP BY Month ORDER BY Month"""

DELAYED_BY_WEEKDAY_SQL = CLEAN_FLIGHTS_CTE + f"""
SELECT DayOfWeek, count(*) AS DelayedFlights FROM clean WHERE {_DELAYED}
GROUP BY DayOfWeek ORDER BY DayOfWeek"""

ARRIVAL_STATUS_BY_AIRLINE_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Airline, ArrDelayFlag, Flights,
       CAST(Flights AS DOUBLE) / sum(Flights) OVER (PARTITION BY Airline) * 100 AS Share
FROM (SELECT Description AS Airline, ArrDelayFlag, count(*) AS Flights
      FROM clean GROUP BY Description, ArrDelayFlag)"""

MONTHLY_AIRLINE_DELAY_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Month, Description AS Airline, count(*) AS Flights,
       avg(DepDelay) AS AvgDepartureDelay, avg(ArrDelay) AS AvgArrivalDelay
FROM clean WHERE DepDelay <> -1000 AND ArrDelay <> -1000
GROUP BY Month, Description"""

CANCELLATION_REASONS_BY_MONTH_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Month, CancellationCode,
       CASE CancellationCode WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'NAS'
            WHEN 'D' THEN 'Security' ELSE 'Unknown' END AS Reason,
       count(*) AS Cancellations
FROM clean WHERE Cancelled = 1 GROUP BY Month, CancellationCode"""

ROUTE_TRAFFIC_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Origin, Dest, count(*) AS Flights,
       avg(CASE WHEN ArrDelay <> -1000 THEN ArrDelay END) AS AvgArrDelay
FROM clean GROUP BY Origin, Dest"""

AIRPORT_MOVEMENTS_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Airport, CAST(count_if(dep) AS BIGINT) AS Departures,
       CAST(count_if(NOT dep) AS BIGINT) AS Arrivals, CAST(count(*) AS BIGINT) AS Movements
FROM (SELECT Origin AS Airport, true AS dep FROM clean
      UNION ALL SELECT Dest, false FROM clean)
GROUP BY Airport"""

DAILY_OPERATIONS_SQL = CLEAN_FLIGHTS_CTE + f"""
SELECT Date, count(*) AS Flights, CAST(count_if(Cancelled = 1) AS BIGINT) AS Cancelled,
       CAST(count_if({_DELAYED}) AS BIGINT) AS Delayed
FROM clean GROUP BY Date"""

DEPARTURE_HOUR_DELAY_SQL = CLEAN_FLIGHTS_CTE + """
SELECT CAST(floor(CRSDepTime / 100) AS INTEGER) AS Hour, count(*) AS Flights,
       avg(DepDelay) AS AvgDepDelay
FROM clean WHERE DepDelay <> -1000 GROUP BY 1"""

ORIGIN_TAXI_OUT_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Origin, count(*) AS Flights, avg(TaxiOut) AS AvgTaxiOut
FROM clean WHERE TaxiOut <> -1 GROUP BY Origin"""

CAUSE_MINUTES_BY_AIRLINE_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Description AS Airline,
       CAST(coalesce(sum(CASE WHEN CarrierDelay <> -1 THEN CarrierDelay END), 0) AS BIGINT) AS CarrierMinutes,
       CAST(coalesce(sum(CASE WHEN WeatherDelay <> -1 THEN WeatherDelay END), 0) AS BIGINT) AS WeatherMinutes,
       CAST(coalesce(sum(CASE WHEN NASDelay <> -1 THEN NASDelay END), 0) AS BIGINT) AS NASMinutes,
       CAST(coalesce(sum(CASE WHEN SecurityDelay <> -1 THEN SecurityDelay END), 0) AS BIGINT) AS SecurityMinutes,
       CAST(coalesce(sum(CASE WHEN LateAircraftDelay <> -1 THEN LateAircraftDelay END), 0) AS BIGINT)
         AS LateAircraftMinutes,
       CAST(count_if(CarrierDelay <> -1) AS BIGINT) AS ReportedFlights
FROM clean GROUP BY Description"""

STATE_CANCELLATION_RATE_SQL = CLEAN_FLIGHTS_CTE + """
SELECT OriginState, TotalFlights, CancelledFlights,
       CAST(CancelledFlights AS DOUBLE) / TotalFlights * 100 AS CancellationRate
FROM (SELECT OriginState, count(*) AS TotalFlights,
             CAST(count_if(Cancelled = 1) AS BIGINT) AS CancelledFlights
      FROM clean GROUP BY OriginState)
ORDER BY CancellationRate DESC, OriginState NULLS LAST"""

AIRLINE_STATE_DELAYS_SQL = CLEAN_FLIGHTS_CTE + f"""
SELECT Airline, OriginState, TotalFlights, DelayedFlights,
       CAST(DelayedFlights AS DOUBLE) / TotalFlights * 100 AS DelayRate
FROM (SELECT Description AS Airline, OriginState, count(*) AS TotalFlights,
             CAST(count_if({_DELAYED}) AS BIGINT) AS DelayedFlights
      FROM clean GROUP BY Description, OriginState)"""

DIVERTED_BY_ORIGIN_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Origin, count(*) AS TotalFlights, CAST(count_if(Diverted = 1) AS BIGINT) AS DivertedFlights
FROM clean GROUP BY Origin"""

DISTANCE_BAND_DELAY_SQL = CLEAN_FLIGHTS_CTE + f"""
SELECT BandStart, Flights, DelayedFlights, CAST(DelayedFlights AS DOUBLE) / Flights * 100 AS DelayRate
FROM (SELECT CAST(floor(Distance / 250) * 250 AS INTEGER) AS BandStart, count(*) AS Flights,
             CAST(count_if({_DELAYED}) AS BIGINT) AS DelayedFlights
      FROM clean GROUP BY 1)"""

ON_TIME_ARRIVAL_RATE_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Airline, Arrivals, OnTimeArrivals, CAST(OnTimeArrivals AS DOUBLE) / Arrivals * 100 AS OnTimeRate
FROM (SELECT Description AS Airline, count(*) AS Arrivals,
             CAST(count_if(ArrDelay < 15) AS BIGINT) AS OnTimeArrivals
      FROM clean WHERE ArrDelay <> -1000 GROUP BY Description)
ORDER BY OnTimeRate DESC, Airline NULLS LAST"""

AIRPORT_DELAY_RATE_SQL = CLEAN_FLIGHTS_CTE + f"""
SELECT Origin, OriginAirport, TotalFlights, DelayedFlights, CancelledFlights,
       CAST(DelayedFlights AS DOUBLE) / TotalFlights * 100 AS DelayRate
FROM (SELECT Origin, OriginAirport, count(*) AS TotalFlights,
             CAST(count_if({_DELAYED}) AS BIGINT) AS DelayedFlights,
             CAST(count_if(Cancelled = 1) AS BIGINT) AS CancelledFlights
      FROM clean GROUP BY Origin, OriginAirport)
ORDER BY DelayRate DESC, Origin, OriginAirport NULLS LAST"""

WEEKDAY_HOUR_DELAY_SQL = CLEAN_FLIGHTS_CTE + f"""
SELECT DayOfWeek, Hour, Flights, DelayedFlights, CAST(DelayedFlights AS DOUBLE) / Flights * 100 AS DelayRate
FROM (SELECT DayOfWeek, CAST(floor(CRSDepTime / 100) AS INTEGER) AS Hour, count(*) AS Flights,
             CAST(count_if({_DELAYED}) AS BIGINT) AS DelayedFlights
      FROM clean GROUP BY 1, 2)"""

ROUTE_CARRIER_SHARE_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Origin, Dest, Airline, Flights,
       CAST(Flights AS DOUBLE) / sum(Flights) OVER (PARTITION BY Origin, Dest) * 100 AS Share
FROM (SELECT Origin, Dest, Description AS Airline, count(*) AS Flights
      FROM clean GROUP BY Origin, Dest, Description)"""
