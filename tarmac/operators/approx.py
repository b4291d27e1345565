"""Distinct counts, quantiles and heavy routes for very large flight data.

Quantiles use Spark's mergeable percentile summaries: each task builds a
fixed-size summary per group and only the summaries are shuffled and merged,
so memory per group stays bounded however many rows an airline holds.

Distinct counts are exact by default, computed in two aggregation levels:
first one row per (group, value) pair, shuffled by the pair (so no group can
skew a task), then a count per group.  The pairs are bounded by fleet size and
airport count, so this costs about as much as a sketch and has no error; a
HyperLogLog++ sketch is used instead when ``rsd`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.clean import CLEAN_FLIGHTS_CTE

# Quantile accuracy: the rank error is at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def rows_and_distinct(df: DataFrame, group: str, value: str, rows_name: str,
                      distinct_name: str, rsd: float | None = None) -> DataFrame:
    """Rows per group and the number of distinct non-NULL ``value`` in each group."""
    if rsd is not None:
        return df.groupBy(group).agg(F.count(F.lit(1)).alias(rows_name),
                                     F.approx_count_distinct(value, rsd).alias(distinct_name))
    pairs = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__rows"))
    return pairs.groupBy(group).agg(F.sum("__rows").alias(rows_name),
                                    F.count(value).alias(distinct_name))


def distinct_aircraft_per_airline(raw_flights: DataFrame, rsd: float | None = None) -> DataFrame:
    """Flights and distinct tail numbers per carrier code, from raw records."""
    return rows_and_distinct(raw_flights.where(F.col("UniqueCarrier").isNotNull()),
                             "UniqueCarrier", "TailNum", "Flights", "Aircraft", rsd)


def arrival_delay_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of recorded arrival delays per airline."""
    q = F.percentile_approx("ArrDelay", [0.5, 0.9], accuracy)
    return (clean.where(F.col("ArrDelay") != schemas.DELAY_MISSING)
            .groupBy(F.col("Description").alias("Airline"))
            .agg(F.count(F.lit(1)).alias("Flights"), q.alias("q"))
            .select("Airline", "Flights", F.col("q")[0].cast("int").alias("P50ArrDelay"),
                    F.col("q")[1].cast("int").alias("P90ArrDelay")))


def top_routes(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k most flown directed routes with their flight counts.

    Route counts come from a partial aggregate per task, so the shuffle holds
    at most one row per route and task; the number of routes is bounded by
    the square of the number of airports, not by the number of flights.  The
    counts are therefore exact, which satisfies any approximation bound.
    """
    return (clean.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("Flights"))
            .orderBy(F.desc("Flights"), "Origin", "Dest").limit(k))


def distinct_destinations_by_state(clean: DataFrame, rsd: float | None = None) -> DataFrame:
    """Flights and distinct destination airports per origin state."""
    return rows_and_distinct(clean, "OriginState", "Dest", "Flights", "Destinations", rsd)


# Exact reference SQL; the estimates must lie within the stated error of it.
DISTINCT_AIRCRAFT_EXACT_SQL = """
SELECT UniqueCarrier, count(*) AS Flights, count(DISTINCT TailNum) AS Aircraft
FROM raw_flights WHERE UniqueCarrier IS NOT NULL GROUP BY UniqueCarrier"""
DISTINCT_DESTINATIONS_EXACT_SQL = CLEAN_FLIGHTS_CTE + """
SELECT OriginState, count(*) AS Flights, count(DISTINCT Dest) AS Destinations
FROM clean GROUP BY OriginState"""
TOP_ROUTES_EXACT_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Origin, Dest, count(*) AS Flights FROM clean GROUP BY Origin, Dest"""
ARRIVAL_DELAYS_SQL = CLEAN_FLIGHTS_CTE + """
SELECT Description AS Airline, ArrDelay FROM clean WHERE ArrDelay <> -1000"""
