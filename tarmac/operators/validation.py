"""Whether a flight record's own figures agree with one another."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import build_date, calendar_day, clock_minutes


def checks() -> dict[str, tuple[Column, Column]]:
    """By name: which rows a check covers, and what must hold there."""
    day = calendar_day(build_date())
    causes = [c for c, _ in schemas.CAUSE_COLUMNS]

    def filled(*columns: str) -> Column:
        return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])

    def same_clock(actual: str, planned: str, delay: str) -> tuple[Column, Column]:
        off = clock_minutes(planned) + F.col(delay) - clock_minutes(actual)
        return filled(actual, planned, delay), off % 1440 == 0

    return {
        "weekday": (filled("DayOfWeek") & day.isNotNull(), F.weekday(day) + 1 == F.col("DayOfWeek")),
        "elapsed": (filled("ActualElapsedTime", "TaxiOut", "AirTime", "TaxiIn"),
                    F.col("ActualElapsedTime") == F.col("TaxiOut") + F.col("AirTime") + F.col("TaxiIn")),
        "departure": same_clock("DepTime", "CRSDepTime", "DepDelay"),
        "arrival": same_clock("ArrTime", "CRSArrTime", "ArrDelay"),
        "causes": (filled("ArrDelay", *causes), reduce(add, map(F.col, causes)) == F.col("ArrDelay")),
        "arrived": ((F.col("Cancelled") == 0) & (F.col("Diverted") == 0), F.col("ArrDelay").isNotNull()),
        "reason": (F.col("Cancelled") == 1, F.coalesce(F.col("CancellationCode") != "", F.lit(False))),
    }


def failed_checks() -> Column:
    """Names of the checks that a raw flight fails, as an array."""
    return F.array_compact(F.array(*[F.when(covers & ~holds, name) for name, (covers, holds) in checks().items()]))


def check_counts(raw: DataFrame) -> DataFrame:
    """Covered and failing flights of each check, in one pass over the flights."""
    counts = [F.struct(F.lit(name).alias("CheckName"), F.count_if(covers).alias("CheckedFlights"),
                       F.count_if(covers & ~holds).alias("FailedFlights")) for name, (covers, holds) in checks().items()]
    return raw.agg(F.array(*counts).alias("checks")).select(F.inline("checks"))


FLIGHT_RECORD_VALIDATION_SQL = """
WITH f AS (SELECT *, try_cast(format('{:04d}-{:02d}-{:02d}', Year, Month, DayofMonth) AS DATE) AS day FROM raw_flights),
checked AS (
  SELECT 'weekday' AS CheckName, isodow(day) = DayOfWeek AS ok FROM f
  UNION ALL SELECT 'elapsed', ActualElapsedTime = TaxiOut + AirTime + TaxiIn FROM f
  UNION ALL SELECT 'departure', (DepTime // 100 * 60 + DepTime % 100 - CRSDepTime // 100 * 60 - CRSDepTime % 100
                                 - DepDelay) % 1440 = 0 FROM f
  UNION ALL SELECT 'arrival', (ArrTime // 100 * 60 + ArrTime % 100 - CRSArrTime // 100 * 60 - CRSArrTime % 100
                               - ArrDelay) % 1440 = 0 FROM f
  UNION ALL SELECT 'causes', CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay = ArrDelay FROM f
  UNION ALL SELECT 'arrived', ArrDelay IS NOT NULL FROM f WHERE Cancelled = 0 AND Diverted = 0
  UNION ALL SELECT 'reason', coalesce(CancellationCode, '') <> '' FROM f WHERE Cancelled = 1)
SELECT CheckName, count(ok) AS CheckedFlights, count_if(NOT ok) AS FailedFlights FROM checked GROUP BY CheckName"""
