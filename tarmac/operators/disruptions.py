"""Where and when flights are disrupted, and how delays travel on with the aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import calendar_day, clock_minutes, is_delayed, normalize_code, percentage, timed
from tarmac.operators.repeats import possible_repeats
from tarmac.operators.reports import cancellation_reason
from tarmac.session import materialize

#: Tail numbers that stand for an unknown aircraft.
NO_AIRCRAFT = ("", "0", "UNKNOW")
FLIGHT_KEY = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime"]


def airline_monthly_cancellation_rate(clean: DataFrame) -> DataFrame:
    """Flights, cancellations and cancellation rate per airline and month."""
    return (clean.groupBy(F.col("Description").alias("Airline"), "Month")
            .agg(F.count("*").alias("TotalFlights"), F.count_if(F.col("Cancelled") == 1).alias("CancelledFlights"))
            .withColumn("CancellationRate", percentage("CancelledFlights", "TotalFlights")))


def cause_minutes_by_month(clean: DataFrame) -> DataFrame:
    """Delay minutes of each cause per month, and its share of the month's minutes.

    Missing minutes (-1) are left out; the share is NULL in a month without delays.
    """
    zero = F.lit(0).cast("bigint")
    sums = [F.coalesce(F.sum(F.when(F.col(c) != schemas.VALUE_MISSING, F.col(c))), zero).alias(c)
            for c, _ in schemas.CAUSE_COLUMNS]
    months = clean.groupBy("Month").agg(*sums)
    total = sum((F.col(c) for c, _ in schemas.CAUSE_COLUMNS), zero)
    causes = F.array(*[F.struct(F.lit(label).alias("DelayType"), F.col(c).alias("Minutes"))
                       for c, label in schemas.CAUSE_COLUMNS])
    return (months.select("Month", total.alias("total"), F.inline(causes))
            .select("Month", "DelayType", "Minutes", percentage("Minutes", "total").alias("Share")))


def airport_worst_cancellation_day(clean: DataFrame) -> DataFrame:
    """The day with the most cancellations at each departure airport, and their main reason.

    Ties go to the earliest day and to the first reason in the alphabet; airports
    without cancellations are left out.
    """
    names = [*schemas.CANCELLATION_REASONS.values(), "Unknown"]
    cancelled = F.col("Cancelled") == 1
    counts = [F.struct((-F.count_if(cancelled & (cancellation_reason() == name))).alias("n"),
                       F.lit(name).alias("name")) for name in names]
    days = (clean.groupBy("Origin", "Date")
            .agg(F.count("*").alias("Flights"), F.count_if(cancelled).alias("CancelledFlights"),
                 F.array_min(F.array(*counts))["name"].alias("MainReason"))
            .where("CancelledFlights > 0"))
    worst = F.min(F.struct(-F.col("CancelledFlights"), "Date", "Flights", "CancelledFlights", "MainReason"))
    return (days.groupBy(F.col("Origin").alias("Airport")).agg(worst.alias("w"))
            .select("Airport", "w.Date", "w.Flights", "w.CancelledFlights", "w.MainReason"))


def route_clock_difference(clean: DataFrame) -> DataFrame:
    """Minutes by which the clock at a route's destination is ahead, from the timetable.

    Each flight's scheduled times and duration give a difference between -719 and
    720 minutes; the most frequent one counts, then the one nearest 0, then the
    negative one.  Times that are missing or no times of day are left out.
    """
    ahead = clock_minutes("CRSArrTime") - clock_minutes("CRSDepTime") - F.col("CRSElapsedTime")
    shifted = (F.pmod(ahead + 719, F.lit(1440)) - 719).cast("int").alias("d")
    best = F.min(F.struct((-F.col("n")).alias("n"), F.abs("d").alias("size"), "d"))
    return (clean.where(timed()).groupBy("Origin", "Dest", shifted).agg(F.count("*").alias("n"))
            .groupBy("Origin", "Dest").agg(F.sum("n").alias("Flights"), best.alias("b"))
            .select("Origin", "Dest", F.col("b.d").alias("ClockDifference"), "Flights",
                    (-F.col("b.n")).alias("AgreeingFlights")))


def conflicting_flight_records(raw: DataFrame) -> DataFrame:
    """Flights that were delivered more than once with different values.

    Rows with the same date, carrier, number, route and scheduled departure are one
    flight; repeats of a whole row are one record.  ``DifferingColumns`` names the
    columns in which the records differ.
    """
    flights = raw.withColumns({c: normalize_code(c) for c in ("Origin", "Dest")}).dropna(subset=FLIGHT_KEY)
    records = possible_repeats(flights, FLIGHT_KEY).distinct()
    rest = [c for c, _ in schemas.RAW_FLIGHT_COLUMNS if c not in FLIGHT_KEY]
    differs = [F.when((F.min(c) != F.max(c)) | F.count(c).between(1, F.count("*") - 1), F.lit(c)) for c in rest]
    return (records.groupBy(*FLIGHT_KEY)
            .agg(F.count("*").alias("Records"), F.concat_ws(",", *differs).alias("DifferingColumns"))
            .where("Records > 1"))


def aircraft_legs(raw: DataFrame, minutes: list[str]) -> DataFrame:
    """The legs of known aircraft, each once, with its largest value of each delay column.

    Cancelled flights and unknown aircraft are left out: under one placeholder they
    would form one huge group.
    """
    return (raw.where(~F.col("Cancelled").eqNullSafe(1) & F.col("TailNum").isNotNull()
                      & ~F.col("TailNum").isin(*NO_AIRCRAFT))
            .groupBy("TailNum", "Year", "Month", "DayofMonth", "CRSDepTime", "FlightNum",
                     normalize_code("Origin").alias("Origin"), normalize_code("Dest").alias("Dest"))
            .agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in minutes]))


def aircraft_day() -> WindowSpec:
    """An aircraft's legs on one day, by scheduled departure."""
    return (Window.partitionBy("TailNum", "Year", "Month", "DayofMonth")
            .orderBy("CRSDepTime", "FlightNum", "Origin", "Dest"))


def route_delay_propagation(raw: DataFrame) -> DataFrame:
    """Late-aircraft minutes that a route's flights pass on to the aircraft's next leg.

    A leg is followed if the very next one leaves from where it arrived.
    """
    late = "LateAircraftDelay"
    return (aircraft_legs(raw, [late])
            .select("Origin", "Dest", F.lead("Origin").over(aircraft_day()).alias("next"),
                    F.lead(late).over(aircraft_day()).alias("passed"))
            .where(F.col("next") == F.col("Dest")).groupBy("Origin", "Dest")
            .agg(F.count("*").alias("FollowedLegs"), F.count_if(F.col("passed") > 0).alias("DelayedNextLegs"),
                 F.sum("passed").alias("PassedMinutes")))


def delay_root_causes(raw: DataFrame) -> DataFrame:
    """Where and why the delays began that aircraft carried into later legs.

    A late leg goes back to the last leg before it that brought no delay along, or that
    the aircraft did not fly into; such a leg is the source of all that follow it.
    """
    *own, (late, _) = schemas.CAUSE_COLUMNS
    largest = F.greatest(*[c for c, _ in own])
    cause = F.when(F.col(late) > 0, "Unknown").when(largest <= 0, "Not Reported")
    for column, label in own:
        cause = cause.when(F.col(column) == largest, label)
    flown_into = F.coalesce(F.lag("Dest").over(aircraft_day()) == F.col("Origin"), F.lit(False))
    source = F.when((F.col(late) <= 0) | ~flown_into, F.struct("Origin", cause.alias("Cause")))
    return (aircraft_legs(raw, [c for c, _ in schemas.CAUSE_COLUMNS])
            .withColumn("source", source)
            .withColumn("source", F.last("source", ignorenulls=True).over(aircraft_day()))
            .where(F.col(late) > 0).groupBy(F.col("source.Origin").alias("Airport"), "source.Cause")
            .agg(F.count("*").alias("LateLegs"), F.sum(late).alias("LateMinutes")))


def airport_days(clean: DataFrame) -> DataFrame:
    """Flights and disrupted ones (delayed or cancelled) of each Origin and calendar day."""
    disrupted = is_delayed() | F.col("Cancelled").eqNullSafe(1)
    return (clean.where(calendar_day().isNotNull()).groupBy("Origin", "Date")
            .agg(F.count("*").alias("Flights"), F.count_if(disrupted).alias("DisruptedFlights")))


def median(values: Column) -> Column:
    """Of an array; with an even number of values the mean of the middle two."""
    ordered, size = F.sort_array(values), F.size(values)
    middle = lambda place: F.get(ordered, F.floor(place / 2).cast("int"))
    return (middle(size - 1) + middle(size)) / 2


def unusual_airport_days(clean: DataFrame, weeks: int = 4, least_days: int = 14, times: int = 5) -> DataFrame:
    """Days with far more disrupted departures than the airport's weeks before.

    A day stands out if it exceeds the median by over ``times`` the median deviation (at
    least 1).  With under ``least_days`` days to compare it with, a day is not judged.
    """
    before = (Window.partitionBy("Origin").orderBy(F.datediff(calendar_day(), F.lit("1970-01-01")))
              .rangeBetween(-7 * weeks, -1))
    typical, n = F.col("TypicalFlights"), F.col("DisruptedFlights")
    return (airport_days(clean).withColumn("earlier", F.collect_list("DisruptedFlights").over(before))
            .where(F.size("earlier") >= least_days)
            .withColumn("TypicalFlights", median(F.col("earlier")))
            .withColumn("Deviation", median(F.transform("earlier", lambda d: F.abs(d - typical))))
            .where(n - typical > times * F.greatest("Deviation", F.lit(1.0)))
            .select(F.col("Origin").alias("Airport"), "Date", "Flights", "DisruptedFlights", "TypicalFlights",
                    "Deviation"))


def airports_disrupted_together(clean: DataFrame, least_days: int = 30) -> DataFrame:
    """Correlation of two airports' daily shares of disrupted departures.

    Flights are reduced to one row for each airport and day before pairs are made.
    """
    share = F.col("DisruptedFlights") / F.col("Flights")
    days = materialize(airport_days(clean).select("Origin", "Date", share.alias("share")))
    first = days.select("Date", F.col("Origin").alias("FirstAirport"), F.col("share").alias("a"))
    second = days.select("Date", F.col("Origin").alias("SecondAirport"), F.col("share").alias("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (first.join(second, "Date").where("FirstAirport < SecondAirport").groupBy("FirstAirport", "SecondAirport")
            .agg(F.count("*").alias("CommonDays"), F.when(varied, F.round(correlation, 4)).alias("Correlation"))
            .where(F.col("CommonDays") >= least_days))
