"""Journeys by the timetable: connections that delays broke, and earliest arrivals.

Times are local at each airport and count in minutes, so that days need no special case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import calendar_day, clock_minutes, percentage, timed
from tarmac.operators.joins import broadcast_if, fits_broadcast
from tarmac.session import materialize

DAY = 1440
#: Minutes between arrival and next departure that make a planned connection.
SHORTEST, LONGEST = 45, 240
#: Flights of one place can make connections with each other.
PLACE = ["UniqueCarrier", "Airport", "day"]
#: Arrivals and departures that a task counts at a time, if no single place has more.
EVENTS_AT_ONCE = 200_000


def scheduled(clean: DataFrame) -> DataFrame:
    """Flights with usable times and a real date, with the minutes ``leaves`` and ``due``.

    A flight is due at its scheduled arrival time on the day nearest to departure plus
    duration, which the clocks at the two airports may put half a day either way.
    """
    day = F.datediff(calendar_day(), F.lit("1970-01-01")).cast("bigint")
    landed = F.col("leaves") + F.col("CRSElapsedTime")
    off = F.pmod(clock_minutes("CRSArrTime") - landed + (DAY // 2 - 1), F.lit(DAY)) - (DAY // 2 - 1)
    return (clean.where(timed() & calendar_day().isNotNull())
            .withColumn("leaves", day * DAY + clock_minutes("CRSDepTime"))
            .withColumn("due", landed + off))


def missed_connections(clean: DataFrame) -> DataFrame:
    """Planned connections within one airline, and how many of them delays made impossible.

    An airline's arrivals and departures at an airport meet day by day and are counted in
    order of time, not paired, so that the work grows with the flights and not with the
    connections, of which a busy hub has many times more.
    """
    marker = F.lit(schemas.DELAY_MISSING)
    day = lambda minute: F.floor(minute / DAY)

    def event(day: Column, arrives: bool, airport: str, other: str, planned: str, delay: str) -> Column:
        actual = F.when(F.col(delay) != marker, F.col(planned) + F.col(delay))
        return F.struct(F.col(airport).alias("Airport"), day.alias("day"), F.lit(arrives).alias("arrives"),
                        F.col(other).alias("other"), (F.col(planned) - day * DAY).cast("int").alias("planned"),
                        (actual - day * DAY).alias("actual"))

    days = F.sequence(day(F.col("due") + SHORTEST), day(F.col("due") + LONGEST))
    events = F.concat(F.array(event(day(F.col("leaves")), False, "Origin", "Dest", "leaves", "DepDelay")),
                      F.transform(days, lambda d: event(d, True, "Dest", "Origin", "due", "ArrDelay")))
    return (scheduled(clean).dropna(subset=["UniqueCarrier", "Origin", "Dest"])
            .select("UniqueCarrier", F.inline(events))
            .repartition(*PLACE).sortWithinPartitions(*PLACE)
            .mapInArrow(_count_connections, "Airport string, UniqueCarrier string, Connections bigint, "
                                            "KnownConnections bigint, MissedConnections bigint")
            .groupBy("Airport", "UniqueCarrier")
            .agg(F.sum("Connections").alias("Connections"),
                 F.sum(F.col("Connections") - F.col("KnownConnections")).alias("BrokenConnections"),
                 F.sum("MissedConnections").alias("MissedConnections"))
            .withColumn("MissedRate", percentage("MissedConnections",
                                                 F.col("Connections") - F.col("BrokenConnections"))))


def _place_starts(events: pa.Table) -> np.ndarray:
    """Where each place (airline, airport and day) begins in sorted events."""
    new = np.arange(len(events)) == 0
    for name in PLACE:
        column = events[name]
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    return np.flatnonzero(new)


def _whole_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted events in tables of some size, each place whole in one of them."""
    waiting, rows, enough = [], 0, EVENTS_AT_ONCE
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= enough:
            events = pa.Table.from_batches(waiting)
            last = int(_place_starts(events)[-1])
            if last:
                yield events[:last]
            waiting, rows = events[last:].to_batches(), rows - last
            enough = EVENTS_AT_ONCE + 2 * rows
    if rows:
        yield pa.Table.from_batches(waiting)


def _count_connections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for events in _whole_places(batches):
        starts = _place_starts(events)
        place = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(events)))
        other = events["other"].combine_chunks().dictionary_encode()
        arrives, planned = (events[name].to_numpy() for name in ("arrives", "planned"))
        known = events["actual"].is_valid().to_numpy()
        actual = events["actual"].fill_null(0).to_numpy()
        route = place * len(other.dictionary) + other.indices.to_numpy()
        counts = np.zeros((3, len(starts)), np.int64)
        # going back to where the first flight came from is no connection
        for sign, group in ((1, place), (-1, route)):
            for count, some in zip(counts, (np.ones(len(events), bool), known)):
                a, d = np.flatnonzero(arrives & some), np.flatnonzero(~arrives & some)
                when = group[d] * DAY + planned[d]
                order = np.argsort(when, kind="stable")
                when, d = when[order], d[order]
                first = np.searchsorted(when, group[a] * DAY + np.maximum(planned[a] + SHORTEST, 0))
                end = np.searchsorted(when, group[a] * DAY + np.minimum(planned[a] + LONGEST, DAY - 1), "right")
                np.add.at(count, place[a], sign * (end - first))
            np.add.at(counts[2], place[a], sign * count_below(actual[d], first, end, actual[a]))
        found = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [*(events[name].take(starts[found]).combine_chunks() for name in ("Airport", "UniqueCarrier")),
             *(pa.array(n[found]) for n in counts)],
            ["Airport", "UniqueCarrier", "Connections", "KnownConnections", "MissedConnections"])


def count_below(values: np.ndarray, first: np.ndarray, end: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each i, how many of ``values[first[i]:end[i]]`` are less than ``limits[i]``.

    Every range consists of a few aligned blocks of 1, 2, 4 ... values, and in a sorted
    block a search tells the number.
    """
    found = np.zeros(len(first), np.int64)
    if not len(values):
        return found
    span = int(values.max() - values.min()) + 2
    limits = np.clip(limits - values.min(), 0, span - 1)
    values, position, level = values - values.min(), np.arange(len(values)), 0
    left = np.flatnonzero((first < end) & (limits > 0))
    first, end = first[left], end[left]
    while len(left):
        blocks = np.sort((position >> level) * span + values)
        for odd, block in ((first & 1 == 1, first), (end & 1 == 1, end - 1)):
            block, i = block[odd], left[odd]
            found[i] += np.searchsorted(blocks, block * span + limits[i]) - (block << level)
        first, end, level = (first + 1) >> 1, end >> 1, level + 1
        more = first < end
        left, first, end = left[more], first[more], end[more]
    return found


def minute_text(minute: Column) -> Column:
    two = lambda n: F.lpad(n.cast("string"), 2, "0")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(minute / DAY).cast("int")).cast("string")
    return F.concat(day, F.lit(" "), two(F.floor(minute % DAY / 60)), F.lit(":"), two(minute % 60))


def earliest_arrivals(clean: DataFrame, start: str, start_time: str | None = None,
                      change_minutes: int = SHORTEST) -> DataFrame:
    """When each airport can be reached first from ``start``, by any number of flights.

    ``start_time`` is local ('yyyy-MM-dd HH:mm'), by default the first day's beginning.
    Each round boards the flights that leave an airport after its best arrival so far;
    only airports that the last round improved are looked at again.
    """
    flights = materialize(scheduled(clean).select("Origin", "Dest", "leaves", "due").distinct())
    if start_time is None:
        begin = F.floor(F.min("leaves") / DAY) * DAY
    else:
        # minutes of local time, whatever the session's time zone
        begin = (F.datediff(F.lit(start_time[:10]), F.lit("1970-01-01")) * DAY
                 + int(start_time[11:13]) * 60 + int(start_time[14:16]))
    first = flights.agg(begin.cast("bigint")).first()[0]
    spark = clean.sparkSession
    # ``ready`` is when a traveller can leave; at the start no change of planes comes before
    improved = spark.createDataFrame([] if first is None else [(start, first)], "Airport string, ready bigint")
    best = spark.createDataFrame([], "Airport string, due bigint")
    while True:
        small = fits_broadcast(improved)
        boarded = (flights.join(broadcast_if(improved, small), F.col("Origin") == F.col("Airport"))
                   .where(F.col("leaves") >= F.col("ready"))
                   .groupBy(F.col("Dest").alias("Airport")).agg(F.min("due").alias("offer")))
        step = materialize(best.join(boarded, "Airport", "full").select(
            "Airport", F.least("due", "offer").alias("due"),
            F.coalesce(F.col("offer") < F.col("due"), F.col("due").isNull()).alias("better")))
        best = step.select("Airport", "due")
        improved = step.where("better").select("Airport", (F.col("due") + change_minutes).alias("ready"))
        if improved.isEmpty():
            return best.where(F.col("Airport") != start).select("Airport", minute_text(F.col("due")).alias("Arrival"))
