"""Hand-made flights exercising the cleaning and report rules one at a time.

All rows below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import Row

from tarmac import schemas
from tarmac.operators import clean as clean_ops
from tarmac.operators import enrich, reports

RAW_NAMES = [n for n, _ in schemas.RAW_FLIGHT_COLUMNS]


def flight(**changes):
    """An ordinary on-time flight from AAA to BBB on carrier XX, with changes."""
    base = dict(Year=2008, Month=1, DayofMonth=5, DayOfWeek=6, DepTime=900, CRSDepTime=900,
                ArrTime=1100, CRSArrTime=1100, UniqueCarrier="XX", FlightNum=12, TailNum="N1",
                ActualElapsedTime=120, CRSElapsedTime=120, AirTime=100, ArrDelay=0, DepDelay=0,
                Origin="AAA", Dest="BBB", Distance=500, TaxiIn=5, TaxiOut=15, Cancelled=0,
                CancellationCode=None, Diverted=0, CarrierDelay=None, WeatherDelay=None,
                NASDelay=None, SecurityDelay=None, LateAircraftDelay=None)
    base.update(changes)
    return tuple(base[n] for n in RAW_NAMES)


def dims(spark):
    airports = spark.createDataFrame(
        [("AAA", "Alpha Field", "Alpha", "AA", "USA", 1.0, 1.0),
         ("BBB", 'Beta, "North"', "Beta", "BB", "USA", 2.0, 2.0),
         ("CCC", "No City Field", None, "CC", "USA", 3.0, 3.0),
         ("DDD", "Stateless", "Delta", None, "USA", 4.0, 4.0)],
        schemas.AIRPORTS)
    carriers = spark.createDataFrame(
        [("XX", "United X"), ("YY", "US Y"), ("ZZ", None)], schemas.CARRIERS)
    return airports, carriers


def cleaned(spark, rows):
    airports, carriers = dims(spark)
    raw = spark.createDataFrame(rows, schemas.RAW_FLIGHTS)
    return clean_ops.clean_flights(raw, airports, carriers)


def test_arrival_status_per_delay(spark):
    c = cleaned(spark, [flight(ArrDelay=-1, FlightNum=1), flight(ArrDelay=0, FlightNum=2),
                        flight(ArrDelay=1, FlightNum=3), flight(ArrDelay=None, FlightNum=4)])
    got = {r.FlightNum: r.ArrDelayFlag for r in c.collect()}
    assert got == {1: "Early", 2: "On-time", 3: "Delayed", 4: "Cancelled"}


def test_diverted_flight_is_status_cancelled_but_operated(spark):
    c = cleaned(spark, [flight(Diverted=1, DepDelay=20, ArrDelay=None)])
    row = c.first()
    assert row.ArrDelayFlag == "Cancelled"
    assert reports.airline_avg_delay(c).count() == 0
    assert reports.cancellations_by_month(c).count() == 0
    assert [tuple(r) for r in reports.operated_by_month(c).collect()] == [(1, 1)]
    assert reports.state_delay_rate(c).first().DelayedFlights == 1


def test_cancelled_flight_that_left_late_is_delayed_and_cancelled(spark):
    c = cleaned(spark, [flight(Cancelled=1, DepDelay=30, ArrDelay=None, CancellationCode="B")])
    r = reports.state_delay_rate(c).first()
    assert (r.TotalFlights, r.DelayedFlights, r.CancelledFlights) == (1, 1, 1)
    reasons = reports.cancellation_reasons_by_month(c).first()
    assert (reasons.CancellationCode, reasons.Reason) == ("B", "Weather")


def test_early_flights_still_count_as_operated(spark):
    c = cleaned(spark, [flight(ArrDelay=-5, DepDelay=-5)])
    assert reports.operated_by_month(c).first().TotalDelays == 1
    assert reports.operated_by_weekday(c).first().TotalDelays == 1
    assert reports.delayed_by_month(c).count() == 0


def test_unknown_cancelled_flag(spark):
    c = cleaned(spark, [flight(Cancelled=None)])
    assert reports.operated_by_weekday(c).first().TotalDelays == 1
    assert reports.operated_by_month(c).count() == 0
    assert reports.cancellations_by_month(c).count() == 0
    assert reports.cancellations_by_weekday(c).count() == 0


def test_first_positive_cause_wins(spark):
    c = cleaned(spark, [flight(ArrDelay=91, CarrierDelay=1, WeatherDelay=0, NASDelay=0,
                               SecurityDelay=0, LateAircraftDelay=90),
                        flight(FlightNum=99)])
    got = {r.DelayType: r.Count for r in reports.delay_cause_counts(c).collect()}
    assert got == {"Carrier Delay": 1, "No Delay": 1}


def test_rows_differing_in_tail_number_or_filled_value_collapse(spark):
    c = cleaned(spark, [flight(TailNum="N1"), flight(TailNum="N2"),
                        flight(FlightNum=7, TaxiIn=None), flight(FlightNum=7, TaxiIn=-1)])
    assert c.count() == 2


def test_code_normalisation_and_dropped_rows(spark):
    rows = [flight(Origin="\taaa ", FlightNum=1),          # matches after tidying
            flight(UniqueCarrier="xx", FlightNum=2),        # carrier case matters
            flight(Origin="QQQ", FlightNum=3),              # unknown airport
            flight(Origin=None, FlightNum=4),               # no code
            flight(Dest="CCC", FlightNum=5),                # airport without a city
            flight(Dest="DDD", FlightNum=6)]                # city but no state: kept
    c = cleaned(spark, rows)
    assert sorted(r.FlightNum for r in c.collect()) == [1, 6]
    assert c.where("FlightNum = 1").first().Origin == "AAA"
    states = {r.OriginState: r.TotalFlights for r in reports.popular_destinations(c)
              .withColumnRenamed("DestState", "OriginState").collect()}
    assert states == {"BB": 1, None: 1}

    airports, carriers = dims(spark)
    raw = spark.createDataFrame(rows, schemas.RAW_FLIGHTS)
    reasons = {r.FlightNum: r.Reason
               for r in enrich.enrichment_rejects(raw, airports, carriers).collect()}
    assert reasons == {2: "carrier_unmatched", 3: "origin_unmatched", 4: "origin_unmatched",
                       5: "dest_city_missing"}
    codes = {(r.Role, r.Code): r.Flights
             for r in enrich.unmatched_codes(raw, airports, carriers).collect()}
    assert codes == {("carrier", "xx"): 1, ("origin", "QQQ"): 1, ("origin", None): 1}


def test_dates_are_text_without_calendar_check(spark):
    c = cleaned(spark, [flight(DayofMonth=5, FlightNum=1), flight(Month=2, DayofMonth=30,
                                                                  FlightNum=2),
                        flight(Month=None, FlightNum=3)])
    got = {r.FlightNum: r.Date for r in c.collect()}
    assert got == {1: "2008-01-05", 2: "2008-02-30", 3: None}


def test_airlines_sort_by_byte_order(spark):
    c = cleaned(spark, [flight(UniqueCarrier="XX"), flight(UniqueCarrier="YY")])
    assert [r.Airline for r in reports.airline_avg_delay(c).collect()] == ["US Y", "United X"]


def test_rate_divides_first(spark):
    df = spark.createDataFrame([Row(a=31474, b=49054)])
    from tarmac.functions import percentage
    assert df.select(percentage("a", "b")).first()[0] == 64.16194398010356


def test_duplicate_airport_listing_multiplies_enriched_rows(spark):
    airports, carriers = dims(spark)
    airports = airports.unionByName(spark.createDataFrame(
        [(" aaa", "Alpha Old", "Alpha", "AA", "USA", 1.0, 1.0)], schemas.AIRPORTS))
    raw = spark.createDataFrame([flight()], schemas.RAW_FLIGHTS)
    assert enrich.enrich_flights(raw, airports, carriers).count() == 2
    collisions = [tuple(r) for r in enrich.airport_code_collisions(airports).collect()]
    assert collisions == [("AAA", 2)]
