"""Declared layouts of the input, intermediate and clean flight tables.

Column names keep the spelling of the on-time data delivery.  All columns are
nullable: nothing in the delivery is declared NOT NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

INT, STR, DBL, BIG = IntegerType(), StringType(), DoubleType(), LongType()


def _struct(cols: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# Raw flight legs as delivered: 29 columns.
RAW_FLIGHT_COLUMNS: list[tuple[str, object]] = [
    ("Year", INT), ("Month", INT), ("DayofMonth", INT), ("DayOfWeek", INT),
    ("DepTime", INT), ("CRSDepTime", INT), ("ArrTime", INT), ("CRSArrTime", INT),
    ("UniqueCarrier", STR), ("FlightNum", INT), ("TailNum", STR),
    ("ActualElapsedTime", INT), ("CRSElapsedTime", INT), ("AirTime", INT),
    ("ArrDelay", INT), ("DepDelay", INT), ("Origin", STR), ("Dest", STR),
    ("Distance", INT), ("TaxiIn", INT), ("TaxiOut", INT),
    ("Cancelled", INT), ("CancellationCode", STR), ("Diverted", INT),
    ("CarrierDelay", INT), ("WeatherDelay", INT), ("NASDelay", INT),
    ("SecurityDelay", INT), ("LateAircraftDelay", INT),
]
RAW_FLIGHTS = _struct(RAW_FLIGHT_COLUMNS)

AIRPORTS = _struct([("iata", STR), ("airport", STR), ("city", STR), ("state", STR),
                    ("country", STR), ("lat", DBL), ("long", DBL)])
CARRIERS = _struct([("Code", STR), ("Description", STR)])
STATE_NAMES = _struct([("code", STR), ("FullStateName", STR)])
STATE_SHAPES = _struct([("NAME", STR), ("STUSPS", STR), ("STATEFP", STR), ("REGION", STR),
                        ("ALAND", BIG), ("AWATER", BIG)])

TABLE_SCHEMAS: dict[str, StructType] = {
    "raw_flights": RAW_FLIGHTS,
    "rotation_flights": RAW_FLIGHTS,
    "airports": AIRPORTS,
    "carriers": CARRIERS,
    "state_names": STATE_NAMES,
    "state_shapes": STATE_SHAPES,
}

# Columns added by the dimension joins, in output order.
ORIGIN_ATTRIBUTES = ["OriginAirport", "OriginCity", "OriginState"]
DEST_ATTRIBUTES = ["DestAirport", "DestCity", "DestState"]
ADDED_COLUMNS: list[tuple[str, object]] = [
    ("OriginAirport", STR), ("OriginCity", STR), ("OriginState", STR),
    ("DestAirport", STR), ("DestCity", STR), ("DestState", STR), ("Description", STR),
]

# Enriched flights: raw columns without TailNum, then the seven added ones.
ENRICHED_COLUMNS = [c for c in RAW_FLIGHT_COLUMNS if c[0] != "TailNum"] + ADDED_COLUMNS
ENRICHED = _struct(ENRICHED_COLUMNS)

# Clean flights: Date first, Year and DayofMonth dropped, ArrDelayFlag last.
CLEAN_COLUMNS = ([("Date", STR)]
                 + [c for c in ENRICHED_COLUMNS if c[0] not in ("Year", "DayofMonth")]
                 + [("ArrDelayFlag", STR)])
CLEAN = _struct(CLEAN_COLUMNS)
CLEAN_NAMES = [n for n, _ in CLEAN_COLUMNS]

# Stand-in values written for missing data in the clean table.
DELAY_MISSING = -1000          # ArrDelay, DepDelay: -1 is a real delay
VALUE_MISSING = -1             # times, durations and delay causes
CODE_MISSING = "N/A"           # CancellationCode
SENTINELS: dict[str, object] = {
    "ArrDelay": DELAY_MISSING, "DepDelay": DELAY_MISSING,
    "DepTime": VALUE_MISSING, "ArrTime": VALUE_MISSING,
    "ActualElapsedTime": VALUE_MISSING, "CRSElapsedTime": VALUE_MISSING,
    "AirTime": VALUE_MISSING, "TaxiIn": VALUE_MISSING, "TaxiOut": VALUE_MISSING,
    "CancellationCode": CODE_MISSING,
    "CarrierDelay": VALUE_MISSING, "WeatherDelay": VALUE_MISSING,
    "NASDelay": VALUE_MISSING, "SecurityDelay": VALUE_MISSING,
    "LateAircraftDelay": VALUE_MISSING,
}
# Audit order of the filled columns: the two delays, then the -1 columns, then the code.
SENTINEL_AUDIT_ORDER = ["ArrDelay", "DepDelay", "DepTime", "ArrTime", "ActualElapsedTime",
                        "CRSElapsedTime", "AirTime", "TaxiIn", "TaxiOut", "CarrierDelay",
                        "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
                        "CancellationCode"]

# The five delay-cause columns, in the order a flight's cause is looked up,
# with the label each gives.
CAUSE_COLUMNS = [
    ("CarrierDelay", "Carrier Delay"),
    ("WeatherDelay", "Weather Delay"),
    ("NASDelay", "NAS Delay"),
    ("SecurityDelay", "Security Delay"),
    ("LateAircraftDelay", "Late Aircraft Delay"),
]
NO_DELAY = "No Delay"

# Arrival statuses.
STATUS_CANCELLED, STATUS_ON_TIME, STATUS_EARLY, STATUS_DELAYED = (
    "Cancelled", "On-time", "Early", "Delayed")
STATUSES = [STATUS_EARLY, STATUS_DELAYED, STATUS_CANCELLED, STATUS_ON_TIME]

# Cancellation codes and their reasons.
CANCELLATION_REASONS = {"A": "Carrier", "B": "Weather", "C": "NAS", "D": "Security"}
