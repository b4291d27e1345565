"""Enrichment: attach airport and carrier names to raw flight legs.

A flight is matched to the airport list on its origin and destination codes
(both sides trimmed of spaces and tabs and upper-cased) and to the carrier list
on its carrier code as written.  Flights without a match in all three, or whose
matched airports lack a city, are dropped; a code listed twice yields one row
per listing.  The dimension tables are small and are broadcast after a size
check, so the flight table is never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import normalize_code
from tarmac.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if, fits_broadcast
from tarmac.session import materialize

ENRICHED_NAMES = [n for n, _ in schemas.ENRICHED_COLUMNS]
RAW_NAMES = [n for n, _ in schemas.RAW_FLIGHT_COLUMNS]


def carrier_dimension(carriers: DataFrame) -> DataFrame:
    return carriers.select(F.col("Code").alias("UniqueCarrier"), "Description")


def normalize_flight_codes(flights: DataFrame) -> DataFrame:
    return flights.withColumns({"Origin": normalize_code("Origin"),
                                "Dest": normalize_code("Dest")})


class Dimensions:
    """The three joined dimensions, each marked for broadcast when proven small.

    With ``distinct=True`` each dimension is reduced to distinct rows first;
    the airport list is reduced once and renamed for both roles, so the two
    roles share one small shuffle.
    """

    def __init__(self, airports: DataFrame, carriers: DataFrame,
                 broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS, distinct: bool = False):
        airports_small = fits_broadcast(airports, broadcast_rows)
        carriers_small = fits_broadcast(carriers, broadcast_rows)
        listed = airports.select(normalize_code("iata").alias("code"), "airport", "city", "state")
        carrier = carrier_dimension(carriers)
        if distinct:
            listed, carrier = listed.distinct(), carrier.distinct()

        def role(prefix: str) -> DataFrame:
            return broadcast_if(listed.select(
                F.col("code").alias(prefix), F.col("airport").alias(f"{prefix}Airport"),
                F.col("city").alias(f"{prefix}City"), F.col("state").alias(f"{prefix}State")),
                airports_small)

        self.origin = role("Origin")
        self.dest = role("Dest")
        self.carrier = broadcast_if(carrier, carriers_small)

    def join(self, flights: DataFrame) -> DataFrame:
        """Inner-join normalised flights to all three; NULL keys never match."""
        return (flights.join(self.origin, "Origin", "inner")
                .join(self.dest, "Dest", "inner")
                .join(self.carrier, "UniqueCarrier", "inner")
                .where(F.col("OriginCity").isNotNull() & F.col("DestCity").isNotNull()))


def enrich_flights(flights: DataFrame, airports: DataFrame, carriers: DataFrame,
                   broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Raw flights joined to airport and carrier names; 35 columns, nothing filled.

    Repeated raw rows stay repeated, and a code listed twice in the airport
    list multiplies its flights.
    """
    dims = Dimensions(airports, carriers, broadcast_rows)
    return dims.join(normalize_flight_codes(flights)).select(ENRICHED_NAMES)


def _key_presence(airports: DataFrame, role: str) -> DataFrame:
    """One row per normalised airport code: whether any listing of it has a city."""
    return (airports.groupBy(normalize_code("iata").alias(f"{role}Key"))
            .agg(F.max(F.col("city").isNotNull()).alias(f"{role}HasCity")))


def flag_match_failures(flights: DataFrame, airports: DataFrame, carriers: DataFrame,
                        broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Raw flights, once each, with the columns telling why enrichment would drop them.

    Adds OriginKey/DestKey (normalised codes), OriginFound/DestFound/CarrierFound
    and OriginHasCity/DestHasCity.  Dimensions are reduced to one row per key
    first, so no flight is multiplied here.
    """
    airports_small = fits_broadcast(airports, broadcast_rows)
    carriers_small = fits_broadcast(carriers, broadcast_rows)
    origin = broadcast_if(_key_presence(airports, "Origin")
                          .withColumn("OriginFound", F.lit(True)), airports_small)
    dest = broadcast_if(_key_presence(airports, "Dest")
                        .withColumn("DestFound", F.lit(True)), airports_small)
    carrier = broadcast_if(carriers.select(F.col("Code").alias("CarrierKey"))
                           .distinct().withColumn("CarrierFound", F.lit(True)), carriers_small)
    keyed = flights.withColumns({"OriginKey": normalize_code("Origin"),
                                 "DestKey": normalize_code("Dest")})
    return (keyed.join(origin, "OriginKey", "left")
            .join(dest, "DestKey", "left")
            .join(carrier, keyed["UniqueCarrier"] == carrier["CarrierKey"], "left")
            .withColumns({"OriginFound": F.coalesce("OriginFound", F.lit(False)),
                          "DestFound": F.coalesce("DestFound", F.lit(False)),
                          "CarrierFound": F.coalesce("CarrierFound", F.lit(False))}))


REJECT_REASONS = ["origin_unmatched", "dest_unmatched", "carrier_unmatched",
                  "origin_city_missing", "dest_city_missing"]


def reject_reason() -> Column:
    """The first failed enrichment check of a flagged flight, or NULL when it passes."""
    return (F.when(~F.col("OriginFound"), F.lit("origin_unmatched"))
            .when(~F.col("DestFound"), F.lit("dest_unmatched"))
            .when(~F.col("CarrierFound"), F.lit("carrier_unmatched"))
            .when(~F.col("OriginHasCity"), F.lit("origin_city_missing"))
            .when(~F.col("DestHasCity"), F.lit("dest_city_missing")))


def enrichment_rejects(flights: DataFrame, airports: DataFrame, carriers: DataFrame,
                       broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every raw flight that enrichment drops, as delivered, with its Reason."""
    flagged = flag_match_failures(flights, airports, carriers, broadcast_rows)
    return (flagged.withColumn("Reason", reject_reason())
            .where(F.col("Reason").isNotNull())
            .select(*RAW_NAMES, "Reason"))


def unmatched_codes(flights: DataFrame, airports: DataFrame, carriers: DataFrame,
                    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Codes the reference lists do not know, per role, with the raw flights carrying them.

    One scan: each flight contributes up to three (role, code) pairs, which are
    counted with a map-side partial aggregate.
    """
    flagged = flag_match_failures(flights, airports, carriers, broadcast_rows)
    pairs = F.array(
        F.struct(F.lit("origin").alias("Role"), F.col("OriginKey").alias("Code"),
                 (~F.col("OriginFound")).alias("Miss")),
        F.struct(F.lit("dest").alias("Role"), F.col("DestKey").alias("Code"),
                 (~F.col("DestFound")).alias("Miss")),
        F.struct(F.lit("carrier").alias("Role"), F.col("UniqueCarrier").alias("Code"),
                 (~F.col("CarrierFound")).alias("Miss")),
    )
    return (flagged.select(F.inline(pairs))
            .where("Miss")
            .groupBy("Role", "Code").agg(F.count(F.lit(1)).alias("Flights")))


def unknown_airport_corrections(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Which airport an unknown code may stand for, by the distance from the other airport.

    Candidates are the airports that known flights link to the lost flight's known one
    over exactly its distance.  Flights are reduced to pairs of codes and distances first.
    """
    legs = materialize(flights.groupBy(normalize_code("Origin").alias("o"), normalize_code("Dest").alias("d"),
                                       "Distance").agg(F.count("*").alias("n")))
    codes = airports.select(normalize_code("iata").alias("code")).where("code is not null").distinct()
    codes = broadcast_if(codes.withColumn("known", F.lit(True)), fits_broadcast(airports))
    judged = (legs.join(codes.withColumnsRenamed({"code": "o", "known": "o_known"}), "o", "left")
              .join(codes.withColumnsRenamed({"code": "d", "known": "d_known"}), "d", "left"))
    lost = judged.where("(o_known is null) <> (d_known is null) and o is not null and d is not null").select(
        F.when(F.col("o_known").isNull(), "origin").otherwise("dest").alias("Role"),
        F.when(F.col("o_known").isNull(), F.col("o")).otherwise(F.col("d")).alias("UnknownCode"),
        F.when(F.col("o_known").isNull(), F.col("d")).otherwise(F.col("o")).alias("KnownCode"), "Distance", "n")
    links = judged.where("o_known and d_known and o <> d").select("Distance", F.inline(F.array(
        F.struct(F.col("o").alias("KnownCode"), F.col("d").alias("candidate")),
        F.struct(F.col("d").alias("KnownCode"), F.col("o").alias("candidate")))))
    found = (links.groupBy("KnownCode", "Distance")
             .agg(F.count_distinct("candidate").alias("c"), F.min("candidate").alias("first")))
    candidates = F.coalesce("c", F.lit(0).cast("bigint"))
    return (lost.join(found, ["KnownCode", "Distance"], "left")
            .select("Role", "UnknownCode", "KnownCode", "Distance", F.col("n").alias("Flights"),
                    candidates.alias("Candidates"), F.when(candidates == 1, F.col("first")).alias("LikelyCode")))


def airport_code_collisions(airports: DataFrame) -> DataFrame:
    """Normalised airport codes held by two or more listings."""
    return (airports.groupBy(normalize_code("iata").alias("iata"))
            .agg(F.count(F.lit(1)).alias("Entries"))
            .where(F.col("Entries") >= 2))


def carrier_names_in_use(enriched: DataFrame) -> DataFrame:
    """Distinct airline names among enriched flights."""
    return enriched.select("Description").distinct()


# Reference SQL (DuckDB) over views raw_flights, airports and carriers.
_RAW_COLUMNS_SQL = ", ".join(f"f.{c}" for c in RAW_NAMES)

ENRICHMENT_REJECTS_SQL = f"""
WITH keys AS (SELECT upper(trim(iata, ' ' || chr(9))) AS k, bool_or(city IS NOT NULL) AS has_city
              FROM airports GROUP BY 1),
codes AS (SELECT DISTINCT Code FROM carriers),
judged AS (
  SELECT {_RAW_COLUMNS_SQL},
         CASE WHEN o.k IS NULL THEN 'origin_unmatched'
              WHEN d.k IS NULL THEN 'dest_unmatched'
              WHEN c.Code IS NULL THEN 'carrier_unmatched'
              WHEN NOT o.has_city THEN 'origin_city_missing'
              WHEN NOT d.has_city THEN 'dest_city_missing' END AS Reason
  FROM raw_flights f
  LEFT JOIN keys o ON upper(trim(f.Origin, ' ' || chr(9))) = o.k
  LEFT JOIN keys d ON upper(trim(f.Dest, ' ' || chr(9))) = d.k
  LEFT JOIN codes c ON f.UniqueCarrier = c.Code)
SELECT * FROM judged WHERE Reason IS NOT NULL"""

UNMATCHED_CODES_SQL = """
WITH keys AS (SELECT DISTINCT upper(trim(iata, ' ' || chr(9))) AS k FROM airports),
f AS (SELECT upper(trim(Origin, ' ' || chr(9))) AS ok, upper(trim(Dest, ' ' || chr(9))) AS dk,
             UniqueCarrier FROM raw_flights)
SELECT 'origin' AS Role, ok AS Code, count(*) AS Flights FROM f
WHERE ok IS NULL OR ok NOT IN (SELECT k FROM keys) GROUP BY ok
UNION ALL
SELECT 'dest', dk, count(*) FROM f WHERE dk IS NULL OR dk NOT IN (SELECT k FROM keys) GROUP BY dk
UNION ALL
SELECT 'carrier', UniqueCarrier, count(*) FROM f
WHERE UniqueCarrier IS NULL OR UniqueCarrier NOT IN (SELECT Code FROM carriers)
GROUP BY UniqueCarrier"""
