"""Per-region tables behind the choropleth maps, and the gaps in the state lookups.

A report keyed by state code is named through the state-name list (exact,
case-sensitive) and then attached to every region of the map layer; a region
without figures shows 0.  Codes missing from the name list never reach the
map, which ``state_lookup_gaps`` makes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.clean import CLEAN_FLIGHTS_CTE
from tarmac.operators.reports import (POPULAR_DESTINATIONS_SQL, STATE_DELAY_RATE_SQL,
                                      STATE_TOTAL_DELAYS_SQL)


def state_name_lookup(report: DataFrame, code_col: str, state_names: DataFrame) -> DataFrame:
    """Add FullStateName to a report keyed by state code; unknown codes get NULL."""
    names = state_names.select(F.col("code").alias(code_col), "FullStateName")
    return report.join(names, code_col, "left")


def state_metric_map(report: DataFrame, code_col: str, metric: str, state_names: DataFrame,
                     state_shapes: DataFrame) -> DataFrame:
    """One row per map region: NAME and the report's metric for it, 0 when absent."""
    named = (state_name_lookup(report, code_col, state_names)
             .where(F.col("FullStateName").isNotNull())
             .select(F.col("FullStateName").alias("NAME"), metric))
    zero = F.lit(0).cast(report.schema[metric].dataType)
    return (state_shapes.select("NAME").join(named, "NAME", "left")
            .select("NAME", F.coalesce(F.col(metric), zero).alias(metric)))


def state_lookup_gaps(clean: DataFrame, state_names: DataFrame,
                      state_shapes: DataFrame) -> DataFrame:
    """States whose figures cannot reach the maps, with the clean flights touching them.

    Gaps: 'no_name' (a flown state code absent from the name list), 'no_flights'
    (a named code no flight touches) and 'no_shape' (a name absent from the map
    layer).  A flight touching a state at both ends counts once for it.
    """
    codes = F.array_distinct(F.filter(F.array("OriginState", "DestState"),
                                      lambda c: c.isNotNull()))
    flown = (clean.select(F.explode(codes).alias("code"))
             .groupBy("code").agg(F.count(F.lit(1)).alias("Flights")))
    no_name = (flown.join(state_names.select("code"), "code", "left_anti")
               .select(F.lit("no_name").alias("Gap"), "code",
                       F.lit(None).cast("string").alias("FullStateName"), "Flights"))
    no_flights = (state_names.join(flown, "code", "left_anti")
                  .select(F.lit("no_flights").alias("Gap"), "code", "FullStateName",
                          F.lit(0).cast("bigint").alias("Flights")))
    shapes = state_shapes.select(F.col("NAME").alias("FullStateName"))
    no_shape = (state_names.join(shapes, "FullStateName", "left_anti")
                .join(flown, "code", "left")
                .select(F.lit("no_shape").alias("Gap"), "code", "FullStateName",
                        F.coalesce("Flights", F.lit(0).cast("bigint")).alias("Flights")))
    return no_name.unionByName(no_flights).unionByName(no_shape)


_MAP_SQL = """
SELECT s.NAME, coalesce(r.{metric}, 0) AS {metric}
FROM state_shapes s
LEFT JOIN (SELECT n.FullStateName, r.{metric}
           FROM report r JOIN state_names n ON r.{code} = n.code) r
  ON s.NAME = r.FullStateName"""


def _map_sql(report_sql: str, code: str, metric: str) -> str:
    body = report_sql[len(CLEAN_FLIGHTS_CTE):]
    return (CLEAN_FLIGHTS_CTE + f", report AS ({body})"
            + _MAP_SQL.format(metric=metric, code=code))


STATE_DELAY_RATE_MAP_SQL = _map_sql(STATE_DELAY_RATE_SQL, "OriginState", "DelayRate")
STATE_TOTAL_DELAYS_MAP_SQL = _map_sql(STATE_TOTAL_DELAYS_SQL, "OriginState", "TotalDelays")
POPULAR_DESTINATIONS_MAP_SQL = _map_sql(POPULAR_DESTINATIONS_SQL, "DestState", "TotalFlights")

STATE_LOOKUP_GAPS_SQL = CLEAN_FLIGHTS_CTE + """,
codes AS (SELECT OriginState AS code FROM clean WHERE OriginState IS NOT NULL
          UNION SELECT DestState FROM clean WHERE DestState IS NOT NULL),
flown AS (SELECT c.code, count(*) AS Flights
          FROM codes c JOIN clean f ON f.OriginState = c.code OR f.DestState = c.code
          GROUP BY c.code)
SELECT 'no_name' AS Gap, f.code, CAST(NULL AS VARCHAR) AS FullStateName, f.Flights
FROM flown f WHERE f.code NOT IN (SELECT code FROM state_names)
UNION ALL
SELECT 'no_flights', n.code, n.FullStateName, CAST(0 AS BIGINT)
FROM state_names n WHERE n.code NOT IN (SELECT code FROM flown)
UNION ALL
SELECT 'no_shape', n.code, n.FullStateName, coalesce(f.Flights, 0)
FROM state_names n LEFT JOIN flown f ON n.code = f.code
WHERE n.FullStateName NOT IN (SELECT NAME FROM state_shapes)"""
