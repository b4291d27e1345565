"""Route-network jobs over the clean flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import network, timetable
from tarmac.plans.common import clean_table
from tarmac.session import materialize


def hub_reachability(spark: SparkSession, data_dir: str, hub: str | None = None) -> DataFrame:
    """Fewest legs from the hub (default: busiest origin) to each reachable airport."""
    return network.hub_reachability(clean_table(spark, data_dir), hub)


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected airport groups, each labelled by its smallest code."""
    return network.route_components(clean_table(spark, data_dir))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each airport in the whole route network."""
    return network.airport_importance(clean_table(spark, data_dir))


def route_service_periods(spark: SparkSession, data_dir: str, longest_break: int = 7) -> DataFrame:
    """Periods in which each airline served each route without a longer break."""
    return network.route_service_periods(clean_table(spark, data_dir), longest_break)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned connections of each airline at each airport, and the share that delays broke."""
    return timetable.missed_connections(clean_table(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str, start: str | None = None, start_time: str | None = None,
                      change_minutes: int = timetable.SHORTEST) -> DataFrame:
    """Earliest arrival at every airport from ``start`` (default: the busiest origin)."""
    clean = materialize(clean_table(spark, data_dir).select("Date", "CRSDepTime", "CRSArrTime", "CRSElapsedTime",
                                                            "Origin", "Dest"))
    hub = start or network.busiest_origin(network.route_counts(clean))
    return timetable.earliest_arrivals(clean, hub, start_time, change_minutes)
