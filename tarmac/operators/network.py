"""The route network: reachability from a hub and connected airport groups.

Flights collapse to distinct directed links first (one aggregate pass); the
link set is bounded by the number of airport pairs, not by the number of
flights.  Both algorithms then iterate joins over the links, one step per
path length, and checkpoint each step to the shared checkpoint folder so the
plan does not grow with the number of steps and a lost executor does not
replay earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import calendar_day
from tarmac.operators.clean import CLEAN_FLIGHTS_CTE
from tarmac.operators.joins import broadcast_if, fits_broadcast
from tarmac.session import materialize

#: Steps of the random traveller between two looks at how much still changes.
STEPS_AT_ONCE = 6


def route_links(clean: DataFrame) -> DataFrame:
    """Distinct directed (Origin, Dest) links of the clean flights."""
    return clean.select("Origin", "Dest").distinct()


def route_counts(clean: DataFrame) -> DataFrame:
    """Flights per directed (Origin, Dest) link."""
    return clean.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("Flights"))


def busiest_origin(routes: DataFrame) -> str | None:
    """The Origin with the most flights, ties by code ascending, from route counts."""
    top = (routes.groupBy("Origin").agg(F.sum("Flights").alias("n"))
           .orderBy(F.desc("n"), "Origin").limit(1).collect())
    return top[0]["Origin"] if top else None


def hub_reachability(clean: DataFrame, hub: str | None = None) -> DataFrame:
    """Fewest legs from the hub to every airport reachable over the links.

    Breadth-first search: each step joins the newest frontier to the links and
    keeps airports not reached before, until there are no new ones.
    """
    spark = clean.sparkSession
    routes = materialize(route_counts(clean))
    if hub is None:
        hub = busiest_origin(routes)
    schema = "Airport string, Legs int"
    if hub is None:
        return spark.createDataFrame([], schema)
    links = routes.select("Origin", "Dest")
    reached = materialize(spark.createDataFrame([(hub, 0)], schema))
    frontier = reached
    legs = 0
    while True:
        legs += 1
        step = (frontier.join(links, frontier["Airport"] == links["Origin"])
                .select(F.col("Dest").alias("Airport")).distinct()
                .join(reached, "Airport", "left_anti")
                .select("Airport", F.lit(legs).alias("Legs")))
        step = materialize(step)
        if step.isEmpty():
            break
        reached = materialize(reached.unionByName(step))
        frontier = step
    return reached


def route_components(clean: DataFrame) -> DataFrame:
    """Label every airport with the smallest code of its connected group.

    Minimum-label propagation over undirected links: each step gives every
    airport the smallest label among itself and its neighbours, until no label
    changes.  The number of steps is bounded by the network diameter.
    """
    links = route_links(clean)
    both = materialize(links.select(F.col("Origin").alias("a"), F.col("Dest").alias("b"))
                   .unionByName(links.select(F.col("Dest").alias("a"), F.col("Origin").alias("b")))
                   .distinct())
    labels = materialize(both.select(F.col("a").alias("Airport")).distinct()
                     .withColumn("Component", F.col("Airport")))
    while True:
        offered = (both.join(labels, both["a"] == labels["Airport"])
                   .groupBy(F.col("b").alias("Airport"))
                   .agg(F.min("Component").alias("offer")))
        updated = (labels.join(offered, "Airport", "left")
                   .select("Airport", F.least("Component", F.coalesce("offer", "Component"))
                           .alias("Component"),
                           (F.coalesce(F.col("offer") < F.col("Component"), F.lit(False)))
                           .alias("changed")))
        updated = materialize(updated)
        if updated.where("changed").isEmpty():
            return updated.select("Airport", "Component")
        labels = updated.select("Airport", "Component")


def airport_importance(clean: DataFrame, damping: float = 0.85, accuracy: float = 1e-4) -> DataFrame:
    """Share of its steps that an endless random traveller spends at each airport.

    With probability ``damping`` a traveller takes one of the flights that leave the
    airport, else moves to any airport; without departures always the latter.  Both
    kinds of jump spread evenly, so it is enough to add up ``1 + damping * what flows
    in`` until it settles, and to divide by the total at the end.  What is still to
    come is at most the last change times ``damping / (1 - damping)``, and every sum is
    1 or more, so ``accuracy`` holds for each airport's share.
    """
    routes = materialize(route_counts(clean))
    leaving = routes.groupBy("Origin").agg(F.sum("Flights").alias("all"))
    flown = routes.join(leaving, "Origin").select(
        "Origin", F.col("Dest").alias("Airport"), (damping * F.col("Flights") / F.col("all")).alias("share"))
    airports = routes.select(F.explode(F.array("Origin", "Dest")).alias("Airport")).distinct()
    # a link without weight to itself keeps airports that nothing flies to
    flows = materialize(flown.unionByName(airports.select(F.col("Airport").alias("Origin"), "Airport",
                                                          F.lit(0.0).alias("share"))))
    sums = materialize(airports.withColumn("sum", F.lit(1 / (1 - damping))))
    small, limit = fits_broadcast(sums), accuracy * (1 - damping) / damping / 4
    while True:
        for _ in range(STEPS_AT_ONCE):
            before = broadcast_if(sums.withColumnsRenamed({"Airport": "Origin", "sum": "before"}), small)
            own = F.max(F.when(F.col("Origin") == F.col("Airport"), F.col("before")))
            after = (flows.join(before, "Origin").groupBy("Airport")
                     .agg((1 + F.sum(F.col("share") * F.col("before"))).alias("sum"), own.alias("before")))
            sums = after.select("Airport", "sum")
        after = materialize(after)
        change, total = after.agg(F.sum(F.abs(F.col("sum") - F.col("before"))), F.sum("sum")).first()
        if (change or 0) <= limit:
            return after.select("Airport", (F.col("sum") / F.lit(total)).alias("Importance"))
        sums = after.select("Airport", "sum")


def route_service_periods(clean: DataFrame, longest_break: int = 7) -> DataFrame:
    """Periods in which an airline served a route without a break of over ``longest_break`` days.

    Flights are first reduced to one row for each route and day.
    """
    route = ["UniqueCarrier", "Origin", "Dest"]
    days = (clean.where(calendar_day().isNotNull()).groupBy(*route, "Date").agg(F.count("*").alias("n"))
            .withColumn("day", calendar_day()))
    in_order = Window.partitionBy(*route).orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > longest_break, F.lit(True))
    return (days.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_order))
            .groupBy(*route, "period")
            .agg(F.min("Date").alias("FirstDate"), F.max("Date").alias("LastDate"),
                 F.count("*").alias("FlightDays"), F.sum("n").alias("Flights")).drop("period"))


ROUTE_LINKS_SQL = CLEAN_FLIGHTS_CTE + "SELECT DISTINCT Origin, Dest FROM clean"
_RECURSIVE_CLEAN_CTE = CLEAN_FLIGHTS_CTE.replace("WITH enriched", "WITH RECURSIVE enriched", 1)

HUB_REACHABILITY_SQL = _RECURSIVE_CLEAN_CTE + """,
links AS (SELECT DISTINCT Origin, Dest FROM clean),
hub AS (SELECT Origin FROM clean GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1),
n AS (SELECT count(*) AS k FROM (SELECT Origin FROM links UNION SELECT Dest FROM links)),
bfs(Airport, Legs) AS (
  SELECT Origin, 0 FROM hub
  UNION
  SELECT l.Dest, b.Legs + 1 FROM bfs b JOIN links l ON l.Origin = b.Airport
  WHERE b.Legs < (SELECT k FROM n))
SELECT Airport, CAST(min(Legs) AS INTEGER) AS Legs FROM bfs GROUP BY Airport"""

ROUTE_COMPONENTS_SQL = _RECURSIVE_CLEAN_CTE + """,
und AS (SELECT DISTINCT Origin AS a, Dest AS b FROM clean
        UNION SELECT DISTINCT Dest, Origin FROM clean),
reach(a, b) AS (
  SELECT a, a FROM und
  UNION
  SELECT r.a, u.b FROM reach r JOIN und u ON r.b = u.a)
SELECT a AS Airport, min(b) AS Component FROM reach GROUP BY a"""
