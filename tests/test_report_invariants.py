"""Totals that must agree across reports computed from the same clean table."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators import reports
from tarmac.plans.common import clean_table


def total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_report_totals_agree(spark, sf001):
    clean = clean_table(spark, sf001)
    rows = clean.count()
    cancelled = clean.where("Cancelled = 1").count()
    unknown = clean.where("Cancelled IS NULL").count()

    assert total(reports.cancellations_by_month(clean), "TotalCancellations") == cancelled
    assert total(reports.cancellations_by_weekday(clean), "TotalCancellations") == cancelled
    state = reports.state_delay_rate(clean)
    assert total(state, "CancelledFlights") == cancelled
    assert total(state, "TotalFlights") == rows
    assert total(reports.operated_by_month(clean), "TotalDelays") + cancelled + unknown == rows
    assert total(reports.operated_by_weekday(clean), "TotalDelays") + cancelled == rows
    assert total(reports.delay_cause_counts(clean), "Count") == rows
    assert total(reports.popular_destinations(clean), "TotalFlights") == rows
    assert total(reports.delayed_by_month(clean), "DelayedFlights") == total(state, "DelayedFlights")
    moves = reports.airport_movements(clean)
    assert total(moves, "Departures") == total(moves, "Arrivals") == rows
    assert total(reports.daily_operations(clean), "Flights") == rows
    assert total(reports.route_traffic(clean), "Flights") == rows
    shares = reports.arrival_status_by_airline(clean).groupBy("Airline").agg(F.sum("Share"))
    assert all(abs(r[1] - 100.0) < 1e-9 for r in shares.collect())
    route_shares = reports.route_carrier_share(clean).groupBy("Origin", "Dest").agg(F.sum("Share"))
    assert all(abs(r[2] - 100.0) < 1e-9 for r in route_shares.collect())
