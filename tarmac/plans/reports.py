"""Report jobs: raw tables in, one report out.

The project's nine published reports (and the top-n preview) also export
their rows as delimited text; the other reports only return their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import approx, disruptions, reports
from tarmac.operators.maps import state_lookup_gaps, state_metric_map
from tarmac.plans.common import clean_table, export_report, output_dir
from tarmac.sources.tables import read_table


def _published(op, name):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        return export_report(op(clean_table(spark, data_dir)), output_dir(spark, out_dir, name))
    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = (f"{op.__doc__.strip().splitlines()[0]}\n\n"
                   "Reads the raw tables in ``data_dir``, cleans them and exports the rows"
                   " as delimited text to ``out_dir``.")
    return job


def _plain(op, name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(clean_table(spark, data_dir))
    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = (f"{op.__doc__.strip().splitlines()[0]}\n\n"
                   "Reads the raw tables in ``data_dir`` and cleans them first.")
    return job


airline_avg_delay = _published(reports.airline_avg_delay, "airline_avg_delay")
cancellations_by_month = _published(reports.cancellations_by_month, "cancellations_by_month")
cancellations_by_weekday = _published(reports.cancellations_by_weekday, "cancellations_by_weekday")
operated_by_month = _published(reports.operated_by_month, "operated_by_month")
operated_by_weekday = _published(reports.operated_by_weekday, "operated_by_weekday")
delay_cause_counts = _published(reports.delay_cause_counts, "delay_cause_counts")
state_delay_rate = _published(reports.state_delay_rate, "state_delay_rate")
state_total_delays = _published(reports.state_total_delays, "state_total_delays")
popular_destinations = _published(reports.popular_destinations, "popular_destinations")


def top_delay_rate_states(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n origin states with the highest delay rate."""
    return reports.top_delay_rate_states(clean_table(spark, data_dir), n)


delayed_by_month = _plain(reports.delayed_by_month, "delayed_by_month")
delayed_by_weekday = _plain(reports.delayed_by_weekday, "delayed_by_weekday")
arrival_status_by_airline = _plain(reports.arrival_status_by_airline, "arrival_status_by_airline")
monthly_airline_delay = _plain(reports.monthly_airline_delay, "monthly_airline_delay")
cancellation_reasons_by_month = _plain(reports.cancellation_reasons_by_month,
                                       "cancellation_reasons_by_month")
route_traffic = _plain(reports.route_traffic, "route_traffic")
airport_movements = _plain(reports.airport_movements, "airport_movements")
daily_operations = _plain(reports.daily_operations, "daily_operations")
departure_hour_delay = _plain(reports.departure_hour_delay, "departure_hour_delay")
origin_taxi_out = _plain(reports.origin_taxi_out, "origin_taxi_out")
cause_minutes_by_airline = _plain(reports.cause_minutes_by_airline, "cause_minutes_by_airline")
state_cancellation_rate = _plain(reports.state_cancellation_rate, "state_cancellation_rate")
airline_state_delays = _plain(reports.airline_state_delays, "airline_state_delays")
diverted_by_origin = _plain(reports.diverted_by_origin, "diverted_by_origin")
airport_delay_rate = _plain(reports.airport_delay_rate, "airport_delay_rate")
weekday_hour_delay = _plain(reports.weekday_hour_delay, "weekday_hour_delay")
route_carrier_share = _plain(reports.route_carrier_share, "route_carrier_share")

airline_monthly_cancellation_rate = _plain(disruptions.airline_monthly_cancellation_rate,
                                           "airline_monthly_cancellation_rate")
cause_minutes_by_month = _plain(disruptions.cause_minutes_by_month, "cause_minutes_by_month")
airport_worst_cancellation_day = _plain(disruptions.airport_worst_cancellation_day,
                                        "airport_worst_cancellation_day")
route_clock_difference = _plain(disruptions.route_clock_difference, "route_clock_difference")


unusual_airport_days = _plain(disruptions.unusual_airport_days, "unusual_airport_days")
airports_disrupted_together = _plain(disruptions.airports_disrupted_together, "airports_disrupted_together")


def delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports and causes where the delays began that aircraft carried into later legs."""
    return disruptions.delay_root_causes(read_table(spark, data_dir, "rotation_flights"))


def conflicting_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that the raw records hold more than once with different values."""
    return disruptions.conflicting_flight_records(read_table(spark, data_dir, "raw_flights"))


def route_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-aircraft minutes passed on to the aircraft's next leg, per route."""
    return disruptions.route_delay_propagation(read_table(spark, data_dir, "rotation_flights"))


def on_time_arrival_rate(spark: SparkSession, data_dir: str, threshold: int = 15) -> DataFrame:
    """Share of recorded arrivals less than ``threshold`` minutes late, per airline."""
    return reports.on_time_arrival_rate(clean_table(spark, data_dir), threshold)


def distance_band_delay(spark: SparkSession, data_dir: str, width: int = 250) -> DataFrame:
    """Delay rate per distance band of ``width`` miles."""
    return reports.distance_band_delay(clean_table(spark, data_dir), width)


def approx_distinct_aircraft_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per carrier code, from the raw records."""
    return approx.distinct_aircraft_per_airline(read_table(spark, data_dir, "raw_flights"))


approx_arrival_delay_quantiles = _plain(approx.arrival_delay_quantiles,
                                        "approx_arrival_delay_quantiles")
approx_distinct_destinations_by_state = _plain(approx.distinct_destinations_by_state,
                                               "approx_distinct_destinations_by_state")


def approx_top_routes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most flown routes with their flight counts."""
    return approx.top_routes(clean_table(spark, data_dir), k)


def _map_job(report_op, code_col: str, metric: str, name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        report = report_op(clean_table(spark, data_dir))
        return state_metric_map(report, code_col, metric,
                                read_table(spark, data_dir, "state_names"),
                                read_table(spark, data_dir, "state_shapes"))
    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = f"{metric} for every region of the map layer, 0 where no flights match."
    return job


state_delay_rate_map = _map_job(reports.state_delay_rate, "OriginState", "DelayRate",
                                "state_delay_rate_map")
state_total_delays_map = _map_job(reports.state_total_delays, "OriginState", "TotalDelays",
                                  "state_total_delays_map")
popular_destinations_map = _map_job(reports.popular_destinations, "DestState", "TotalFlights",
                                    "popular_destinations_map")


def state_lookup_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """State codes and names that cannot reach the maps, with affected flights."""
    return state_lookup_gaps(clean_table(spark, data_dir),
                             read_table(spark, data_dir, "state_names"),
                             read_table(spark, data_dir, "state_shapes"))
