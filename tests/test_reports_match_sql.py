"""Each report job against its reference SQL, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tarmac.operators import clean, enrich, maps, profile, reports
from tarmac.plans import preparation
from tarmac.plans import reports as jobs

from conftest import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (jobs.airline_avg_delay, reports.AIRLINE_AVG_DELAY_SQL, True),
    (jobs.cancellations_by_month, reports.CANCELLATIONS_BY_MONTH_SQL, True),
    (jobs.cancellations_by_weekday, reports.CANCELLATIONS_BY_WEEKDAY_SQL, True),
    (jobs.operated_by_month, reports.OPERATED_BY_MONTH_SQL, True),
    (jobs.operated_by_weekday, reports.OPERATED_BY_WEEKDAY_SQL, True),
    (jobs.delay_cause_counts, reports.DELAY_CAUSE_COUNTS_SQL, True),
    (jobs.state_delay_rate, reports.STATE_DELAY_RATE_SQL, True),
    (jobs.state_total_delays, reports.STATE_TOTAL_DELAYS_SQL, True),
    (jobs.popular_destinations, reports.POPULAR_DESTINATIONS_SQL, True),
    (jobs.top_delay_rate_states, reports.TOP_DELAY_RATE_STATES_SQL, True),
    (jobs.delayed_by_month, reports.DELAYED_BY_MONTH_SQL, True),
    (jobs.delayed_by_weekday, reports.DELAYED_BY_WEEKDAY_SQL, True),
    (jobs.arrival_status_by_airline, reports.ARRIVAL_STATUS_BY_AIRLINE_SQL, False),
    (jobs.monthly_airline_delay, reports.MONTHLY_AIRLINE_DELAY_SQL, False),
    (jobs.cancellation_reasons_by_month, reports.CANCELLATION_REASONS_BY_MONTH_SQL, False),
    (jobs.route_traffic, reports.ROUTE_TRAFFIC_SQL, False),
    (jobs.airport_movements, reports.AIRPORT_MOVEMENTS_SQL, False),
    (jobs.daily_operations, reports.DAILY_OPERATIONS_SQL, False),
    (jobs.departure_hour_delay, reports.DEPARTURE_HOUR_DELAY_SQL, False),
    (jobs.origin_taxi_out, reports.ORIGIN_TAXI_OUT_SQL, False),
    (jobs.cause_minutes_by_airline, reports.CAUSE_MINUTES_BY_AIRLINE_SQL, False),
    (jobs.state_cancellation_rate, reports.STATE_CANCELLATION_RATE_SQL, True),
    (jobs.airline_state_delays, reports.AIRLINE_STATE_DELAYS_SQL, False),
    (jobs.diverted_by_origin, reports.DIVERTED_BY_ORIGIN_SQL, False),
    (jobs.distance_band_delay, reports.DISTANCE_BAND_DELAY_SQL, False),
    (jobs.on_time_arrival_rate, reports.ON_TIME_ARRIVAL_RATE_SQL, True),
    (jobs.airport_delay_rate, reports.AIRPORT_DELAY_RATE_SQL, True),
    (jobs.weekday_hour_delay, reports.WEEKDAY_HOUR_DELAY_SQL, False),
    (jobs.route_carrier_share, reports.ROUTE_CARRIER_SHARE_SQL, False),
    (jobs.state_delay_rate_map, maps.STATE_DELAY_RATE_MAP_SQL, False),
    (jobs.state_total_delays_map, maps.STATE_TOTAL_DELAYS_MAP_SQL, False),
    (jobs.popular_destinations_map, maps.POPULAR_DESTINATIONS_MAP_SQL, False),
    (jobs.state_lookup_gaps_job, maps.STATE_LOOKUP_GAPS_SQL, False),
    (preparation.flight_enrichment, clean.FLIGHT_ENRICHMENT_SQL, False),
    (preparation.flight_cleaning, clean.FLIGHT_CLEANING_SQL, False),
    (preparation.dedup_summary, clean.DEDUP_SUMMARY_SQL, False),
    (preparation.sentinel_audit, clean.SENTINEL_AUDIT_SQL, False),
    (preparation.raw_month_values, profile.RAW_MONTH_VALUES_SQL, False),
    (preparation.min_arrival_delay, profile.MIN_ARRIVAL_DELAY_SQL, False),
    (preparation.invalid_flight_dates, profile.INVALID_FLIGHT_DATES_SQL, False),
    (preparation.carrier_names_in_use, profile.CARRIER_NAMES_IN_USE_SQL, False),
    (preparation.airport_code_collisions, profile.AIRPORT_CODE_COLLISIONS_SQL, False),
    (preparation.raw_null_profile, profile.RAW_NULL_PROFILE_SQL, False),
    (preparation.enriched_null_profile, profile.ENRICHED_NULL_PROFILE_SQL, False),
    (preparation.enrichment_rejects, enrich.ENRICHMENT_REJECTS_SQL, False),
    (preparation.unmatched_codes, enrich.UNMATCHED_CODES_SQL, False),
    (preparation.raw_file_inspection, profile.RAW_FILE_INSPECTION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf001, job, sql, ordered):
    actual = rows_of_spark(job(spark, sf001))
    expected = rows_of_duck(duck, sql)
    assert_same_rows(actual, expected, ordered=ordered)
