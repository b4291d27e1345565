"""The cleaning and main reports on the small table copy with NULLs and repeats."""

from __future__ import annotations

import os

import duckdb
import pytest

from tarmac.operators import clean, maps, reports
from tarmac.plans import preparation
from tarmac.plans import reports as jobs

from conftest import TABLES, assert_same_rows, data_root, rows_of_duck, rows_of_spark

CASES = [
    (preparation.flight_cleaning, clean.FLIGHT_CLEANING_SQL),
    (preparation.dedup_summary, clean.DEDUP_SUMMARY_SQL),
    (jobs.airline_avg_delay, reports.AIRLINE_AVG_DELAY_SQL),
    (jobs.state_delay_rate, reports.STATE_DELAY_RATE_SQL),
    (jobs.operated_by_weekday, reports.OPERATED_BY_WEEKDAY_SQL),
    (jobs.delay_cause_counts, reports.DELAY_CAUSE_COUNTS_SQL),
    (jobs.daily_operations, reports.DAILY_OPERATIONS_SQL),
    (jobs.state_lookup_gaps_job, maps.STATE_LOOKUP_GAPS_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    d = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(d):
        d = os.path.join(data_root(), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd table copy next to the scale folders")
    return d


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, odd_duck, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(odd_duck, sql))
