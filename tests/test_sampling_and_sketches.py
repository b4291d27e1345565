"""Sampling, splitting and sketches against brute-force results."""

from __future__ import annotations

import pytest

from tarmac.operators import approx
from tarmac.plans.common import clean_table
from tarmac.plans import preparation

from conftest import rows_of_duck, rows_of_spark


def test_sample_larger_than_input_fails_before_writing(spark, sf001, scratch):
    with pytest.raises(ValueError):
        preparation.enriched_sample(spark, sf001, n=10_000_000, out_dir=scratch)
    import os
    assert not os.path.exists(os.path.join(scratch, "sample"))


def test_distinct_estimates_within_ten_percent(spark, duck, sf001):
    from tarmac.sources.tables import read_table
    est = {r[0]: r for r in rows_of_spark(
        approx.distinct_aircraft_per_airline(read_table(spark, sf001, "raw_flights")))}
    for carrier, flights, exact in rows_of_duck(duck, approx.DISTINCT_AIRCRAFT_EXACT_SQL):
        assert est[carrier][1] == flights
        assert abs(est[carrier][2] - exact) <= 0.1 * exact
    clean = clean_table(spark, sf001)
    est = {r[0]: r for r in rows_of_spark(approx.distinct_destinations_by_state(clean))}
    for state, flights, exact in rows_of_duck(duck, approx.DISTINCT_DESTINATIONS_EXACT_SQL):
        assert est[state][1] == flights
        assert abs(est[state][2] - exact) <= 0.1 * exact


def test_quantile_ranks_within_bound(spark, duck, sf001):
    clean = clean_table(spark, sf001)
    est = {r[0]: r for r in rows_of_spark(approx.arrival_delay_quantiles(clean))}
    values: dict = {}
    for airline, delay in rows_of_duck(duck, approx.ARRIVAL_DELAYS_SQL):
        values.setdefault(airline, []).append(delay)
    for airline, vals in values.items():
        vals.sort()
        n = len(vals)
        _, flights, p50, p90 = est[airline]
        assert flights == n
        for q, v in ((0.5, p50), (0.9, p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            # some rank of value v lies within 0.01 * n of q * n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (airline, q)


def test_top_routes_within_bound(spark, duck, sf001):
    clean = clean_table(spark, sf001)
    got = rows_of_spark(approx.top_routes(clean, 20))
    exact = {(o, d): n for o, d, n in rows_of_duck(duck, approx.TOP_ROUTES_EXACT_SQL)}
    total = sum(exact.values())
    e = 0.001 * total
    kth = sorted(exact.values(), reverse=True)[19]
    assert len(got) <= 20
    for o, d, n in got:
        assert abs(n - exact[(o, d)]) <= e
        assert exact[(o, d)] >= kth - 2 * e
    chosen = {(o, d) for o, d, _ in got}
    assert all(k in chosen for k, n in exact.items() if n > kth + 2 * e)
