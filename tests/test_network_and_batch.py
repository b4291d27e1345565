"""Route-network jobs against recursive SQL, and the report batch's outputs."""

from __future__ import annotations

import os

from tarmac.operators import network
from tarmac.plans import batch, reports
from tarmac.plans import network as jobs
from tarmac.plans.common import clean_table

from conftest import assert_same_rows, rows_of_duck, rows_of_spark


def test_hub_reachability_matches_sql(spark, duck, sf001):
    assert_same_rows(rows_of_spark(jobs.hub_reachability(spark, sf001)),
                     rows_of_duck(duck, network.HUB_REACHABILITY_SQL))


def test_route_components_match_sql(spark, duck, sf001):
    assert_same_rows(rows_of_spark(jobs.route_components(spark, sf001)),
                     rows_of_duck(duck, network.ROUTE_COMPONENTS_SQL))


def test_reachability_from_a_chosen_hub_on_a_made_up_network(spark):
    # a made-up network: A->B->C, C->A, D->E (D, E unreachable from A)
    clean = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "A"), ("D", "E"), ("A", "B")],
                                  "Origin string, Dest string")
    got = sorted(map(tuple, network.hub_reachability(clean, hub="A").collect()))
    assert got == [("A", 0), ("B", 1), ("C", 2)]
    comps = sorted(map(tuple, network.route_components(clean).collect()))
    assert comps == [("A", "A"), ("B", "A"), ("C", "A"), ("D", "D"), ("E", "D")]


def test_report_batch_writes_every_output(spark, sf001, scratch):
    summary = {r.output: r for r in batch.flight_report_batch(spark, sf001, out_dir=scratch)
               .collect()}
    assert set(summary) == {"clean"} | set(batch.REPORTS) | set(batch.MAPS)
    assert summary["clean"].rows == clean_table(spark, sf001).count()
    assert summary["state_delay_rate"].rows == reports.state_delay_rate(spark, sf001).count()
    for name in batch.REPORTS:
        assert os.path.isdir(os.path.join(scratch, name))


def test_report_batch_outputs_match_sql(spark, duck, sf001, scratch):
    from tarmac.operators import maps
    from tarmac.operators import reports as report_ops
    from tarmac.sources.delimited import read_csv_header

    batch.flight_report_batch(spark, sf001, out_dir=scratch)
    rate_map = read_csv_header(spark, os.path.join(scratch, "state_delay_rate_map"),
                               spark.sql("SELECT '' AS NAME, 0D AS DelayRate").schema)
    assert_same_rows(rows_of_spark(rate_map), rows_of_duck(duck, maps.STATE_DELAY_RATE_MAP_SQL))
    months = read_csv_header(spark, os.path.join(scratch, "cancellations_by_month"),
                             spark.sql("SELECT 0 AS Month, 0L AS TotalCancellations").schema)
    assert_same_rows(rows_of_spark(months),
                     rows_of_duck(duck, report_ops.CANCELLATIONS_BY_MONTH_SQL))
