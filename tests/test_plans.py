"""Physical plan checks: broadcast dimension joins, one shuffle to clean,
filters and projections pushed to the Parquet scan, no Python evaluation."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from tarmac.operators import reports
from tarmac.plans.common import clean_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_clean_plan_shape(spark, sf001):
    text = plan_text(clean_table(spark, sf001))
    tree = text.split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in tree
    assert "PushedFilters: [IsNotNull(UniqueCarrier)]" in text
    assert "PushedFilters: [IsNotNull(city)]" in text
    assert "TailNum" not in re.findall(r"ReadSchema: struct<Year.*", text)[0]
    # the flight rows are shuffled once (duplicate removal); the other
    # exchanges are the small de-duplicated dimensions
    flight_side = tree.split("BroadcastExchange")[0]
    assert flight_side.count("Exchange") == 1


def test_airport_list_is_deduplicated_once_for_both_roles(spark, sf001):
    df = reports.state_delay_rate(clean_table(spark, sf001))
    df.collect()  # reuse of exchanges shows in the executed adaptive plan
    assert "ReusedExchange" in plan_text(df)


def test_reports_stay_in_the_jvm(spark, sf001):
    clean = clean_table(spark, sf001)
    for op in [reports.airline_avg_delay, reports.state_delay_rate, reports.delay_cause_counts,
               reports.airport_movements, reports.arrival_status_by_airline]:
        df = op(clean)
        df.collect()  # the adaptive plan shows its code-generated stages once it has run
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text, op.__name__
        assert "codegen id" in text, op.__name__


def test_report_aggregates_partially_before_the_shuffle(spark, sf001):
    text = plan_text(reports.state_delay_rate(clean_table(spark, sf001)))
    tree = text.split("\n\n")[0]
    top = tree.split("BroadcastHashJoin")[0]
    # partial aggregate, exchange on the state, final aggregate, then the sort
    assert top.count("HashAggregate") >= 2
    assert "partial_count" in text
    assert re.search(r"hashpartitioning\(OriginState", text)
