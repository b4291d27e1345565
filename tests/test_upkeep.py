"""Stored tables that are kept up to date, and clean files read without a schema."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tarmac.operators import history
from tarmac.plans import stored, upkeep
from tarmac.plans.common import clean_table
from tarmac.session import materialize
from tarmac.sources.tables import read_table

from conftest import assert_same_rows, rows_of_spark


def delivery(spark, sf, folder, change=lambda raw: raw):
    """A data folder with changed raw flights."""
    for name in ("airports", "carriers"):
        shutil.copy(f"{sf}/{name}.parquet", f"{folder}/{name}.parquet")
    change(read_table(spark, sf, "raw_flights")).write.mode("overwrite").parquet(f"{folder}/raw_flights.parquet")
    return str(folder)


def test_refresh_in_any_order_equals_cleaning_everything(spark, sf0001, scratch):
    for months in (["2008-03"], ["2008-01", "2008-04"], ["2008-02"], ["2008-03"]):
        found = upkeep.monthly_clean_refresh(spark, sf0001, months, scratch)
    assert_same_rows(rows_of_spark(found), rows_of_spark(clean_table(spark, sf0001)))
    assert_same_rows(rows_of_spark(upkeep.monthly_clean_refresh(spark, sf0001)), rows_of_spark(found))


def test_refresh_replaces_corrected_and_emptied_months(spark, sf0001, scratch, tmp_path):
    before = materialize(upkeep.monthly_clean_refresh(spark, sf0001, out_dir=scratch))
    other = delivery(spark, sf0001, tmp_path, lambda raw: raw.withColumn("Distance", F.col("Distance") + 1).where(
        "Month in (1, 2)").withColumn("Origin", F.when(F.col("Month") == 1, F.col("Origin")).otherwise("???")))
    after = upkeep.monthly_clean_refresh(spark, other, out_dir=scratch)
    expected = before.where("Month > 2").unionByName(clean_table(spark, other))
    assert_same_rows(rows_of_spark(after), rows_of_spark(expected))
    assert after.where("Month = 2").isEmpty() and not after.where("Month = 1").isEmpty()


def test_refresh_that_stops_part_way_changes_nothing(spark, sf0001, scratch, monkeypatch):
    upkeep.monthly_clean_refresh(spark, sf0001, ["2008-01"], scratch)
    with monkeypatch.context() as stopped:
        stopped.setattr(upkeep, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.monthly_clean_refresh(spark, sf0001, ["2008-01", "2008-02"], scratch)
    clean = clean_table(spark, sf0001)
    assert_same_rows(rows_of_spark(upkeep.read_clean_months(spark, scratch)), rows_of_spark(clean.where("Month = 1")))
    after = upkeep.monthly_clean_refresh(spark, sf0001, ["2008-01", "2008-02"], scratch)
    assert_same_rows(rows_of_spark(after), rows_of_spark(clean.where("Month < 3")))


def check_history(found, raw, spans):
    dated = [(r.day, r) for r in raw.withColumn("day", F.expr(
        "try_to_date(format_string('%04d-%02d-%02d', Year, Month, DayofMonth))")).collect() if r.day and r.UniqueCarrier]
    seen = {(r.FirstDay, r.LastDay, r.UniqueCarrier): r for r in found.collect()}
    expected = 0
    for first, last in spans(dated):
        rows = [r for day, r in dated if first <= day <= last]
        for carrier in {r.UniqueCarrier for r in rows}:
            own = [r for r in rows if r.UniqueCarrier == carrier]
            got, expected = seen[str(first), str(last), carrier], expected + 1
            aircraft = len({r.TailNum for r in own if r.TailNum is not None})
            assert got.Flights == len(own) and abs(got.Aircraft - aircraft) <= 0.1 * aircraft
            delays = [r.ArrDelay for r in own if r.ArrDelay is not None]
            for p, value in ((0.5, got.P50ArrDelay), (0.9, got.P90ArrDelay)):
                assert (value in delays) if delays else value is None
                assert sum(d < value for d in delays) <= (p + 0.01) * len(delays)
                assert sum(d > value for d in delays) <= (1 - p + 0.01) * len(delays)
    assert len(seen) == expected > 10


def months_and_all(dated):
    days = [d for d, _ in dated]
    starts = {d.replace(day=1) for d in days}
    return {(s, (s + timedelta(31)).replace(day=1) - timedelta(1)) for s in starts} | {(min(days), max(days))}


def test_history_answers_spans_within_the_stated_error(spark, sf001):
    check_history(upkeep.punctuality_history(spark, sf001), read_table(spark, sf001, "raw_flights"), months_and_all)


def test_history_takes_later_deliveries_for_earlier_days(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "raw_flights")
    parts = [raw.where("FlightNum % 3 = 0"), raw.where("FlightNum % 3 > 0 and Month > 1"),
             raw.where("FlightNum % 3 > 0 and Month = 1")]
    for part in parts:
        days = upkeep.add_to_history(spark, part, scratch)
    assert days.groupBy("UniqueCarrier", "Day").count().where("count > 1").isEmpty()
    check_history(history.over_spans(days), raw, months_and_all)
    span = [("2008-01-10", "2008-02-03")] * 2
    assert history.over_spans(days, span).select("FirstDay", "LastDay").distinct().count() == 1


def test_types_follow_from_the_values(spark, tmp_path):
    row = ["2008-01-31", "3000000000", "1.5", "7", ' "quoted", with comma', ""] + ["x"] * 29
    other = ["2008-02-28", "1", "2", "", "N/A", ""] + ["x"] * 29
    text = lambda values: ",".join('"' + v.replace('"', '""') + '"' if '"' in v or "," in v else v for v in values)
    (tmp_path / "dated.csv").write_text("\n".join(map(text, (row, other))))
    (tmp_path / "odd.csv").write_text("\n".join(map(text, (row, ["2008-02-30", *other[1:]]))))
    found = rows_of_spark(stored.inferred_clean_file(spark, "", str(tmp_path / "dated.csv")))
    assert [(kind, missing) for _, _, kind, missing in found[:5]] == [
        ("date", 0), ("bigint", 0), ("double", 0), ("int", 1), ("string", 0)]
    assert found[5][3] == 2 and found[0][:2] == (1, "Date") and found[34][:2] == (35, "ArrDelayFlag")
    assert rows_of_spark(stored.inferred_clean_file(spark, "", str(tmp_path / "odd.csv")))[0][2] == "string"


def test_types_of_the_clean_file(spark, sf0001):
    found = {r.ColumnName: r for r in stored.inferred_clean_file(spark, sf0001).collect()}
    clean = clean_table(spark, sf0001)
    for name, kind in clean.dtypes:
        assert found[name].InferredType == kind or name == "Date"
        empty = F.coalesce(F.col(name).cast("string") == "", F.lit(True))
        assert found[name].MissingValues == clean.where(empty).count()
