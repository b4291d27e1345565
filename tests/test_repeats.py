"""Repeats in large tables: only rows that share a hash may be moved and compared whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators import disruptions, repeats
from tarmac.plans.common import clean_table
from tarmac.sources.tables import read_table

from conftest import assert_same_rows, rows_of_spark


@pytest.fixture()
def large(monkeypatch):
    """Every table counts as large."""
    monkeypatch.setattr(repeats, "SMALL_TABLE_ROWS", 0)


def test_large_tables_lose_their_repeats(spark, large):
    rows = [(1, None), (None, 1), (1, None), (2, "a"), (None, None), (None, None), (3, "b")]
    df = spark.createDataFrame([(a, None if b is None else str(b)) for a, b in rows], "a int, b string")
    assert_same_rows(rows_of_spark(repeats.distinct_rows(df)), rows_of_spark(df.distinct()))


def test_tables_full_of_repeats_are_compared_whole(spark, large, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_SHARED_HASHES", 2)
    df = spark.createDataFrame([(n % 5,) for n in range(20)], "a int")
    assert sorted(rows_of_spark(repeats.distinct_rows(df))) == [(n,) for n in range(5)]


def test_cleaning_a_large_table_gives_the_same_rows(spark, sf0001, monkeypatch):
    expected = rows_of_spark(clean_table(spark, sf0001))
    monkeypatch.setattr(repeats, "SMALL_TABLE_ROWS", 0)
    cleaned = clean_table(spark, sf0001)
    # unique rows pass by the comparison of whole rows
    assert "LeftAnti" in cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(rows_of_spark(cleaned), expected)


def test_conflicts_in_a_large_table_are_the_same(spark, sf0001, monkeypatch):
    raw = read_table(spark, sf0001, "raw_flights")
    raw = raw.unionByName(raw.limit(9).withColumn("TaxiOut", F.lit(77)))
    expected = rows_of_spark(disruptions.conflicting_flight_records(raw))
    monkeypatch.setattr(repeats, "SMALL_TABLE_ROWS", 0)
    found = disruptions.conflicting_flight_records(raw)
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    assert expected
    assert_same_rows(rows_of_spark(found), expected)
