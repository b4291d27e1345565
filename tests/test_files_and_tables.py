"""Delimited-text round trips, the catalog table and the raw-file inspection."""

from __future__ import annotations

import os

from tarmac import schemas
from tarmac.plans import preparation
from tarmac.plans.common import clean_table
from tarmac.sources.catalog import load_clean_table
from tarmac.sources.delimited import read_csv_header, read_csv_typed, write_csv

from conftest import assert_same_rows, rows_of_duck, rows_of_spark


def test_awkward_text_survives_a_round_trip(spark, scratch):
    # made-up values with commas, quotes, tabs, padding, a line break and the N/A marker
    rows = [("a,b", 'say "hi"', "\tpad ", "N/A", 1), (None, "", "x", "two\nlines", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, n int")
    path = os.path.join(scratch, "t")
    write_csv(df, path, header=False)
    back = read_csv_typed(spark, path, df.schema)
    expected = [("a,b", 'say "hi"', "\tpad ", "N/A", 1), (None, None, "x", "two\nlines", None)]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_integers_written_as_decimals_read_back(spark, scratch):
    path = os.path.join(scratch, "nums")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("12.0,x\nx,\n,7\n")
    back = read_csv_typed(spark, path, schemas._struct([("a", schemas.INT), ("b", schemas.INT)]))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [(12, None), (None, None), (None, 7)], key=str)


def test_header_reader_treats_na_as_missing(spark, scratch):
    path = os.path.join(scratch, "hdr")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("Code,Description\nAA,NA\nBB,\n")
    back = read_csv_header(spark, path, schemas.CARRIERS)
    assert sorted(map(tuple, back.collect())) == [("AA", None), ("BB", None)]


def test_clean_file_round_trip_matches_sql(spark, duck, sf001, scratch):
    got = preparation.clean_file_round_trip(spark, sf001, out_dir=scratch)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck, preparation.CLEAN_FILE_ROUND_TRIP_SQL))


def test_catalog_load_rerun_keeps_one_copy(spark, sf001, scratch):
    clean = clean_table(spark, sf001)
    first = load_clean_table(spark, clean, "test_clean_flights", os.path.join(scratch, "one"))
    n = first.count()
    again = load_clean_table(spark, clean, "test_clean_flights", os.path.join(scratch, "one"))
    assert again.count() == n == clean.count()
    assert [f.name for f in again.schema.fields] == schemas.CLEAN_NAMES


def test_raw_file_inspection(spark, sf001):
    rows = preparation.raw_file_inspection(spark, sf001).collect()
    flights = [r for r in rows if r.table_name == "raw_flights"]
    assert [r.column_name for r in sorted(flights, key=lambda r: r.column_position)] == \
        [n for n, _ in schemas.RAW_FLIGHT_COLUMNS]
    assert {r.column_count for r in flights} == {29}
    carriers = [r for r in rows if r.table_name == "carriers"]
    assert {(r.column_name, r.column_type) for r in carriers} == {("Code", "string"),
                                                                 ("Description", "string")}
    n = spark.read.parquet(os.path.join(sf001, "raw_flights.parquet")).count()
    assert {r.row_count for r in flights} == {n}


def test_enrichment_writes_both_copies(spark, sf001, scratch):
    got = preparation.flight_enrichment(spark, sf001, out_dir=scratch)
    plain = read_csv_typed(spark, os.path.join(scratch, "enriched"), schemas.ENRICHED)
    header = read_csv_typed(spark, os.path.join(scratch, "enriched_with_header"),
                            schemas.ENRICHED, header=True)
    assert plain.count() == header.count() == got.count()


def test_fingerprint_tells_multisets_apart(spark):
    from tarmac.operators.profile import table_fingerprint
    a = spark.createDataFrame([(1, None), (None, 1), (1, None)], "x int, y int")
    b = spark.createDataFrame([(None, 1), (1, None), (1, None)], "x int, y int")
    c = spark.createDataFrame([(1, None), (None, 1), (None, 1)], "x int, y int")
    assert table_fingerprint(a).first() == table_fingerprint(b.repartition(3)).first()
    assert table_fingerprint(a).first() != table_fingerprint(c).first()


def test_jobs_run_on_delimited_inputs(spark, sf001, scratch):
    from tarmac.plans import reports
    from tarmac.sources.tables import FORMAT_SETTING, read_table
    csv_dir, parquet_dir = os.path.join(scratch, "csv"), os.path.join(scratch, "parquet")
    for name in ["raw_flights", "airports", "carriers", "state_names", "state_shapes"]:
        write_csv(read_table(spark, sf001, name, "parquet"),
                  os.path.join(csv_dir, f"{name}.csv"), header=True)
        read_table(spark, csv_dir, name, "csv").write.parquet(
            os.path.join(parquet_dir, f"{name}.parquet"))
    spark.conf.set(FORMAT_SETTING, "csv")
    try:
        from_csv = rows_of_spark(reports.state_delay_rate_map(spark, csv_dir))
        rates = rows_of_spark(reports.state_delay_rate(spark, csv_dir, out_dir=scratch + "/o"))
    finally:
        spark.conf.unset(FORMAT_SETTING)
    assert_same_rows(from_csv, rows_of_spark(reports.state_delay_rate_map(spark, parquet_dir)))
    assert_same_rows(rates, rows_of_spark(reports.state_delay_rate(spark, parquet_dir,
                                                                   out_dir=scratch + "/p")))


def test_positional_reader_views_exports_and_write_modes(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from tarmac.sources.catalog import view_query
    from tarmac.sources.delimited import export_query, read_csv_positional

    # made-up report rows
    df = spark.createDataFrame([("A", 3, 1.5), ("B, Inc.", 4, 2.5)], "k string, n int, x double")
    path = os.path.join(scratch, "plain")
    write_csv(df, path, header=False, mode="errorifexists")
    with pytest.raises(AnalysisException):
        write_csv(df, path, header=False, mode="errorifexists")
    back = read_csv_positional(spark, path, ["key", "count", "value"])
    assert back.columns == ["key", "count", "value"]
    assert sorted(map(tuple, back.collect())) == [("A", 3, 1.5), ("B, Inc.", 4, 2.5)]

    total = view_query(df, "made_up_report", "SELECT sum(n) AS n FROM made_up_report")
    assert total.first().n == 7
    exported = os.path.join(scratch, "exported")
    export_query(spark, "SELECT k, n FROM made_up_report WHERE n > 3", exported)
    export_query(spark, "SELECT k, n FROM made_up_report WHERE n > 3", exported)
    again = read_csv_typed(spark, exported, schemas._struct([("k", schemas.STR),
                                                             ("n", schemas.INT)]))
    assert [tuple(r) for r in again.collect()] == [("B, Inc.", 4)]
