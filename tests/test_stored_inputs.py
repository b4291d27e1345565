"""Jobs on stored tables: reruns, folders of part files, and files as they are stored."""

from __future__ import annotations

import os

import pytest

from tarmac.operators import reports
from tarmac.plans import preparation, stored
from tarmac.plans.common import clean_table
from tarmac.sources.tables import read_table
from tarmac.streaming import flights as stream

from conftest import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    """The tables with the raw flights as a folder of part files."""
    path = str(tmp_path_factory.mktemp("tables"))
    for name in ("raw_flights", "airports", "carriers"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def test_streaming_jobs_read_folder_tables_in_report_order(spark, sf0001, folder_tables, scratch):
    clean = clean_table(spark, sf0001)
    out = os.path.join(scratch, "out")
    assert_same_rows(rows_of_spark(stream.streaming_flight_cleaning(spark, folder_tables, out)), rows_of_spark(clean))
    for job, report in ((stream.streaming_cancellations_by_month, reports.cancellations_by_month),
                        (stream.streaming_state_delay_rate, reports.state_delay_rate)):
        for data_dir in (folder_tables, folder_tables):  # the second call goes on from the first
            got = rows_of_spark(job(spark, data_dir, out))
            assert_same_rows(got, rows_of_spark(report(clean)), ordered=True)


def test_table_load_twice_to_one_location_leaves_one_copy(spark, sf0001, scratch):
    n = clean_table(spark, sf0001).count()
    for _ in range(2):
        assert preparation.flight_table_load(spark, sf0001, "rerun_flights", scratch).count() == n


def test_inspection_reports_the_stored_layout(spark, folder_tables, scratch):
    for name in ("raw_flights", "airports"):
        os.symlink(f"{folder_tables}/{name}.parquet", f"{scratch}/{name}.parquet")
    spark.createDataFrame([("Name", 1, "XX")], "Description string, Extra bigint, Code string").write.parquet(
        f"{scratch}/carriers.parquet")
    rows = preparation.raw_file_inspection(spark, scratch).where("table_name = 'carriers'").orderBy("column_position")
    assert [(r.column_name, r.column_type, r.row_count, r.column_count) for r in rows.collect()] == [
        ("Description", "string", 1, 3), ("Extra", "bigint", 1, 3), ("Code", "string", 1, 3)]


def test_reports_on_stored_flights_match_those_on_raw_ones(spark, sf0001, scratch):
    clean = clean_table(spark, sf0001)
    from_file = stored.clean_file_reports(spark, sf0001, out_dir=f"{scratch}/a")
    again = stored.clean_file_reports(spark, "/nowhere", f"{scratch}/a/flights/clean", f"{scratch}/b")
    assert_same_rows(rows_of_spark(again), rows_of_spark(from_file))
    expected = [row for name, report in stored.FILE_REPORTS.items()
                for row in rows_of_spark(stored.long_form(report(clean), name))]
    assert_same_rows(rows_of_spark(from_file), expected)

    from_table = stored.loaded_table_reports(spark, sf0001, out_dir=f"{scratch}/c")
    expected = [row for name in stored.TABLE_STATEMENTS
                for row in rows_of_spark(stored.long_form(getattr(reports, name)(clean), name))]
    assert_same_rows(rows_of_spark(from_table), expected)
    own = stored.loaded_table_reports(spark, sf0001, "clean_flights", {"n": "SELECT 'all', count(*) AS n FROM {table}"})
    assert rows_of_spark(own) == [("n", "all", "n", float(clean.count()))]
