"""Streaming jobs: files arriving in batches, a stop and a restart, late records.

The landing files are cut from the sf0.01 raw flights by the test itself.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import reports
from tarmac.operators.clean import clean_flights
from tarmac.plans.common import clean_table
from tarmac.sources.tables import read_table
from tarmac.streaming import flights as stream

from conftest import assert_same_rows, rows_of_spark


def _land(spark, sf001, landing, parts, pieces):
    """Write the raw flights as `pieces` files, shuffled so dates arrive out of order,
    and return their paths; files are moved into the landing folder later."""
    staging = os.path.join(landing + "_staging")
    raw = read_table(spark, sf001, "raw_flights")
    (raw.withColumn("piece", F.pmod(F.xxhash64(*raw.columns), F.lit(pieces)))
     .repartition(pieces, "piece").write.mode("overwrite").partitionBy("piece")
     .parquet(staging))
    files = []
    for p in range(pieces):
        d = os.path.join(staging, f"piece={p}")
        files += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)
    return files


def _arrive(files, landing, prefix="flights"):
    for i, f in enumerate(files):
        os.link(f, os.path.join(landing, f"{prefix}-{i:04d}-{os.path.basename(f)}"))


def test_cleaning_stream_survives_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    files = _land(spark, sf001, landing, None, 6)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    half = len(files) // 2
    _arrive(files[:half], landing)
    stream.run_clean_stream(spark, landing, sf001, table, ckpt, max_files_per_trigger=1)
    # the job stops here; more files arrive (including repeats of earlier rows)
    for i, f in enumerate(files[half:] + files[:1]):
        os.link(f, os.path.join(landing, f"late-{i:04d}-{os.path.basename(f)}"))
    result = stream.run_clean_stream(spark, landing, sf001, table, ckpt, max_files_per_trigger=2)
    assert_same_rows(rows_of_spark(result.select(schemas.CLEAN_NAMES)),
                     rows_of_spark(clean_table(spark, sf001)))


def test_report_streams_match_batch_after_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    files = _land(spark, sf001, landing, None, 4)
    clean = clean_table(spark, sf001)
    for op in [reports.state_delay_rate, reports.daily_operations, reports.airline_avg_delay,
               reports.delay_cause_counts, reports.cancellations_by_month]:
        out = os.path.join(scratch, op.__name__)
        land = os.path.join(out, "landing")
        os.makedirs(land)
        _arrive(files[:2], land)
        stream.run_report_stream(spark, op, land, sf001, out + "/table", out + "/ckpt",
                                 max_files_per_trigger=1)
        _arrive(files[2:], land)
        os.link(files[0], os.path.join(land, "repeat.parquet"))
        result = stream.run_report_stream(spark, op, land, sf001, out + "/table",
                                          out + "/ckpt", max_files_per_trigger=1)
        assert_same_rows(rows_of_spark(result), rows_of_spark(op(clean)))


def test_registered_streaming_jobs_read_the_data_folder(spark, sf001, scratch):
    got = stream.streaming_cancellations_by_month(spark, sf001, out_dir=scratch)
    assert_same_rows(rows_of_spark(got),
                     rows_of_spark(reports.cancellations_by_month(clean_table(spark, sf001))))


def test_old_files_arriving_late_are_read(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    files = _land(spark, sf001, landing, None, 3)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _arrive(files[:2], landing)
    stream.run_clean_stream(spark, landing, sf001, table, ckpt)
    # a delivery of old records: its file carries a timestamp years in the past
    late = os.path.join(landing, "old-delivery.parquet")
    with open(files[2], "rb") as src, open(late, "wb") as dst:
        dst.write(src.read())
    os.utime(late, (0, 0))
    result = stream.run_clean_stream(spark, landing, sf001, table, ckpt)
    assert_same_rows(rows_of_spark(result.select(schemas.CLEAN_NAMES)),
                     rows_of_spark(clean_table(spark, sf001)))


def test_continuous_report_stream_picks_up_new_files(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    files = _land(spark, sf001, landing, None, 2)
    out = os.path.join(scratch, "report")
    _arrive(files[:1], landing)
    query = stream.start_report_stream(spark, reports.cancellations_by_month, landing, sf001,
                                       out + "/table", out + "/ckpt", every="1 second")
    try:
        query.processAllAvailable()
        _arrive(files[1:], landing, prefix="later")
        query.processAllAvailable()
    finally:
        query.stop()
    got = stream.read_report(spark, out + "/table")
    assert_same_rows(rows_of_spark(got),
                     rows_of_spark(reports.cancellations_by_month(clean_table(spark, sf001))))


def test_stream_of_delimited_files(spark, sf001, scratch):
    from tarmac.sources.delimited import write_csv
    from tarmac.sources.tables import FORMAT_SETTING
    csv_dir = os.path.join(scratch, "csv")
    for name in ["raw_flights", "airports", "carriers"]:
        table = read_table(spark, sf001, name, "parquet")
        write_csv(table.repartition(3) if name == "raw_flights" else table,
                  os.path.join(csv_dir, f"{name}.csv"), header=True)
    out = os.path.join(scratch, "out")
    spark.conf.set(FORMAT_SETTING, "csv")
    try:
        got = rows_of_spark(stream.run_report_stream(
            spark, reports.state_delay_rate, os.path.join(csv_dir, "raw_flights.csv"), csv_dir,
            out + "/table", out + "/ckpt", max_files_per_trigger=1))
        expected = rows_of_spark(reports.state_delay_rate(clean_table(spark, csv_dir)))
    finally:
        spark.conf.unset(FORMAT_SETTING)
    assert_same_rows(got, expected)


def test_batch_that_fails_midway_is_redone_after_restart(spark, sf001, scratch):
    import shutil

    import pytest
    from pyspark.errors import StreamingQueryException

    landing = os.path.join(scratch, "landing")
    files = _land(spark, sf001, landing, None, 3)
    out = os.path.join(scratch, "report")
    _arrive(files[:2], landing)
    stream.run_report_stream(spark, reports.state_delay_rate, landing, sf001,
                             out + "/table", out + "/ckpt")
    # a delivery that cannot be read yet: made-up bytes under a Parquet name
    broken = os.path.join(landing, "late-delivery.parquet")
    with open(broken, "wb") as f:
        f.write(b"not parquet data")
    with pytest.raises(StreamingQueryException):
        stream.run_report_stream(spark, reports.state_delay_rate, landing, sf001,
                                 out + "/table", out + "/ckpt")
    shutil.copyfile(files[2], broken)
    result = stream.run_report_stream(spark, reports.state_delay_rate, landing, sf001,
                                      out + "/table", out + "/ckpt")
    assert_same_rows(rows_of_spark(result),
                     rows_of_spark(reports.state_delay_rate(clean_table(spark, sf001))))


def test_cleaning_stream_keeps_no_flights_in_its_state(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    _arrive(_land(spark, sf001, landing, None, 2), landing)
    query = stream.start_clean_stream(spark, landing, sf001, os.path.join(scratch, "table"),
                                      os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    assert query.lastProgress and not query.lastProgress.stateOperators


def test_batch_written_in_part_is_completed_when_it_is_done_again(spark, sf001, scratch):
    raw, table = read_table(spark, sf001, "raw_flights"), os.path.join(scratch, "table")
    lists = read_table(spark, sf001, "airports"), read_table(spark, sf001, "carriers")
    stream.add_clean_rows(raw.where("FlightNum % 3 = 0"), *lists, table)
    for _ in range(2):
        stream.add_clean_rows(raw, *lists, table)
    assert_same_rows(rows_of_spark(stream.read_clean_rows(spark, table)),
                     rows_of_spark(clean_table(spark, sf001)))


def test_rows_with_odd_dates_are_told_apart_and_kept_once(spark, sf001, scratch):
    table = os.path.join(scratch, "table")
    lists = read_table(spark, sf001, "airports"), read_table(spark, sf001, "carriers")
    usable = clean_table(spark, sf001).select("UniqueCarrier", "Origin", "Dest").limit(1)
    raw = read_table(spark, sf001, "raw_flights")
    flight = raw.join(usable, ["UniqueCarrier", "Origin", "Dest"]).select(raw.columns).limit(1)
    # made-up dates: without a year, month or day, and two days that read alike as text
    dates = spark.createDataFrame([(None, 1, 2), (2008, None, 2), (2008, 1, None), (2008, 1, 120), (2008, 1, 121)],
                                  "Year int, Month int, DayofMonth int")
    raw = flight.drop("Year", "Month", "DayofMonth").join(dates).select(flight.columns)
    expected = clean_flights(raw, *lists)
    assert expected.count() == 5
    for _ in range(2):
        stream.add_clean_rows(raw, *lists, table)
    assert_same_rows(rows_of_spark(stream.read_clean_rows(spark, table)), rows_of_spark(expected))
