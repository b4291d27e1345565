"""Text files of large tables are compressed, and none grows with the table."""

from __future__ import annotations

import glob
import gzip
import os

from tarmac import schemas
from tarmac.plans.preparation import flight_cleaning
from tarmac.sources import delimited
from tarmac.sources.delimited import read_csv_typed, write_large_csv


def test_clean_file_comes_compressed_and_in_bounded_files(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 200)
    stored = flight_cleaning(spark, sf0001, scratch)
    files = glob.glob(os.path.join(scratch, "clean", "part-*"))
    lengths = []
    for file in files:
        with gzip.open(file, "rt") as text:
            lengths.append(len(text.readlines()))
    assert max(lengths) <= 200 and sum(lengths) == stored.count() > 200
    again = read_csv_typed(spark, os.path.join(scratch, "clean"), schemas.CLEAN)
    assert again.count() == stored.count()


def test_large_text_is_compressed_at_the_fastest_level(spark, scratch):
    rows = spark.range(0, 50_000, 1, 1).selectExpr("id", "hash(id) % 1000 AS n", "'Los Angeles' AS city")
    write_large_csv(rows, scratch)
    [file] = glob.glob(os.path.join(scratch, "part-*"))
    with gzip.open(file) as text:
        plain = text.read()
    packed = {level: len(gzip.compress(plain, level)) for level in (1, 6)}
    size = os.path.getsize(file)
    assert abs(size - packed[1]) < abs(size - packed[6])
