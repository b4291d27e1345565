"""The cleaning plan removes duplicates before the joins; the result must equal
removing duplicates from the joined rows.  Also the shape profile."""

from __future__ import annotations

import os

from tarmac.operators.clean import clean_enriched, clean_flights
from tarmac.operators.enrich import enrich_flights
from tarmac.operators.profile import table_shape
from tarmac.sources import load_tables

from conftest import assert_same_rows, data_root, rows_of_spark


def test_dedup_before_joins_equals_dedup_after(spark, sf001):
    for folder in [sf001, os.path.join(data_root(), "odd")]:
        if not os.path.isdir(folder):
            continue
        t = load_tables(spark, folder)
        early = clean_flights(t.raw_flights, t.airports, t.carriers)
        late = clean_enriched(enrich_flights(t.raw_flights, t.airports, t.carriers))
        assert_same_rows(rows_of_spark(early), rows_of_spark(late))


def test_table_shape(spark, sf001):
    t = load_tables(spark, sf001)
    row = table_shape(t.carriers).first()
    assert (row.row_count, row.column_count) == (t.carriers.count(), 2)
