"""Jobs that change a stored lake: replay of quarantined rows, erasure, and the documented contract.

All deliveries are made up for the tests.
"""

import re
import tempfile
from datetime import date

import pytest

from tidelake.plans import  replay
from tidelake.session import fresh_dir
from tidelake.sources import lake as storage
from tidelake.sources.lake import read_table

FIRST, SECOND = date(2026, 7, 22), date(2026, 7, 23)


WELL_FORMED = {"wh": "WH-00", "rt": "RT-000", "ord": "ORD-20260722-0000", "cust": "CUST-0000", "shp": "SHP-20260722-0000",
               "ev": "00000000-0000-4000-8000-00000000000"}


def test_rows_read_by_day_replace_stored_days_without_a_shuffle(spark, monkeypatch):
    root, days = fresh_dir(spark, "test-placed"), [date(2026, 7, 1), date(2026, 7, 2)]
    storage.write_days(spark.createDataFrame([(i, d) for d in days for i in range(3)], "id int, ingest_date date"), root, "raw", "orders", days)

    def shuffled(*_):
        raise AssertionError("rows were brought together again")

    monkeypatch.setattr(storage, "by_day", shuffled)
    left = read_table(spark, root, "raw", "orders").where("id > 0")
    storage.rewrite_days(left, root, "raw", "orders", days, placed=True)
    assert sorted(map(tuple, read_table(spark, root, "raw", "orders").collect())) == [(i, d) for i in (1, 2) for d in days]
