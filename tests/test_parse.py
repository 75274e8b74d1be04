"""Strict parsers on odd values (all made up for the test)."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tidelake.functions import parse_as, round_half_away


def _parse(spark, values, type_name):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(parse_as(F.col("s"), type_name)).collect()]


def test_int(spark):
    got = _parse(spark, ["12", "+3", "-0", "", None, "1.5", "1e3", "three", "1,5", "99999999999", " 7"], "int")
    assert got == [12, 3, 0, None, None, None, None, None, None, None, None]


def test_double(spark):
    got = _parse(spark, ["2.5", "1e3", ".5", "NaN", "Infinity", "-1", "1.5d", "inf", "12,75", "€12.50", ""], "double")
    assert got[:3] == [2.5, 1000.0, 0.5]
    assert got[3] != got[3] and got[4] == float("inf") and got[5] == -1.0
    assert got[6:] == [None] * 5


def test_boolean(spark):
    got = _parse(spark, ["true", "TRUE", "1", "False", "0", "yes", "Y", "si", "", None], "boolean")
    assert got == [True, True, True, False, False, None, None, None, None, None]


def test_timestamp(spark):
    got = _parse(spark, ["2026-07-22T06:00:00Z", "2026-02-31T10:00:00Z", "2026-07-22 06:00:00Z",
                         "2026-07-22T06:00:00.5Z", "2026-07-22T06:00:00+01:00", "2026-07-22T06:00:00",
                         "1721628000"], "timestamp")
    assert got[0] == datetime(2026, 7, 22, 6, 0, 0)
    assert got[1:] == [None] * 6


def test_date(spark):
    got = _parse(spark, ["2019-03-01", "2019-02-30", "01/03/2019", "2019-3-1"], "date")
    assert got == [date(2019, 3, 1), None, None, None]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.25,), (2.5,), (-0.04,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 1)).collect()]
    assert got[1:] == [-1.3, 2.5, 0.0, None]
    assert str(got[3]) == "0.0"


def test_line_break_at_the_end_is_no_number_or_date(spark):
    for text, type_name in (("5\n", "int"), ("1.5\n", "double"), ("2019-03-01\n", "date"), ("2026-07-22T06:00:00Z\n", "timestamp")):
        assert _parse(spark, [text], type_name) == [None]
