"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blazeline.functions import (
    area_to_km2,
    clean_coordinate_pair,
    decode_flag,
    decode_marker,
    degrees_minutes,
    dms_text_to_degrees,
    greatest_present,
    incident_id,
    lenient_number,
    lenient_whole_number,
    parse_month_first_date,
    parse_month_first_timestamp,
    strip_leading_zeros,
    truncate_toward_zero,
)


def _one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_incident_id_parts(spark):
    rows = [("08/15/99 14:00:00", " CA-01 ", " Big Pine "), (None, "12", None),
            ("01/02/2015 00:00:00", "007", "Elk"), ("bad", "\t3 ", "\tcafé ")]
    out = _one(spark, incident_id(parse_month_first_timestamp("d"), "n", "m"),
               "d string, n string, m string", rows)
    assert out == ["1999_CA-01_BIG PINE", "NA_12_NA", "2015_007_ELK", "NA_3_CAFÉ"]


def test_strip_leading_zeros(spark):
    out = _one(spark, strip_leading_zeros("n"), "n string", [("007",), ("000",), (None,), (" 07",)])
    assert out == ["7", "", None, " 07"]


@pytest.mark.parametrize("text,expected", [
    ("01/02/68 00:00:00", dt.datetime(2068, 1, 2)),
    ("01/02/69 00:00:00", dt.datetime(1969, 1, 2)),
    ("02/30/2001 00:00:00", None),
    ("08/15/99", None),
    ("13/01/2001 00:00:00", None),
    ("01/01/2001 24:00:00", None),
    ("01/01/2001 10:60:00", None),
    ("3/9/2026 8:41:05 PM", dt.datetime(2026, 3, 9, 20, 41, 5)),
    ("3/9/2026 12:41:05 am", dt.datetime(2026, 3, 9, 0, 41, 5)),
    ("3/9/2026 13:41:05 PM", None),
    ("  12/31/01 23:59:59\t", dt.datetime(2001, 12, 31, 23, 59, 59)),
    ("unknown", None),
    ("00/00/00 00:00:00", None),
    (None, None),
])
def test_parse_month_first_timestamp(spark, text, expected):
    assert _one(spark, parse_month_first_timestamp("t"), "t string", [(text,)]) == [expected]


def test_parse_month_first_date(spark):
    out = _one(spark, parse_month_first_date("t"), "t string",
               [("05/19/2026",), ("1/2/99",), ("05/19/2026 10:00:00",), ("",), (None,)])
    assert out == [dt.date(2026, 5, 19), dt.date(1999, 1, 2), None, None, None]


def test_lenient_numbers(spark):
    out = _one(spark, lenient_number("t"), "t string",
               [("2.7",), ("1,200",), (" 12 ",), ("",), ("NA",), ("-3e2",), ("abc",), (None,)])
    assert out == [2.7, None, 12.0, None, None, -300.0, None, None]
    trunc = _one(spark, truncate_toward_zero(lenient_number("t")), "t string",
                 [("2.7",), ("-2.7",), ("0",)])
    assert trunc == [2.0, -2.0, 0.0]
    whole = _one(spark, lenient_whole_number("t"), "t string",
                 [("800000000001609",), ("800000000001609x",), ("12.0",), ("12.5",)])
    assert whole == [800000000001609, None, 12, None]


def test_area_units(spark):
    rows = [(1000.0, "ACRES"), (250.0, "HECTARES"), (2.0, "SQ MILES"), (3.0, "SQ KM"),
            (5.0, "acres"), (5.0, None), (None, "ACRES")]
    out = _one(spark, area_to_km2("a", "u"), "a double, u string", rows)
    assert out[:4] == pytest.approx([4.04686, 2.5, 5.17998, 3.0])
    assert out[4:] == [None, None, None]


def test_degrees_minutes(spark):
    df = spark.createDataFrame([(45.0, 30.0, 120.0, 15.0), (45.0, 60.0, -120.0, 15.0)],
                               "la double, lm double, lo double, lom double")
    rows = df.select(degrees_minutes("la", "lm").alias("lat"),
                     degrees_minutes("lo", "lom", west=True).alias("lon")).collect()
    assert (rows[0].lat, rows[0].lon) == (45.5, -120.25)
    assert rows[1].lat is None and rows[1].lon == -120.25


def test_dms_text(spark):
    rows = [("45 30 36",), ("120-15-36.9 W",), ("-120 15 36",), ("45.5",), ("",), (None,),
            ("47° 39' 27.3\" N",)]
    out = _one(spark, dms_text_to_degrees("t"), "t string", rows)
    assert out[0] == pytest.approx(45.51)
    assert out[1] == pytest.approx(120.26)
    assert out[2:6] == [None, None, None, None]
    assert out[6] == pytest.approx(47 + 39 / 60 + 27 / 3600)


def test_clean_coordinate_pair(spark):
    rows = [(45.0, -120.0), (0.0, -120.0), (45.0, 0.0), (None, -120.0), (45.0, None)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    lat, lon = clean_coordinate_pair("lat", "lon")
    out = [tuple(r) for r in df.select(lat, lon).collect()]
    assert out == [(45.0, -120.0)] + [(None, None)] * 4


def test_flags(spark):
    assert _one(spark, decode_flag("f", "Y", "N"), "f string",
                [("Y",), ("N",), ("?",), ("y",), (None,)]) == [True, False, None, None, None]
    assert _one(spark, decode_marker("f", "X"), "f string",
                [("X",), ("",), (None,)]) == [True, False, None]


def test_greatest_present(spark):
    out = _one(spark, greatest_present("a", "b"), "a double, b double",
               [(3.0, 5.0), (None, 2.0), (None, None)])
    assert out == [5.0, 2.0, None]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("3/9/2026 8:41:05 PM", "45 30 36")], "t string, c string")
    plan = df.select(parse_month_first_timestamp("t"), dms_text_to_degrees("c"),
                     F.col("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
