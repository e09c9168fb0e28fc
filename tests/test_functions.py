"""Column expressions on small inputs, odd values included."""

import datetime

from pyspark.sql import functions as F

from pitwall.functions.columns import (combine_date_time, format_lap_time, full_name,
                                       lap_time_ms, valid_time_of_day)


def test_race_start_timestamp(spark):
    rows = [(datetime.date(2021, 3, 28), "15:00:00"), (datetime.date(2021, 3, 28), "\\N"),
            (datetime.date(2021, 3, 28), "TBC"), (datetime.date(2021, 3, 28), "14:10"),
            (datetime.date(2021, 3, 28), "25:00:00"), (datetime.date(2021, 3, 28), ""),
            (None, "15:00:00"), (datetime.date(2021, 3, 28), None)]
    df = spark.createDataFrame(rows, "d date, t string")
    got = [r.ts for r in df.select(combine_date_time(F.col("d"), F.col("t")).alias("ts"))
           .collect()]
    assert got[0] == datetime.datetime(2021, 3, 28, 15, 0)
    assert got[1:] == [None] * 7


def test_valid_time_of_day(spark):
    df = spark.createDataFrame([("00:00:00",), ("23:59:59",), ("24:00:00",), ("1:00:00",),
                                (" 10:00:00",), (None,)], "t string")
    assert [r.v for r in df.select(valid_time_of_day(F.col("t")).alias("v")).collect()] == \
        [True, True, False, False, False, False]


def test_lap_time_parsing_and_formatting(spark):
    df = spark.createDataFrame([("1:26.572",), ("0:59.001",), ("12:00.000",), ("DNF",), ("",),
                                ("\\N",), ("1:60.000",), ("1:26.57",), (None,)], "t string")
    got = [r.ms for r in df.select(lap_time_ms(F.col("t")).alias("ms")).collect()]
    assert got == [86572, 59001, 720000, None, None, None, None, None, None]
    back = spark.createDataFrame([(86572,), (59001,), (5,)], "ms int")
    assert [r.t for r in back.select(format_lap_time(F.col("ms")).alias("t")).collect()] == \
        ["1:26.572", "0:59.001", "0:00.005"]


def test_full_name_keeps_blanks_and_propagates_null(spark):
    df = spark.createDataFrame([(" Zoë ", "Ñúñez"), ("A", None), (None, "B")], "f string, s string")
    got = [r.n for r in df.select(full_name(F.col("f"), F.col("s")).alias("n")).collect()]
    assert got == [" Zoë  Ñúñez", None, None]
