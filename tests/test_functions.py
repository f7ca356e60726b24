"""Column functions: text folding, masks, dates."""

import datetime as dt

from pyspark.sql import functions as F

from registrar.functions import dates, text


def test_fold_ignores_case_and_trailing_blanks(spark):
    df = spark.createDataFrame([("Cash ",), ("cash",), (" cash",), (None,)], "c string")
    got = [r[0] for r in df.select((text.fold("c") == text.fold_literal("CASH")).alias("m")).collect()]
    assert got == [True, True, False, None]


def test_sunday_weeks(spark):
    days = [dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 7), dt.datetime(2023, 1, 8),
            dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2), dt.datetime(2000, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d timestamp_ntz")
    got = [r[0] for r in df.select(dates.sunday_week("d")).collect()]
    # 2023-01-01 is a Sunday; 2022-01-01 a Saturday; 2000-12-31 falls in week 54.
    assert got == [1, 1, 2, 1, 2, 54]


def test_whole_years_handles_leap_day_and_future(spark):
    rows = [(dt.datetime(2000, 2, 29), dt.datetime(2026, 2, 28)), (dt.datetime(2000, 9, 1), dt.datetime(2026, 9, 1)),
            (dt.datetime(2000, 9, 1, 0, 1), dt.datetime(2026, 9, 1)), (dt.datetime(2027, 3, 1), dt.datetime(2026, 9, 1))]
    df = spark.createDataFrame(rows, "b timestamp_ntz, a timestamp_ntz")
    got = [r[0] for r in df.select(dates.whole_years_between("b", "a")).collect()]
    assert got == [26, 26, 25, -1]


def test_mixed_date_text(spark):
    rows = ["Mar 5, 2019", "MARCH 5, 2019", "Mar  5 2019", "Mar 5 2019 4:07PM", "20190305 16:07:00 PM",
            "2019-03-05 16:07:00", "2019-03-05", "Feb 30, 2019", "soon", None]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(dates.parse_mixed_datetime("t")).collect()]
    day, at = dt.datetime(2019, 3, 5), dt.datetime(2019, 3, 5, 16, 7)
    assert got == [day, day, day, at, at, at, day, None, None, None]
    flags = [r[0] for r in df.select(dates.is_date("t")).collect()]
    assert flags == [1, 1, 1, 1, 1, 1, 1, 0, 0, 0]


def test_masks(spark):
    df = spark.createDataFrame([("T5K2J1",), ("t5k2j1",), ("T5K 2J1",), ("É5K2J1",)], "p string")
    got = [r[0] for r in df.select(F.col("p").rlike(text.POSTAL_CODE_MASK)).collect()]
    assert got == [True, True, False, False]


def test_day_boundaries_ignore_time(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 59), dt.datetime(2020, 1, 2, 0, 1))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert df.select(dates.day_boundaries("s", "e")).first()[0] == 1


def test_times_that_the_session_zone_skips_stay_as_written(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2019-03-10 02:30:00",), ("Mar 10 2019 2:30AM",), ("Feb 1, 1969",), ("soon",), (None,)], "t string")
        got = [r[0] for r in df.select(dates.parse_mixed_datetime("t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2019-03-10 02:30:00", "2019-03-10 02:30:00", "1969-02-01 00:00:00", None, None]
