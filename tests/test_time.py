"""Epoch-aligned windows and UTC dates, whatever the session time zone."""

import datetime as dt

from pyspark.sql import functions as F

from postlens.functions.time import utc_date, window_end, window_start

UTC = dt.timezone.utc


def test_window_edges_and_dates_under_another_time_zone(spark):
    rows = [
        (dt.datetime(2025, 3, 14, 12, 0, 59, 999999, tzinfo=UTC),),
        (dt.datetime(2025, 3, 14, 12, 1, 0, tzinfo=UTC),),
        (dt.datetime(2025, 3, 14, 23, 59, 59, tzinfo=UTC),),
        (dt.datetime(1969, 12, 31, 23, 59, 55, tzinfo=UTC),),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(rows, "ts timestamp").select(
            F.unix_micros(window_start("ts", 60)).alias("w60"),
            F.unix_micros(window_start("ts", 10)).alias("w10"),
            F.unix_micros(window_end(window_start("ts", 60), 60)).alias("e60"),
            F.date_format(utc_date("ts"), "yyyy-MM-dd").alias("d"),
        )
        got = [tuple(r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

    def micros(t):
        return int(t.timestamp()) * 1_000_000

    assert got[0] == (micros(dt.datetime(2025, 3, 14, 12, 0, tzinfo=UTC)), micros(dt.datetime(2025, 3, 14, 12, 0, 50, tzinfo=UTC)),
                      micros(dt.datetime(2025, 3, 14, 12, 1, tzinfo=UTC)), "2025-03-14")
    assert got[1][0] == micros(dt.datetime(2025, 3, 14, 12, 1, tzinfo=UTC))
    assert got[2][3] == "2025-03-14"
    assert got[3][0] == micros(dt.datetime(1969, 12, 31, 23, 59, tzinfo=UTC)) and got[3][3] == "1969-12-31"
