"""UTC calendar helpers under a session time zone far from UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketlens.functions.dates import calendar_parts, epoch_micros_of, resolve_as_of, utc_date_of


def test_utc_day_of_instants_near_midnight(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        rows = [
            (dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc),),
            (dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc),),
            (None,),
        ]
        df = spark.createDataFrame(rows, "ts timestamp")
        days = [r.d for r in df.select(utc_date_of(df, "ts").alias("d")).collect()]
        assert days == [dt.date(2024, 12, 31), dt.date(2025, 1, 1), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_and_date_columns(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 5, 23, 30, 0, 7), dt.date(2024, 3, 5))], "w timestamp_ntz, d date"
    )
    row = df.select(
        utc_date_of(df, "w").alias("w_day"),
        utc_date_of(df, "d").alias("d_day"),
        epoch_micros_of(df, "d").alias("d_micros"),
        epoch_micros_of(df, "w").alias("w_micros"),
    ).first()
    midnight = int(dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.w_day == dt.date(2024, 3, 5) and row.d_day == dt.date(2024, 3, 5)
    assert row.d_micros == midnight
    assert row.w_micros == midnight + (23 * 3600 + 30 * 60) * 1_000_000 + 7


def test_calendar_parts_sunday_is_one(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 2),)], "d date")
    parts = calendar_parts(F.col("d"))
    row = df.select(*[c.alias(n) for n, c in parts.items()]).first()
    assert (row.order_year, row.order_month, row.order_day, row.order_weekday, row.order_quarter) == (
        2024, 6, 2, 1, 2,
    )


def test_resolve_as_of_forms():
    utc = dt.timezone.utc
    assert resolve_as_of("2025-01-01") == dt.datetime(2025, 1, 1, tzinfo=utc)
    assert resolve_as_of(dt.date(2025, 1, 1)) == dt.datetime(2025, 1, 1, tzinfo=utc)
    plus_two = dt.timezone(dt.timedelta(hours=2))
    assert resolve_as_of(dt.datetime(2025, 1, 1, 2, tzinfo=plus_two)) == dt.datetime(2025, 1, 1, tzinfo=utc)
    now = resolve_as_of(None)
    assert now.tzinfo is not None and now.microsecond == 0


def test_last_microsecond_of_the_calendar_stays_in_its_year(spark):
    rows = spark.sql("SELECT timestamp'9999-12-31 23:59:59.999999 UTC' AS t")
    assert rows.select(F.year(utc_date_of(rows, "t"))).first()[0] == 9999
