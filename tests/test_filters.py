"""Filters, projections and derived line values."""

from __future__ import annotations

from basketlens.operators import filters as Fl


def test_filters_compare_exactly(spark):
    df = spark.createDataFrame(
        [("Completed",), ("completed",), ("Completed ",), (None,), ("Cancelled",)], "status string"
    )
    assert [r.status for r in Fl.completed_orders(df).collect()] == ["Completed"]
    assert sorted(r.status for r in Fl.not_cancelled_orders(df).collect()) == ["Completed", "Completed ", "completed"]
    assert Fl.filter_equals(df, "status", "completed").count() == 1


def test_regex_is_case_sensitive_unanchored_and_skips_null(spark):
    df = spark.createDataFrame([("a@example.net",), ("A@EXAMPLE.NET",), ("example-net",), (None,)], "email string")
    assert [r.email for r in Fl.regex_search(df, "email", r"example\.net").collect()] == ["a@example.net"]


def test_regex_matches_numbers_as_text(spark):
    df = spark.createDataFrame([(1.5,), (20.0,)], "x double")
    assert Fl.regex_search(df, "x", r"^1\.").count() == 1


def test_select_columns_keeps_order_and_renames(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert Fl.select_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert Fl.select_columns(df, {"a": "x", "b": "y"}).columns == ["x", "y"]


def test_derive_line_value_from_text_dates(spark):
    rows = [("2024-01-15", 10.0, 3), ("2024-02-01", 2.5, 2), ("not a date", 1.0, 1)]
    df = spark.createDataFrame(rows, "date string, price double, quantity bigint")
    got = [(r.total_value, r.year, r.month) for r in Fl.derive_line_value(df).collect()]
    assert got == [(30.0, 2024, 1), (5.0, 2024, 2), (1.0, None, None)]


def test_derive_line_value_from_instants_uses_utc_days(spark):
    import datetime as dt

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        when = dt.datetime(2024, 2, 1, 3, 0, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(when, 2.0, 3)], "date timestamp, price double, quantity int")
        row = Fl.derive_line_value(df).first()
        assert (row.total_value, row.year, row.month) == (6.0, 2024, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
