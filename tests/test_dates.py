"""Dates and times as written, whatever the session's time zone."""

import datetime as dt

import pytest

from basketry.functions.dates import elapsed_days, elapsed_micros, hour_start
from basketry.operators.uploads import typed_upload_rows


@pytest.fixture
def london(spark):
    """A session in a time zone whose 2011-03-27 has no time from 01:00 to 02:00."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_elapsed_time_over_the_hour_that_summer_time_skips(london):
    pairs = [
        ("2011-03-27 01:30:00", "2011-03-27 02:10:00.000001"), ("2011-03-26 01:30:00", "2011-03-27 01:30:00"),
        ("2011-10-30 00:30:00", "2011-10-31 00:29:59"), ("2011-06-02 00:00:00", "2011-06-01 23:00:00"), (None, "2011-06-01 23:00:00"),
    ]
    rows = london.createDataFrame(pairs, "a string, b string").selectExpr("cast(a as timestamp_ntz) a", "cast(b as timestamp_ntz) b")
    got = rows.select(elapsed_micros(rows.a, rows.b), elapsed_days("a", "b").cast("long")).collect()
    spans = [dt.datetime.fromisoformat(b) - dt.datetime.fromisoformat(a) if a else None for a, b in pairs]
    assert [tuple(r) for r in got] == [(s // dt.timedelta(microseconds=1), s.days) if s else (None, None) for s in spans]


def test_upload_dates_are_read_as_written(london):
    dates = ["2011-03-27 01:30:00", " 2011-06-01 12:00:00 ", "2011-06-01", "2011-13-01 00:00:00", "soon"]
    columns = ["customer_ref", "total_spend", "num_transactions", "frequency", "unique_categories", "loyalty_program"]
    rows = [(1, i, *["1"] * 6, d) for i, d in enumerate(dates)]
    upload = london.createDataFrame(rows, ["upload_id", "row_no", *columns, "purchase_date"])
    got = {r.row_no: r.purchase_ts for r in typed_upload_rows(upload).collect()}
    assert got == {0: dt.datetime(2011, 3, 27, 1, 30), 1: dt.datetime(2011, 6, 1, 12), 2: None, 3: None, 4: None}


def test_hour_start_in_the_hour_that_summer_time_skips(london):
    times = ["2011-03-27 01:30:00", "2011-10-30 01:59:59", "1969-12-31 23:10:00", "2011-06-01 12:00:00"]
    rows = london.createDataFrame([(t,) for t in times], "t string").selectExpr("cast(t as timestamp_ntz) as t")
    got = [r[0] for r in rows.select(hour_start("t")).collect()]
    assert got == [dt.datetime.fromisoformat(t).replace(minute=0, second=0) for t in times]
