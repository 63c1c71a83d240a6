"""Column functions on hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmart.functions import (
    date_to_utc,
    minutes_between,
    naive_to_utc,
    parse_tag_list,
    utc_date_key,
    utc_month_label,
    utc_offset,
    yes_no_flag,
    blank_to_null,
)


def _ntz(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Bangkok"])
def test_naive_to_utc_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = _ntz(spark, [dt.datetime(2020, 1, 1, 9, 0, 0, 900000), dt.datetime(2021, 3, 14, 2, 30), None])
        got = [r[0] for r in df.select(F.unix_seconds(naive_to_utc("t"))).collect()]
        # 2021-03-14 02:30 does not exist in New York; read as UTC it is a plain instant.
        assert got == [1577869200, 1615689000, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_date_to_utc_is_midnight_utc(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 2),), (None,)], "d date")
    assert [r[0] for r in df.select(F.unix_seconds(date_to_utc("d"))).collect()] == [1577923200, None]


def test_utc_offset_follows_each_zone_rules(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 15, 12, tzinfo=dt.timezone.utc),), (dt.datetime(2020, 7, 15, 12, tzinfo=dt.timezone.utc),), (None,)],
        "t timestamp",
    )
    ny = [r[0] for r in df.select(utc_offset("t", "America/New_York")).collect()]
    bkk = [r[0] for r in df.select(utc_offset("t", "Asia/Bangkok")).collect()]
    assert ny == [-18000, -14400, None]
    assert bkk == [25200, 25200, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("<a> <b>", ["a", "b"]),
        ("<c#><c++>", ["c#", "c++"]),
        ("<a,b>", ["a", "b"]),
        ("bare", ["bare"]),
        ("", []),
        (None, None),
        ("<A><b><b>", ["A", "b", "b"]),
        ("<a>\t<b>", ["a", "b"]),
    ],
)
def test_parse_tag_list(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_tag_list("s")).first()[0] == expected


def test_flags_and_blanks(spark):
    df = spark.createDataFrame([(True, ""), (False, " "), (None, None)], "b boolean, s string")
    rows = df.select(yes_no_flag(F.col("b")), blank_to_null("s")).collect()
    assert [tuple(r) for r in rows] == [("YES", None), ("NO", " "), ("NO", None)]


def test_calendar_parts_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2014, 1, 31, 23, 59, tzinfo=dt.timezone.utc),), (dt.datetime(2014, 2, 1, 0, 0, tzinfo=dt.timezone.utc),)],
            "t timestamp",
        )
        rows = df.select(utc_month_label("t"), utc_date_key("t")).collect()
        assert [tuple(r) for r in rows] == [("2014-01", 20140131), ("2014-02", 20140201)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_minutes_between_truncates_toward_zero(spark):
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (base, base + dt.timedelta(seconds=119)),
        (base, base - dt.timedelta(seconds=119)),
        (base + dt.timedelta(seconds=50), base + dt.timedelta(seconds=70)),
        (base, None),
    ]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1, -1, 0, None]
