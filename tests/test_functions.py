import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore.functions import (calendar_parts, epoch_millis_to_timestamp, half_away_decimal,
                              int_text, utf8_prefix)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()[0]


@pytest.mark.parametrize("text, want_bytes", [
    ("a" * 255 + "é", 255),        # the split two-byte character is dropped
    ("a" * 254 + "é", 256),        # fits exactly
    ("a" * 253 + "😀", 253),        # a four-byte character never splits
    ("short", 5),
])
def test_utf8_prefix_cuts_on_character_boundary(spark, text, want_bytes):
    got = one(spark, utf8_prefix, text, "string")
    assert len(got.encode("utf-8")) == want_bytes
    assert text.startswith(got)


def test_utf8_prefix_keeps_null(spark):
    assert one(spark, utf8_prefix, None, "string") is None


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_epoch_millis_are_utc_wall_clock_in_any_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = one(spark, epoch_millis_to_timestamp, 1541105830796, "bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == datetime.datetime(2018, 11, 1, 20, 57, 10, 796000)


@pytest.mark.parametrize("text, want", [
    ("0123", 123), ("-7", -7), ("", None), (" 5", None), ("5.0", None),
    ("2147483647", 2147483647), ("2147483648", None), ("x1", None),
])
def test_int_text_is_strict(spark, text, want):
    assert one(spark, int_text, text, "string") == want


@pytest.mark.parametrize("value, want", [
    (218.5, Decimal("219")), (-90.5, Decimal("-91")), (100.49999, Decimal("100")), (0.5, Decimal("1")),
])
def test_half_away_from_zero(spark, value, want):
    assert one(spark, lambda c: half_away_decimal(c, 18, 0), value, "double") == want


@pytest.mark.parametrize("day, week, year, weekday", [
    ("2018-12-31 08:00:00", 1, 2018, True),     # ISO week 1, calendar year 2018
    ("2018-11-04 12:00:00", 44, 2018, False),   # Sunday
    ("2018-11-03 00:00:00", 44, 2018, False),   # Saturday
    ("2018-11-02 23:59:59.999", 44, 2018, True),
    ("2026-12-28 00:00:00", 53, 2026, True),
])
def test_calendar_parts(spark, day, week, year, weekday):
    df = spark.createDataFrame([(day,)], "s string").select(F.to_timestamp_ntz("s").alias("t"))
    parts = calendar_parts("t")
    row = df.select(*[v.alias(k) for k, v in parts.items()]).first()
    assert (row["week"], row["year"], row["weekday"]) == (week, year, weekday)


def test_utf8_prefix_is_the_longest_fitting_prefix(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=200, deadline=None)
    @given(st.text(min_size=0, max_size=200))
    def collect(t):
        texts.append(t * 3)

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    for (src, got) in df.select("x", utf8_prefix("x").alias("y")).collect():
        raw = src.encode("utf-8")
        assert src.startswith(got) and len(got.encode("utf-8")) <= 256
        if len(raw) > 256:
            nxt = src[len(got)]
            assert len(got.encode("utf-8")) + len(nxt.encode("utf-8")) > 256
        else:
            assert got == src


def test_an_id_with_a_line_break_is_no_integer(spark):
    from encore.functions.numeric import int_text
    rows = spark.createDataFrame([("123",), ("123\n",), ("-5",), ("",)], "t string").select(int_text("t")).collect()
    assert [r[0] for r in rows] == [123, None, -5, None]
