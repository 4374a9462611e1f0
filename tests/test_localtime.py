"""Local days, ISO stamps and window bounds, independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from maillake.functions import localtime as lt
from maillake.operators import search
from maillake.sources.archive import load_messages

ZONES = ["Europe/Moscow", "Europe/Berlin", "America/Sao_Paulo", "Asia/Kolkata", "America/St_Johns", "UTC", "Australia/Lord_Howe"]
INSTANTS = [
    1772345696237,  # a normal instant with milliseconds
    1772345696000,  # whole second: no fraction
    1774746000000,  # around a European daylight-saving change
    1540695600000,
    0,
    1541300400000,  # a Sao Paulo midnight change (2018)
]


def _python_iso(ms, tz):
    return dt.datetime.fromtimestamp(ms / 1000, tz=ZoneInfo(tz)).isoformat()


def test_iso_and_day_match_python_in_any_session_zone(spark):
    rows = [(ms, tz) for ms in INSTANTS for tz in ZONES]
    df = spark.createDataFrame(rows, "ms bigint, tz string")
    out = df.select("ms", "tz", lt.iso_local(F.col("ms"), F.col("tz")).alias("iso"), lt.local_day(F.col("ms"), F.col("tz")).alias("day"))
    for session_zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        for r in out.collect():
            assert r["iso"] == _python_iso(r["ms"], r["tz"]), (r, session_zone)
            assert r["day"] == dt.datetime.fromtimestamp(r["ms"] / 1000, tz=ZoneInfo(r["tz"])).date()
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _python_midnight(day, tz):
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).timestamp() * 1000)


def test_midnights_follow_zone_rules(spark):
    days = [dt.date(2026, 3, 29), dt.date(2026, 10, 25), dt.date(2018, 11, 4), dt.date(2019, 2, 17), dt.date(2026, 4, 13)]
    rows = [(d, tz) for d in days for tz in ZONES]
    df = spark.createDataFrame(rows, "d date, tz string")
    for r in df.select("d", "tz", lt.local_midnight_ms(F.col("d"), F.col("tz")).alias("m")).collect():
        assert r["m"] == _python_midnight(r["d"], r["tz"]), r


def test_lookback_bound(spark):
    ref = int(dt.datetime(2026, 4, 20, 6, tzinfo=dt.timezone.utc).timestamp() * 1000)
    bound = spark.range(1).select(lt.lookback_start_ms(F.lit(ref), F.lit("Europe/Moscow"), F.lit(7)).alias("b")).first()["b"]
    assert bound == int(dt.datetime(2026, 4, 12, 21, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_filters_match_python(spark, tables):
    msgs = load_messages(spark, tables, ["internal_date"], readable=False).cache()
    all_ms = {r["message_id"]: r["internal_ms"] for r in msgs.collect()}
    ref = int(dt.datetime(2026, 4, 20, 6, tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = {r["message_id"] for r in search.filter_lookback(msgs, ref, "Europe/Moscow", 7).collect()}
    start = _python_midnight(dt.date(2026, 4, 13), "Europe/Moscow")
    assert got == {m for m, ms in all_ms.items() if ms >= start}
    got = {r["message_id"] for r in search.filter_date_range(msgs, "Europe/Berlin", None, dt.date(2026, 3, 15)).collect()}
    end = _python_midnight(dt.date(2026, 3, 16), "Europe/Berlin")
    assert got == {m for m, ms in all_ms.items() if ms < end}


def test_parse_iso_instant(spark):
    cases = {
        "2026-03-01T09:14:56.237000+03:00": dt.datetime(2026, 3, 1, 6, 14, 56, 237000),
        "2026-03-01T06:14:56Z": dt.datetime(2026, 3, 1, 6, 14, 56),
        "2026-03-01T06:14:56z": None,
        "2026-03-01T06:14:56": None,
        "not a date": None,
        "2026-03-01T09:14:56-02:30": dt.datetime(2026, 3, 1, 11, 44, 56),
        "2026-03-01T09:14:56+03": dt.datetime(2026, 3, 1, 6, 14, 56),
        "20260301T091456,5+0300": dt.datetime(2026, 3, 1, 6, 14, 56, 500000),
        "2026-03-01 09:14:56.1234567+03:00": dt.datetime(2026, 3, 1, 6, 14, 56, 123456),
        "2026-03-01T09+03:00": dt.datetime(2026, 3, 1, 6),
        "2026-13-01T09:14:56+03:00": None,
        "20260301T091456": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", lt.parse_iso_instant(F.col("s")).alias("t")).collect()}
    assert got == cases
