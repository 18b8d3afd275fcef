"""Time text, flags and printed text forms."""

import datetime as dt

from windrift.functions import (is_client_error, is_connected, is_disconnected, local_time_of_day, log_time_text,
                                parse_iso_local, parse_log_time, pattern_message, record_text, transition_message,
                                tuple_text)


def test_iso_local_forms(spark):
    texts = ["2024-03-05T10:11", "2024-03-05T10:11:12", "2024-03-05T10:11:12.345", "2024-03-05T10:11:12.345678",
             "2024-13-41T25:61", "NaN", "", None, "null", "2024-03-05 10:11:12", "2024-03-05T10:11:12Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_local("t")).collect()]
    assert got[:4] == [dt.datetime(2024, 3, 5, 10, 11), dt.datetime(2024, 3, 5, 10, 11, 12),
                       dt.datetime(2024, 3, 5, 10, 11, 12, 345000), dt.datetime(2024, 3, 5, 10, 11, 12, 345678)]
    assert got[4:] == [None] * 7


def test_parsing_ignores_session_zone(spark):
    # 02:30 on 10 March 2024 does not exist in New York (clocks skip to 03:00).
    df = spark.createDataFrame([("2024-03-05T10:11:12",), ("2024-03-10T02:30:00",), ("2024-11-03T01:30:00",),
                                ("2024-03-31T02:30:00.25",), ("2024-03-10T02:09:57.864",),
                                ("2024-03-10T10:30:00.000123",)], "t string")
    seconds = df.select(parse_iso_local("t").cast("long").alias("s"), log_time_text(parse_iso_local("t")).alias("x"),
                        local_time_of_day(parse_iso_local("t"), "Asia/Kolkata").alias("k"))
    before = [tuple(r) for r in seconds.collect()]
    for zone in ("America/New_York", "America/Los_Angeles", "Europe/Berlin"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            after = [tuple(r) for r in seconds.collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert before == after, zone
    assert before == [(1709633472, "05/Mar/2024:10:11:12 +0000", "15:41:12"),
                      (1710037800, "10/Mar/2024:02:30:00 +0000", "08:00"),
                      (1730597400, "03/Nov/2024:01:30:00 +0000", "07:00"),
                      (1711852200, "31/Mar/2024:02:30:00 +0000", "08:00:00.250"),
                      (1710036597, "10/Mar/2024:02:09:57 +0000", "07:39:57.864"),
                      (1710066600, "10/Mar/2024:10:30:00 +0000", "16:00:00.000123")]


def test_log_time_round_trip(spark):
    df = spark.createDataFrame([("2024-03-05T10:11:12.999",)], "t string")
    out = df.select(parse_iso_local("t").alias("ts")).select("ts", log_time_text("ts").alias("text"))
    out = out.select("text", parse_log_time("text").alias("back")).first()
    assert out["text"] == "05/Mar/2024:10:11:12 +0000"
    assert out["back"] == dt.datetime(2024, 3, 5, 10, 11, 12)


def test_log_time_offsets_and_shape(spark):
    texts = ["01/Mar/2024:05:30:00 +0530", "29/Feb/2024:19:00:00 -0500", "[01/Mar/2024:00:00:01 +0000]",
             "01/Mar/2024:00:00:01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_log_time("t")).collect()]
    assert got == [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1), None, None]


def test_local_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 5, 20),), (dt.datetime(2024, 3, 1, 5, 20, 10),)], "ts timestamp")
    got = [r[0] for r in df.select(local_time_of_day("ts", "Asia/Kolkata")).collect()]
    assert got == ["10:50", "10:50:10"]


def test_state_and_status_flags(spark):
    df = spark.createDataFrame([("CONNECTED", 400), ("DISCONNECTED", 499), (" CONNECTED", 500), ("connected", None),
                                (None, 399)], "type string, response int")
    got = [tuple(r) for r in df.select(is_connected("type"), is_disconnected("type"),
                                       is_client_error("response")).collect()]
    assert got == [(True, False, True), (False, True, True), (False, False, False), (False, False, False),
                   (False, False, False)]


def test_text_forms(spark):
    df = spark.createDataFrame([("a", -5), (None, 7)], "k string, n long")
    got = [tuple(r) for r in df.select(tuple_text("k", "n"), record_text("k", "n"), transition_message("k", "n"),
                                       pattern_message("k")).collect()]
    assert got == [("(a,-5)", "a : -5", "Device ID = a Total pattern count = -5", "Pattern found for a"),
                   ("(null,7)", "null : 7", "Device ID = null Total pattern count = 7", "Pattern found for null")]
