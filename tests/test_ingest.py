"""Access-log ingest: typing, quarantine reasons and first-delivery choice."""

import datetime as dt
import json

from tests.helpers import rows
from windrift.schemas import LOG_MESSAGES
from windrift.sources.landing import parse_published_lines, render_log_lines
from windrift.sources.logs import ingest_log_lines, ingest_log_messages

# A made-up access-log payload of the usual shape: quoted numbers, inner quotes
# kept in referrer and agent, and an httpversion the record does not keep.
PAYLOAD = {
    "ident": "-", "auth": "-",
    "message": '192.0.2.1 - - [01/Jan/2024:00:00:01 +0000] "GET /missing HTTP/1.1" 404 512 '
               '"https://example.com" "fixture/1.0"',
    "response": "404", "timestamp": "01/Jan/2024:00:00:01 +0000", "httpversion": "1.1",
    "referrer": '"https://example.com"', "agent": '"fixture/1.0"', "verb": "GET", "request": "/missing",
    "bytes": "512", "clientip": "192.0.2.1",
}
T0 = dt.datetime(2024, 3, 1)


def messages(spark, bodies):
    data = [(f"m{i}", T0 + dt.timedelta(seconds=i), False, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, LOG_MESSAGES)


def with_fields(**changes):
    doc = dict(PAYLOAD)
    for k, v in changes.items():
        if v is KeyError:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


def test_payload_becomes_typed_record(spark):
    ingest = ingest_log_messages(messages(spark, [json.dumps(PAYLOAD)]))
    rec = ingest.accepted.collect()[0]
    assert (rec["response"], rec["bytes"], rec["referrer"]) == (404, 512, '"https://example.com"')
    assert rec["ts"] == dt.datetime(2024, 1, 1, 0, 0, 1)
    assert "httpversion" not in ingest.accepted.columns
    assert ingest.rejected.count() == 0


def test_reasons_in_order(spark):
    bodies = [
        "{bad", None, "ping", "[1, 2]", '"text"',
        with_fields(bytes="-"), with_fields(response="12k"), with_fields(response=" 404"),
        with_fields(response=4.0e2), with_fields(response=3_000_000_000), with_fields(response=True),
        with_fields(bytes=-1, response="-1"),
        with_fields(timestamp="[01/Mar/2024:00:00:01 +0000]"), with_fields(timestamp=KeyError),
        with_fields(timestamp=None), with_fields(timestamp=12),
    ]
    got = rows(ingest_log_messages(messages(spark, bodies)).rejected, "message_id", "reason")
    want = ["malformed_json"] * 5 + ["bad_bytes", "bad_response", "bad_response", "bad_response", "bad_response",
                                     "bad_response", "bad_response"] + ["bad_timestamp"] * 4
    assert sorted(got, key=lambda r: int(r[0][1:])) == [(f"m{i}", w) for i, w in enumerate(want)]


def test_numbers_absent_null_or_integer_are_accepted(spark):
    bodies = [with_fields(response=KeyError, bytes=None), with_fields(response=-1, bytes="00042"),
              with_fields(response=418, bytes=0),
              # pretty-printed over several lines, with an escaped and a raw non-ASCII character
              json.dumps(dict(PAYLOAD, request="/café ü"), indent=2, ensure_ascii=True),
              json.dumps(dict(PAYLOAD, timestamp="01/Mar/2024:05:30:00 +0530"), ensure_ascii=False)]
    got = ingest_log_messages(messages(spark, bodies)).accepted
    by_id = {r["message_id"]: r for r in got.collect()}
    assert (by_id["m0"]["response"], by_id["m0"]["bytes"]) == (None, None)
    assert (by_id["m1"]["response"], by_id["m1"]["bytes"]) == (-1, 42)
    assert by_id["m2"]["response"] == 418
    assert by_id["m3"]["request"] == "/café ü"
    assert by_id["m4"]["ts"] == dt.datetime(2024, 3, 1, 0, 0, 0)


def test_earliest_delivery_counts(spark):
    late = with_fields(response="500")
    data = [("m", T0 + dt.timedelta(seconds=5), True, late), ("m", T0, False, json.dumps(PAYLOAD)),
            ("n", T0, False, None), ("n", T0, True, json.dumps(PAYLOAD))]
    got = ingest_log_messages(spark.createDataFrame(data, LOG_MESSAGES)).accepted
    assert rows(got, "message_id", "response") == [("m", 404), ("n", 404)]


def test_published_line_round_trip(spark):
    accepted = ingest_log_messages(messages(spark, [json.dumps(PAYLOAD), with_fields(bytes=None)])).accepted
    lines = render_log_lines(accepted)
    assert all("\n" not in r["value"] for r in lines.collect())
    back = parse_published_lines(lines)
    cols = accepted.columns
    assert rows(back.select(*cols), *cols) == rows(accepted, *cols)


def test_only_white_space_may_follow_the_object(spark):
    good = json.dumps(PAYLOAD)
    nested = with_fields(extra={"a": {"b": [{}]}})
    followed = [good + tail for tail in (" xyz", '{"a":1}', "}", "]", "}]", '}}] {"a": [', ',"b":1', "," + good, "} ,")]
    ingest = ingest_log_messages(messages(spark, [good + " \n\t", "\n" + good, nested, *followed]))
    assert ingest.accepted.count() == 3
    assert {r["reason"] for r in ingest.rejected.collect()} == {"malformed_json"}
    assert ingest.rejected.count() == len(followed)


def test_digits_before_a_line_break_are_no_number(spark):
    ingest = ingest_log_messages(messages(spark, [with_fields(response="200\n"), with_fields(bytes="5\n")]))
    assert sorted(r["reason"] for r in ingest.rejected.collect()) == ["bad_bytes", "bad_response"]


def test_plain_lines_split_where_the_rest_first_fits(spark):
    # All log lines here are made up for the test.
    start, time = '192.0.2.1 - "bob"', "[01/Mar/2024:02:00:00 +0100]"
    lines = {
        "plain": f'{start} {time} "GET /a HTTP/1.1" 200 10 "-" "agent"',
        "no size": f'{start} {time} "GET  HTTP/1.1" 304 - "" ""',
        "quotes": f'{start} {time} "GET /a" b HTTP/1.1" 200 1 "r" "s" "t"',
        "two readings": f'{start} {time} "GET /a HTTP/1.1" 200 1 "x HTTP/1.0" 404 2 "r" "s"',
        "too large": f'{start} {time} "GET /a HTTP/1.1" 200 2147483648 "x HTTP/1.0" 404 2147483647 "r" "s"',
        "two blanks": f'{start}  {time} "GET /a HTTP/1.1" 200 10 "-" "agent"',
        "no such day": f'{start} [31/Feb/2024:02:00:00 +0100] "GET /a HTTP/1.1" 200 10 "-" "agent"',
        "line break": f'{start} {time} "GET /a HTTP/1.1" 200 10 "-" "agent"\n',
        "number": 7,
    }
    bodies = [(name, T0, False, json.dumps({"message": line})) for name, line in lines.items()]
    bodies += [("no object", T0, False, json.dumps([lines["plain"]])), ("missing", T0, False, None)]
    found = ingest_log_lines(spark.createDataFrame(bodies, LOG_MESSAGES))
    got = {r["message_id"]: (r["request"], r["response"], r["bytes"], r["referrer"], r["agent"]) for r in found.accepted.collect()}
    assert got == {
        "plain": ("/a", 200, 10, '"-"', '"agent"'), "no size": ("", 304, None, '""', '""'),
        "quotes": ('/a" b', 200, 1, '"r"', '"s" "t"'),
        "two readings": ("/a", 200, 1, '"x HTTP/1.0" 404 2 "r"', '"s"'),
        "too large": ('/a HTTP/1.1" 200 2147483648 "x', 404, 2**31 - 1, '"r"', '"s"')}
    assert {r["message_id"] for r in found.rejected.collect()} == {name for name, *_ in bodies} - set(got)
