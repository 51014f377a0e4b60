"""Strict JSON parsing and payload rules on invented payloads."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorlake.operators import messages as M
from sensorlake.session import use_utc

# Base payload of a well-formed reading; values are invented for the test.
BASE = ('{"gw_mac":"C0:11:5A:07:9B:E4","id":"A4:7E:20:D1:66:0F","ts":1749031207,"gwts":1749031209,'
        '"rssi":-71,"temperature":18.25,"humidity":47.5,"pressure":99870,"accelX":0.104,"accelY":-0.332,'
        '"accelZ":0.936,"voltage":2.945,"txPower":4,"movementCounter":203,"measurementSequenceNumber":4211,'
        '"dataFormat":5,"aoa":[],"coords":""}')

CASES = [
    (BASE, "processed", []),
    ('{"data":"AABBCC"}', "processed", []),
    ('{"aoa":[]}', "processed", []),
    ('{}', "processed", []),
    (BASE.replace('"ts":1749031207', '"ts":"1749031207"'), "processed", []),
    (BASE.replace('"gwts":1749031209', '"gwts":" 1.5e3 "'), "processed", []),
    (BASE.replace('C0:11:5A:07:9B:E4', 'no mac at all'), "invalid_schema", ["gw_mac"]),
    ('{"temperature":"21.5"}', "invalid_schema", ["temperature"]),
    ('{"temperature":null}', "invalid_schema", ["temperature"]),
    ('{"ts":"later"}', "invalid_schema", ["ts"]),
    ('{"ts":null,"gwts":true}', "invalid_schema", ["gwts"]),
    ('{"aoa":{}}', "invalid_schema", ["aoa"]),
    ('[]', "invalid_schema", ["$root"]),
    ('5', "invalid_schema", ["$root"]),
    ('{bad', "malformed_json", None),
    ('', "malformed_json", None),
    ("{'a':1}", "malformed_json", None),
    ('{"a":1} x', "malformed_json", None),
    ('{"a":1}]', "malformed_json", None),
    ('{"a":1}}', "malformed_json", None),
    ('[1],[2', "malformed_json", None),
    ('{"a":1,"a":2}', "malformed_json", None),
    ('\ufeff{"a":1}', "malformed_json", None),
    ('{"a":1}\u00a0', "malformed_json", None),
    ('{"a":1}\n\t ', "processed", []),
    ('{"aoa":[{}],"data":"x"}', "processed", []),
    ('{"aoa":[[]]}', "processed", []),
    ('{"a":{}} ] x', "malformed_json", None),
    ('{"a":1} \n]{"b":2}', "malformed_json", None),
    ('{"a":[1]}]', "malformed_json", None),
    ('["x"]]', "malformed_json", None),
    ('"s"]', "malformed_json", None),
]


@pytest.mark.parametrize("payload,outcome,errors", CASES)
def test_payload_outcome(spark, payload, outcome, errors):
    df = spark.createDataFrame([(1, "ruuvi/AA:BB/CC:DD", bytearray(payload.encode()), None)],
                               "msg_id long, topic string, payload binary, received_at timestamp")
    row = M.classify_messages(df).select("outcome", "errors").first()
    assert row.outcome == outcome
    if errors is not None:
        assert list(row.errors) == errors


def test_invalid_utf8_is_malformed(spark):
    df = spark.createDataFrame([(1, "ruuvi/a/b", bytearray(b'{"a":"\xc3\x28"}'), None)],
                               "msg_id long, topic string, payload binary, received_at timestamp")
    assert M.classify_messages(df).first().outcome == "malformed_json"


def test_guard_order_and_size(spark):
    big = '{"data":"' + "A" * 8200 + '"}'
    ok = '{"data":"' + "A" * (8192 - 11) + '"}'
    assert len(ok.encode()) == 8192
    rows = [(1, "ruuvi/a/b", big), (2, "other/a/b", "{}"), (3, "ruuvi/a/gw_status", "{}"),
            (4, "ruuvi/a", "{}"), (5, "ruuvi/a", "[]"), (6, "ruuvi/a/b", ok), (7, " ruuvi/a/b", "{}"),
            (8, "Ruuvi/a/b", "{}")]
    df = spark.createDataFrame([(i, t, bytearray(p.encode()), None) for i, t, p in rows],
                               "msg_id long, topic string, payload binary, received_at timestamp")
    got = {r.msg_id: r.outcome for r in M.classify_messages(df).collect()}
    assert got == {1: "oversize", 2: "foreign_topic", 3: "gateway_status", 4: "short_topic",
                   5: "invalid_schema", 6: "processed", 7: "foreign_topic", 8: "foreign_topic"}


def test_event_time_rules(spark):
    payloads = [
        ('{"gwts":1748927754,"ts":1748927751}', 0, 1748927751000),
        ('{"gwts":1748927754}', 0, 1748927754000),
        ('{"ts":1748927751}', 90, 1748927841000),
        ('{"ts":1748927751}', -0.25, 1748927750750),
        ('{"ts":37}', 0, 37000),
        ('{"ts":null,"gwts":1748927754}', 0, 0),
        ('{"ts":" ","gwts":1748927754}', 60, 60000),
        ('{"ts":"2.0479"}', 0, 2047),
        ('{"voltage":2.9}', 0, None),
    ]
    epoch = dt.datetime(1970, 1, 1)
    for offset in sorted({o for _, o, _ in payloads}):
        own = [(i, "ruuvi/a/b", bytearray(p.encode()), None) for i, (p, o, _) in enumerate(payloads) if o == offset]
        df = spark.createDataFrame(own, "msg_id long, topic string, payload binary, received_at timestamp")
        for r in M.event_times(M.classify_messages(df), offset).collect():
            got = None if r.ts is None else (r.ts - epoch) // dt.timedelta(milliseconds=1)
            assert got == payloads[r.msg_id][2], payloads[r.msg_id][0]


def test_topic_filter_patterns(spark):
    topics = ["ruuvi", "ruuvi/a", "ruuvi/a/b", "Ruuvi/a", " ruuvi/a", "other/ruuvi", "ruuvi/a/b/c"]
    df = spark.createDataFrame([(i, t, bytearray(b"{}"), None) for i, t in enumerate(topics)],
                               "msg_id long, topic string, payload binary, received_at timestamp")

    def kept(p):
        return sorted(r.topic for r in M.topic_filter(df, p).collect())
    assert kept("ruuvi/#") == ["ruuvi", "ruuvi/a", "ruuvi/a/b", "ruuvi/a/b/c"]
    assert kept("ruuvi/+") == ["ruuvi/a"]
    assert kept("ruuvi/+/b") == ["ruuvi/a/b"]
    assert kept("#") == sorted(topics)


def test_malformed_payloads_have_no_root_type(spark):
    """Also where the session allows repeated keys; the payloads are made up."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    use_utc(spark)
    texts = ['{"a":1,"a":2}', "{bad", "", "[1]", "5", "{}"]
    rows = [(i, "ruuvi/C0115A079BE4/A47E20D1660F", bytearray(t, "utf-8"), dt.datetime(2025, 6, 3)) for i, t in enumerate(texts)]
    log = spark.createDataFrame(rows, "msg_id long, topic string, payload binary, received_at timestamp")
    found = {r.msg_id: (r.malformed, r.root_type) for r in M.payload_parse(log).collect()}
    assert found == {0: (True, None), 1: (True, None), 2: (True, None), 3: (False, "array"), 4: (False, "number"), 5: (False, "object")}
