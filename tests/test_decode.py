"""Decoding of topic messages, reject reasons and the encode round trip."""

import datetime as dt

from pyspark.sql import functions as F

from adpulse.operators.decode import decode_wire, split_rejects, with_reject_reason
from adpulse.plans.publish import encode_events
from tests.helpers import event, wire_df

GOOD = event("e1", "2024-01-01 09:05:00", 1, "click", 1, 1, 10, 1)

# Made-up message values covering each malformed form.
CASES = [
    (GOOD, None, {"bid": 1, "job_id": 1}),
    (b"not json", "not_json", {"bid": None, "job_id": None}),
    (b'{"create_time": "e2", "bid": 1', "not_json", {"bid": None}),
    (b"\xff\xfe garbage", "not_json", {"bid": None}),
    (b'{"create_time": "\xff\xfe", "bid": 1, "ts": "2024-01-01 09:05:00"}', "not_json", {"bid": None, "create_time": None}),
    (b'{"bid": 1, "ts": "2024-01-01 09:05:00"} trailing', "not_json", {"bid": None}),
    (b"[1, 2]", "not_json", {"bid": None}),
    (b'{"bid": 1}{"bid": 2}', "not_json", {"bid": None}),
    (b'{"bid": 1},{"bid": 2}', "not_json", {"bid": None}),
    (b'{"bid": 1}],[{"bid": 2}', "not_json", {"bid": None}),
    (b'{"bid": 1} junk }', "not_json", {"bid": None}),
    (b"{'bid': 1}", "not_json", {"bid": None}),
    (b'{"bid": NaN, "job_id": 1}', "not_json", {"bid": None, "job_id": None}),
    ({**GOOD, "create_time": 123}, "bad_field", {"create_time": None, "bid": 1}),
    ({**GOOD, "custom_track": {"a": 1}}, "bad_field", {"custom_track": None, "bid": 1}),
    ({**GOOD, "ts": 20240101}, "bad_field", {"event_time": None, "bid": 1}),
    (b"", "empty", {"bid": None}),
    (None, "empty", {"bid": None}),
    ({**GOOD, "bid": "1"}, "bad_field", {"bid": None, "job_id": 1}),
    ({**GOOD, "bid": 1.5}, "bad_field", {"bid": None, "job_id": 1}),
    ({**GOOD, "bid": 1.0}, "bad_field", {"bid": None, "job_id": 1}),
    ({**GOOD, "bid": 3000000000}, "bad_field", {"bid": None, "job_id": 1}),
    ({**GOOD, "job_id": "1001"}, "bad_field", {"job_id": None, "bid": 1}),
    ({**GOOD, "bid": None}, None, {"bid": None, "job_id": 1}),
    ({**GOOD, "ts": "2024-01-01T09:05:00"}, "bad_time", {"event_time": None, "bid": 1}),
    ({**GOOD, "ts": "2024-01-01 09:05:00.5"}, "bad_time", {"event_time": None}),
    ({**GOOD, "ts": "2024-01-01"}, "bad_time", {"event_time": None}),
    ({**GOOD, "ts": ""}, "bad_time", {"event_time": None}),
    ({**GOOD, "ts": "junk"}, "bad_time", {"event_time": None}),
    ({k: v for k, v in GOOD.items() if k != "ts"}, "bad_time", {"event_time": None, "bid": 1}),
    ({**GOOD, "custom_track": "Click "}, None, {"custom_track": "Click "}),
    ({**GOOD, "ref": "x", "user_agent": "y" * 5000}, None, {"bid": 1}),
    ({k: v for k, v in GOOD.items() if k != "group_id"}, None, {"group_id": None, "bid": 1}),
]


def test_decode_and_reasons(spark):
    df = wire_df(spark, [c[0] for c in CASES])
    decoded = {r["offset"]: r for r in decode_wire(df).collect()}
    reasons = {r["offset"]: r["reason"] for r in with_reject_reason(df).collect()}
    assert len(decoded) == len(CASES)
    for i, (_value, reason, fields) in enumerate(CASES):
        assert reasons[i] == reason, (i, reasons[i], reason)
        for name, expected in fields.items():
            assert decoded[i][name] == expected, (i, name, decoded[i][name], expected)
    assert decoded[0]["event_time"] == dt.datetime(2024, 1, 1, 9, 5, 0)


def test_not_json_nulls_every_field(spark):
    row = decode_wire(wire_df(spark, [b"not json"])).first()
    assert all(row[c] is None for c in row.asDict() if c not in ("topic", "partition", "offset"))


def test_split_rejects_partitions_the_input(spark):
    df = wire_df(spark, [c[0] for c in CASES])
    accepted, rejected = split_rejects(df)
    assert accepted.count() + rejected.count() == len(CASES)
    assert set(rejected.columns) == {"topic", "partition", "offset", "value", "reason"}


def test_encode_then_decode_round_trip(spark):
    values = [
        GOOD,
        {**GOOD, "create_time": "é\"quoted\" \\ back", "group_id": None},
        {**GOOD, "bid": None, "custom_track": None, "job_id": None},
    ]
    decoded = decode_wire(wire_df(spark, values))
    messages = encode_events(decoded)
    again = decode_wire(
        messages.select(
            "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
            F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        )
    )
    cols = [c for c in decoded.columns if c not in ("topic", "partition", "offset")]
    assert sorted(map(tuple, decoded.select(cols).collect()), key=repr) == sorted(map(tuple, again.select(cols).collect()), key=repr)
    first = messages.collect()
    assert first[0]["key"] == b"1"
    assert first[0]["value"].decode().startswith('{"create_time":"e1","bid":1,')
    assert first[2]["key"] is None and b'"job_id":null' in first[2]["value"]
