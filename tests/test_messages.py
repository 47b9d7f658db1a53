import json
import math

from pyspark.sql import functions as F

from candlewick.operators import messages as M
from candlewick.operators.publish import encode_raw
from tests.builders import at, messages, raw_table

# Made-up payloads covering the parse rules, one per message.
PAYLOADS = [
    b'{"symbol": "AAPL", "price": 187.25, "volume": 1200, "timestamp": "2024-01-01T09:30:05+00:00", "event_id": "AAPL-1", "venue": "X"}',
    b'{bad', b'', None, b'{}', b'["AAPL", 1.0]', b'null', b'true',
    b'{"symbol": "AAPL", "price": "1.5", "volume": 10}',
    b'{"symbol": "AAPL", "price": 7, "volume": 10}',
    b'{"symbol": "AAPL", "price": NaN, "volume": 10}',
    b'{"symbol": "AAPL", "price": "NaN", "volume": 10}',
    b'{"symbol": "AAPL", "price": 1.0, "volume": 2.5}',
    b'{"symbol": "AAPL", "price": 1.0, "volume": 3000000000}',
    b'{"symbol": 12, "price": 1.0, "volume": 1}',
    b'{"symbol": true, "timestamp": 1704101405, "event_id": ["a"], "price": 1.0}',
    b'{"symbol": "AAPL"} trailing',
    b'{"symbol": "TBM9\xff\xfe", "price": 1.0}',
    b'{"symbol": " aapl ", "price": 1.0, "volume": 1, "timestamp": "2024", "event_id": null}',
    b'{"symbol": "AAPL", "price": 1.0, "volu',
    b'{"symbol": "AAPL"} {"x": 1}', b'{"symbol": "AAPL"}}', b'{"symbol": "AAPL"},{"symbol": "AAPL"}',
    b'{"symbol": "AA}PL", "more": {"x": [NaN]}, "price": 1.0}\n',
    b'{"symbol": true, "timestamp": 1704101405, "event_id": ["a"], "price": NaN}',
    b'{"symbol": "AAPL", "price": 1.0}],"end":1,"z":[{}', b'{"symbol": "AAPL", "price": 1.0},"end":1,"z":{}',
]


def _parsed(spark):
    rows = [(0, i, at(9, 30), p) for i, p in enumerate(PAYLOADS)]
    got = M.parsed_ticks(messages(spark, rows)).orderBy("offset").collect()
    return {r.offset: r for r in got}


def test_parse_rules(spark):
    t = _parsed(spark)
    assert (t[0].symbol, t[0].price, t[0].volume, t[0].timestamp, t[0].event_id) == (
        "AAPL", 187.25, 1200, "2024-01-01T09:30:05+00:00", "AAPL-1")
    for i in range(1, 8):
        assert (t[i].symbol, t[i].price, t[i].volume, t[i].timestamp, t[i].event_id) == (None,) * 5, i
    assert t[8].price is None and t[8].symbol == "AAPL" and t[8].volume == 10
    assert t[9].price == 7.0
    assert math.isnan(t[10].price)
    assert t[11].price is None
    assert t[12].volume is None and t[13].volume is None and t[12].price == 1.0
    assert t[14].symbol == "12"
    assert t[15].symbol is None and t[15].timestamp is None and t[15].event_id is None and t[15].price == 1.0
    assert t[16].symbol is None
    assert t[17].symbol == "TBM9��"
    assert t[18].symbol == " aapl " and t[18].timestamp == "2024" and t[18].event_id is None
    assert t[19].symbol is None
    assert [t[i].symbol for i in range(20, 24)] == [None, None, None, "AA}PL"] and t[23].price == 1.0
    assert (t[24].symbol, t[24].timestamp, t[24].event_id) == (None,) * 3 and math.isnan(t[24].price)
    assert [(t[i].symbol, t[i].price) for i in (25, 26)] == [(None, None)] * 2


def test_each_invalid_byte_is_replaced(spark):
    # Made-up bytes: cut, overlong and surrogate sequences between valid ones.
    mark = "\ufffd"
    cases = {b"\xe2\x82": mark * 2, b"a\xe2\x82\xacb\xf0\x9f\x92": "a\u20acb" + mark * 3, b"\xc0\xaf\xed\xa0\x80": mark * 5,
             "é𝄞".encode() + b"\x80\n\x00": "é𝄞" + mark + "\n\x00", b"": "", b"\xf4\x90\x80\x80": mark * 4,
             b"\xff" + "é".encode() * 50_000: mark + "é" * 50_000}
    rows = [(0, i, at(9, 30), p) for i, p in enumerate(cases)]
    got = M.decode_messages(messages(spark, rows)).orderBy("offset").collect()
    assert [r.value_text for r in got] == [*cases.values()]


def test_decode_matches_python(spark):
    rows = [(0, i, at(9, 30), p, p) for i, p in enumerate(PAYLOADS)]
    got = M.decode_messages(messages(spark, rows)).orderBy("offset").collect()
    for r, p in zip(got, PAYLOADS):
        expect = None if p is None else p.decode("utf-8", errors="replace")
        assert r.value_text == expect and r.key_text == expect


def test_distinct_messages_and_raw_rows_keep_repeats(spark):
    v = PAYLOADS[0]
    rows = [(0, 1, at(9, 30), v), (0, 1, at(9, 30), v), (1, 1, at(9, 31), v)]
    msgs = messages(spark, rows)
    assert M.distinct_messages(msgs).count() == 2
    raw = M.raw_rows(msgs).collect()
    assert len(raw) == 3
    assert {r.ingestion_timestamp for r in raw} == {at(9, 30).replace(tzinfo=None), at(9, 31).replace(tzinfo=None)}


def test_malformed_reasons(spark):
    got = {r.offset: r.reasons for r in M.malformed_ticks(
        messages(spark, [(0, i, at(9, 30), p) for i, p in enumerate(PAYLOADS)])).collect()}
    assert 0 not in got
    assert got[1] == ["payload"] and got[3] == ["payload"]
    assert got[8] == ["price_null", "timestamp_null", "event_id_null"]
    assert got[10] == ["price_nan", "timestamp_null", "event_id_null"]


def test_event_time_fallback(spark):
    rows = [(0, 0, at(9, 40), b'{"timestamp": "2024-01-01T11:30:00+02:00"}'),
            (0, 1, at(9, 41), b'{"timestamp": "09:30:00"}'),
            (0, 2, at(9, 42), b'{"timestamp": null}')]
    got = {r.offset: r for r in M.tick_event_times(messages(spark, rows)).collect()}
    assert got[0].from_payload and got[0].event_time == at(9, 30).replace(tzinfo=None)
    assert not got[1].from_payload and got[1].event_time == at(9, 41).replace(tzinfo=None)
    assert not got[2].from_payload


def test_encode_then_parse_is_identity(spark):
    rows = [("AAPL", 1.5, 10, "2024-01-01T09:30:00Z", "AAPL-1", 0, 1, at(9, 30)),
            (None, float("nan"), None, None, None, 0, 2, at(9, 30)),
            ("x\"y", float("inf"), -5, "t", "e", 0, 3, at(9, 30)),
            ("MSFT", 1e7, 2147483647, "2024", "MSFT-2", 0, 4, at(9, 30))]
    raw = raw_table(spark, rows)
    enc = encode_raw(raw)
    for r in enc.collect():
        assert set(json.loads(r.value.decode())) == {"symbol", "price", "volume", "timestamp", "event_id"}
    back = M.parsed_ticks(enc.select(F.col("key"), F.col("value"), F.lit("t").alias("topic"),
                                     F.col("kafka_partition").alias("partition"),
                                     F.col("kafka_offset").alias("offset"),
                                     F.col("ingestion_timestamp").alias("timestamp"),
                                     F.lit(1).alias("timestamp_type")))
    got = {r.offset: r for r in back.collect()}
    for r in rows:
        b = got[r[6]]
        assert b.symbol == r[0] and b.volume == r[2] and b.timestamp == r[3] and b.event_id == r[4]
        assert (math.isnan(b.price) and math.isnan(r[1])) or b.price == r[1]
