"""Operators over the real message tables against brute-force Python."""

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from candlewick.plans import jobs
from tests.plain_python import iso_instant, naive_utc, parse_payload, usable

SCALES = ["sf0.01", "odd"]


def _messages(data_dir):
    t = pq.read_table(os.path.join(data_dir, "tick_messages.parquet")).to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("scale", SCALES)
def test_tick_parse_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    expect = {(m["partition"], m["offset"]): parse_payload(m["value"]) for m in _messages(d)}
    got = {(r.partition, r.offset): (r.symbol, r.price, r.volume, r.timestamp, r.event_id)
           for r in jobs.tick_parse(spark, d).collect()}
    assert set(got) == set(expect)
    bad = [k for k in expect if not all(_same(a, b) for a, b in zip(got[k], expect[k]))]
    assert bad == [], [(got[k], expect[k]) for k in bad[:5]]


@pytest.mark.parametrize("scale", SCALES)
def test_event_time_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    expect = {}
    for m in _messages(d):
        inst = iso_instant(parse_payload(m["value"])[3])
        expect[(m["partition"], m["offset"])] = (inst or naive_utc(m["timestamp"]), inst is not None)
    got = {(r.partition, r.offset): (r.event_time, r.from_payload) for r in jobs.tick_event_time(spark, d).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    first = {}
    for m in sorted(_messages(d), key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        first.setdefault(parse_payload(m["value"])[4], (m["partition"], m["offset"]))
    got = {(r.partition, r.offset) for r in jobs.tick_dedup(spark, d).collect()}
    assert got == set(first.values())
    flags = {(r.partition, r.offset): r.is_duplicate for r in jobs.tick_dedup_log(spark, d).collect()}
    assert {k for k, dup in flags.items() if not dup} == got


@pytest.mark.parametrize("scale", SCALES)
def test_symbol_partitions_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    per = defaultdict(Counter)
    for m in _messages(d):
        per[parse_payload(m["value"])[0]][m["partition"]] += 1
    expect = {s: (sum(c.values()), len(c), min(c, key=lambda p: (-c[p], p))) for s, c in per.items()}
    got = {r.symbol: (r.messages, r.partitions, r.main_partition) for r in jobs.symbol_partitions(spark, d).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES)
def test_message_candle_counts_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    groups = Counter()
    for m in _messages(d):
        sym, price, vol, ts, _ = parse_payload(m["value"])
        if usable(sym, price, vol):
            ev = iso_instant(ts) or naive_utc(m["timestamp"])
            groups[(sym, ev.replace(second=0, microsecond=0))] += 1
    got = {(r.symbol, r.window_start): r.tick_count for r in jobs.message_candles(spark, d).collect()}
    assert got == dict(groups)


def _raw(data_dir):
    return pq.read_table(os.path.join(data_dir, "raw_ticks.parquet")).to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_quality_results_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    rows = _raw(d)
    listed = set(pq.read_table(os.path.join(d, "instruments.parquet")).column("symbol").to_pylist())

    def missing(v):
        return v is None or (isinstance(v, float) and math.isnan(v))

    ids = Counter(r["event_id"] for r in rows if r["event_id"] is not None)
    expect = {
        9: sum(missing(r["symbol"]) for r in rows), 10: sum(missing(r["price"]) for r in rows),
        11: sum(missing(r["volume"]) for r in rows), 12: sum(missing(r["event_id"]) for r in rows),
        16: sum(not missing(r["price"]) and not 1.0 <= r["price"] <= 10000.0 for r in rows),
        17: sum(r["volume"] is not None and not 0 <= r["volume"] <= 1000000 for r in rows),
        18: sum(r["symbol"] is not None and r["symbol"] not in listed for r in rows),
        19: sum(n for n in ids.values() if n > 1),
    }
    got = {r.position: r for r in jobs.quality_check_results(spark, d).collect()}
    assert sorted(got) == list(range(1, 21))
    for pos, n in expect.items():
        assert got[pos].unexpected_count == n and got[pos].success == (n == 0), pos
    assert got[20].success == (1 <= len(rows) <= 10_000_000)
    assert all(got[p].success for p in range(1, 9)) and all(got[p].success for p in (13, 14, 15))


@pytest.mark.parametrize("scale", SCALES)
def test_event_id_consistency_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    first = {}
    for r in sorted(_raw(d), key=lambda r: r["ingestion_timestamp"]):
        first.setdefault((r["kafka_partition"], r["kafka_offset"]), r)
    expect = {}
    for k, r in first.items():
        eid = r["event_id"]
        if eid is None:
            continue
        head, sep, tail = eid.rpartition("-")
        id_symbol = head if sep else None
        id_micros = int(tail) if sep and tail.isascii() and tail.isdigit() and int(tail) < 2**63 else None
        inst = iso_instant(r["source_timestamp"])
        micros = None
        if inst is not None:
            delta = inst - datetime(1970, 1, 1)
            micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
        expect[k] = (id_symbol, id_micros, id_symbol is not None and id_symbol == r["symbol"],
                     id_micros is not None and micros is not None and id_micros == micros)
    got = {(r.kafka_partition, r.kafka_offset): (r.id_symbol, r.id_micros, r.matches_symbol, r.matches_time)
           for r in jobs.event_id_consistency(spark, d).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES)
def test_malformed_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    expect = {}
    for m in _messages(d):
        sym, price, vol, ts, eid = parse_payload(m["value"])
        if (sym, price, vol, ts, eid) == (None,) * 5:
            reasons = ["payload"]
        else:
            reasons = [name for name, bad in [
                ("symbol_null", sym is None), ("price_null", price is None),
                ("price_nan", price is not None and not math.isfinite(price)),
                ("volume_null", vol is None), ("timestamp_null", ts is None), ("event_id_null", eid is None)] if bad]
        if reasons:
            expect[(m["partition"], m["offset"])] = reasons
    got = {(r.partition, r.offset): r.reasons for r in jobs.malformed_ticks(spark, d).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES)
def test_late_ticks_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    ticks = []
    for m in _messages(d):
        sym, price, vol, ts, _ = parse_payload(m["value"])
        if usable(sym, price, vol):
            ticks.append((naive_utc(m["timestamp"]), m["partition"], m["offset"],
                          iso_instant(ts) or naive_utc(m["timestamp"])))
    ticks.sort()
    latest, expect = None, {}
    for broker, part, off, ev in ticks:
        if latest is not None:
            wm = latest - timedelta(seconds=10)
            if ev.replace(second=0, microsecond=0) + timedelta(minutes=1) <= wm:
                expect[(part, off)] = wm
        latest = ev if latest is None else max(latest, ev)
    got = {(r.partition, r.offset): r.watermark for r in jobs.late_ticks(spark, d).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES)
def test_encode_law_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    enc = jobs.ticks_encode(spark, d).collect()
    raw = _raw(d)
    assert len(enc) == len(raw)
    expect = Counter((r["symbol"], None if r["price"] is None or math.isnan(r["price"]) else r["price"],
                      r["volume"], r["source_timestamp"], r["event_id"]) for r in raw)
    back = Counter()
    for e in enc:
        sym, price, vol, ts, eid = parse_payload(e.value)
        back[(sym, None if price is None or math.isnan(price) else price, vol, ts, eid)] += 1
    assert back == expect


@pytest.mark.parametrize("scale", SCALES)
def test_open_close_orders_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    groups = defaultdict(list)
    for m in _messages(d):
        sym, price, vol, ts, _ = parse_payload(m["value"])
        if usable(sym, price, vol):
            ev = iso_instant(ts) or naive_utc(m["timestamp"])
            arrival = (naive_utc(m["timestamp"]), m["partition"], m["offset"])
            groups[(sym, ev.replace(second=0, microsecond=0))].append((arrival, ev, price))
    by_arrival = {k: (min(v)[2], max(v)[2]) for k, v in groups.items()}
    by_event = {k: (min(v, key=lambda t: (t[1], t[0]))[2], max(v, key=lambda t: (t[1], t[0]))[2])
                for k, v in groups.items()}
    got = {(r.symbol, r.window_start): (r.open, r.close) for r in jobs.message_candles(spark, d).collect()}
    assert got == by_arrival
    got = {(r.symbol, r.window_start): (r.open, r.close) for r in jobs.event_order_candles(spark, d).collect()}
    assert got == by_event


@pytest.mark.parametrize("scale", SCALES)
def test_session_candles_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    first = {}
    for r in sorted(_raw(d), key=lambda r: r["ingestion_timestamp"]):
        first.setdefault((r["kafka_partition"], r["kafka_offset"]), r)
    per_symbol = defaultdict(list)
    for (part, off), r in first.items():
        ev = iso_instant(r["source_timestamp"])
        if usable(r["symbol"], r["price"], r["volume"]) and ev is not None:
            per_symbol[r["symbol"]].append((ev, (naive_utc(r["ingestion_timestamp"]), part, off), r["price"], r["volume"]))
    expect = {}
    for sym, ticks in per_symbol.items():
        ticks.sort(key=lambda t: t[0])
        session = [ticks[0]]
        for t in ticks[1:] + [None]:
            if t is not None and t[0] - session[-1][0] < timedelta(minutes=5):
                session.append(t)
                continue
            order = sorted(session, key=lambda x: x[1])
            expect[(sym, session[0][0])] = (session[-1][0] + timedelta(minutes=5), order[0][2], order[-1][2],
                                            len(session), sum(x[3] for x in session))
            session = [t] if t is not None else []
    got = {(r.symbol, r.window_start): (r.window_end, r.open, r.close, r.tick_count, r.volume)
           for r in jobs.session_candles(spark, d).collect()}
    assert got == expect


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_on_table(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    listed = set(pq.read_table(os.path.join(d, "instruments.parquet")).column("symbol").to_pylist())
    expect = Counter()
    for r in _raw(d):
        price, vol, sym = r["price"], r["volume"], r["symbol"]
        present = price is not None and not math.isnan(price)
        reasons = [name for name, bad in [
            ("symbol_null", sym is None), ("price_null", not present), ("volume_null", vol is None),
            ("event_id_null", r["event_id"] is None),
            ("price_range", present and not 1.0 <= price <= 10000.0),
            ("volume_range", vol is not None and not 0 <= vol <= 1000000),
            ("symbol_unknown", sym is not None and sym not in listed)] if bad]
        expect[(r["kafka_partition"], r["kafka_offset"], naive_utc(r["ingestion_timestamp"]), tuple(reasons))] += 1
    got = Counter((r.kafka_partition, r.kafka_offset, r.ingestion_timestamp, tuple(r.reasons))
                  for r in jobs.quarantine_split(spark, d).collect())
    assert got == expect
