import random
from datetime import timedelta

from candlewick.operators.late import late_ticks
from candlewick.operators.messages import with_event_time, distinct_messages
from tests.builders import at, messages, tick_payload


def test_late_ticks_match_one_at_a_time_replay(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        broker = at(9, 0) + timedelta(seconds=i * 7)
        event = broker - timedelta(seconds=rng.choice([0, 1, 5, 30, 90, 400]))
        rows.append((rng.randint(0, 2), i, broker, tick_payload("AAPL", 10.0, 1, event)))
    msgs = messages(spark, rows)
    got = {(r.partition, r.offset): r.watermark for r in late_ticks(msgs, bucket_seconds=120).collect()}
    ticks = sorted(((r.timestamp, r.partition, r.offset, r.event_time) for r in
                    with_event_time(distinct_messages(msgs)).collect()))
    latest = None
    expect = {}
    for broker, part, off, ev in ticks:
        if latest is not None:
            wm = latest - timedelta(seconds=10)
            start = ev.replace(second=0, microsecond=0)
            if start + timedelta(minutes=1) <= wm:
                expect[(part, off)] = wm
        latest = ev if latest is None else max(latest, ev)
    assert got == expect and len(expect) > 0
