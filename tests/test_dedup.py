from pyspark.sql import functions as F

from candlewick.operators import dedup as D
from candlewick.operators.messages import distinct_messages
from tests.builders import at, messages


def _msg(eid, price, sym="AAPL"):
    eid_json = "null" if eid is None else f'"{eid}"'
    return (f'{{"symbol": "{sym}", "price": {price}, "volume": 1, '
            f'"timestamp": "2024-01-01T09:30:00Z", "event_id": {eid_json}}}').encode()


ROWS = [(0, 0, at(9, 30, 0), _msg("a", 100.0)), (0, 1, at(9, 30, 1), _msg("b", 101.0)),
        (0, 2, at(9, 30, 2), _msg("a", 999.0)), (0, 3, at(9, 30, 3), _msg(None, 102.0)),
        (0, 4, at(9, 30, 4), _msg(None, 103.0)), (0, 4, at(9, 30, 4), _msg(None, 103.0))]


def test_first_arrival_wins(spark):
    kept = {r.offset: r for r in D.tick_dedup(messages(spark, ROWS)).collect()}
    assert set(kept) == {0, 1, 3}
    assert kept[0].price == 100.0


def test_arrival_order_is_broker_time_first(spark):
    rows = [(5, 0, at(9, 31), _msg("x", 1.0)), (1, 9, at(9, 30), _msg("x", 2.0))]
    kept = D.tick_dedup(messages(spark, rows)).collect()
    assert [(r.partition, r.offset) for r in kept] == [(1, 9)]


def test_dedup_is_idempotent(spark):
    once = D.first_arrivals(distinct_messages(messages(spark, ROWS)))
    twice = D.first_arrivals(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_log_lines(spark):
    got = {r.offset: r for r in D.tick_dedup_log(messages(spark, ROWS)).collect()}
    assert len(got) == 5
    assert got[0].line == "Processing: AAPL @ $100.0 | volume = 1 | event_id = a"
    assert got[2].is_duplicate and got[2].line == "Skipping duplicate event: a"
    assert got[4].line == "Skipping duplicate event: None"
    assert not got[3].is_duplicate


def test_result_does_not_depend_on_partitioning(spark):
    msgs = messages(spark, ROWS)
    a = D.tick_dedup(msgs)
    b = D.tick_dedup(msgs.repartition(7, F.col("offset")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
