import json
import math
from datetime import datetime, timezone

from candlewick.operators import publish as P
from candlewick.operators.messages import parsed_ticks
from candlewick.schemas import TRADE_PRINT


def _prints(spark):
    rows = [
        (1, "AAPL", datetime(2026, 3, 9, 0, 5, 32, 981601, tzinfo=timezone.utc), 2.675, 100, "V01", []),
        (1, "AAPL", datetime(2026, 3, 9, 0, 5, 32, 981601, tzinfo=timezone.utc), 2.675, 100, "V01", []),
        (2, "msft", datetime(2026, 3, 9, 0, 5, 33, tzinfo=timezone.utc), 0.125, 5, None, ["@"]),
        (3, None, datetime(2026, 3, 9, 0, 5, 33, tzinfo=timezone.utc), 1.0, 5, "V02", []),
        (4, "TSLA", None, 1.0, 5, "V02", []),
        (5, "TSLA", datetime(2026, 3, 9, 0, 5, 33, tzinfo=timezone.utc), float("nan"), 5, "V02", []),
        (6, "TSLA", datetime(2026, 3, 9, 0, 5, 33, tzinfo=timezone.utc), 1.0, None, "V02", []),
    ]
    return spark.createDataFrame(rows, TRADE_PRINT)


def test_shape_ticks(spark):
    got = {r.print_id: r for r in P.shape_ticks(_prints(spark)).collect()}
    assert len(got) == 6
    assert (got[1].price, got[1].timestamp, got[1].event_id) == (
        2.67, "2026-03-09T00:05:32.981601+00:00", "AAPL-1773014732981601")
    assert got[2].price == 0.12 and got[2].timestamp == "2026-03-09T00:05:33+00:00"
    assert got[3].event_id is None and got[4].timestamp is None and got[4].event_id is None
    assert math.isnan(got[5].price)


def test_publish_round_trip(spark):
    prints = _prints(spark)
    published = P.publish_prints(prints)
    rows = {r.print_id: r for r in published.collect()}
    assert set(rows) == {1, 2}
    assert rows[2].key == b"msft" and rows[2].topic == "mkt.ticks"
    assert json.loads(rows[1].value)["price"] == 2.67
    back = parsed_ticks(published.withColumnRenamed("print_id", "offset")
                        .selectExpr("key", "value", "topic", "0 as partition", "offset",
                                    "current_timestamp() as timestamp", "1 as timestamp_type"))
    shaped = {r.print_id: r for r in P.shape_ticks(prints).collect()}
    for r in back.collect():
        s = shaped[r.offset]
        assert (r.symbol, r.price, r.volume, r.timestamp, r.event_id) == (
            s.symbol, s.price, s.volume, s.timestamp, s.event_id)
