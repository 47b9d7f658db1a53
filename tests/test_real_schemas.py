"""Tables as they come: folders of files, missing or retyped columns, and single odd messages."""

import json

import pytest
from pyspark.sql import functions as F

from candlewick.__main__ import main
from candlewick.functions.timetext import iso_instant
from candlewick.plans import jobs


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def copied(spark, small, folder, **changed):
    for name in ("tick_messages", "raw_ticks", "trade_prints", "instruments"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        changed.get(name, lambda t: t)(table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_checks_see_the_tables_own_columns(spark, small, scratch_dir):
    folder = copied(spark, small, scratch_dir, raw_ticks=lambda t: t.drop("price", "event_id").withColumnRenamed("symbol", "SYMBOL")
                    .withColumn("volume", F.concat(F.col("volume").cast("string"), F.lit("x"))))
    rows = {(r.expectation_type, r.column_name): r for r in jobs.quality_check_results(spark, folder).collect()}
    for column in ("price", "event_id", "symbol"):
        own = [r for (_, name), r in rows.items() if name == column]
        assert len(own) > 1 and not any(r.success for r in own) and {r.unexpected_count for r in own} == {None}
    assert not any(r.success for (kind, name), r in rows.items() if name == "volume" and ("type" in kind or "between" in kind))
    assert "price" not in {r.column_name for r in jobs.raw_schema(spark, folder).collect()}
    assert not jobs.quality_summary(spark, folder).first().overall_pass


def test_gates_end_with_their_status(spark, small):
    for gate in ("message_quality_gate", "raw_quality_gate", "gated_minute_candles", "gate"):
        assert main([gate, small]) == 1


def test_times_that_end_in_a_newline_are_unreadable(spark):
    texts = ["2026-03-05T10:00:07\n", "2026-03-05T10:00:07.5\n", "2026-03-05T10:00:07.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_instant(F.col("t")).alias("at")).collect()
    assert [r["at"] is None for r in rows] == [True, True, False]


def test_a_huge_price_still_makes_a_candle(spark, small, scratch_dir):
    tick = json.dumps({"symbol": "HUGE1", "price": 1e40, "volume": 1, "timestamp": "2026-03-05T10:00:07+00:00", "event_id": "HUGE1-1"})

    def with_huge(table):
        huge = table.limit(1).withColumn("value", F.encode(F.lit(tick), "UTF-8")).withColumn("offset", F.lit(10**12))
        return table.unionByName(huge)

    folder = copied(spark, small, scratch_dir, tick_messages=with_huge)
    candle = jobs.message_candles(spark, folder).where("symbol = 'HUGE1'").first()
    assert (candle.close, candle.avg_price) == (1e40, 1e40)
